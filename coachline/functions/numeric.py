"""Numeric expressions with explicit handling of nulls, NaN and infinities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachline.functions.columns import ColumnOrName, as_column

# Floating-point sums vary in their last digits with summation order, so they are rounded to
# this many decimal places before being compared, ranked or binned.
COMPARISON_PLACES = 9


def finite(value: ColumnOrName) -> Column:
    """Cast to double, returning null for NaN, infinite or non-numeric values."""
    number = as_column(value).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)


def clean_numeric(value: ColumnOrName) -> Column:
    """Cast to double, replacing anything that is not a finite number with 0."""
    return F.coalesce(finite(value), F.lit(0.0))


def clip(
    value: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clipped = number = as_column(value)
    if lower is not None:
        clipped = F.when(number < lower, lower).otherwise(clipped)
    if upper is not None:
        clipped = F.when(number > upper, upper).otherwise(clipped)
    return clipped


def safe_ceil(value: ColumnOrName) -> Column:
    """Round up to an integer, returning 0 for null, non-finite or negative values."""
    return F.ceil(F.greatest(finite(value), F.lit(0.0)))


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round a double to ``decimals`` places using half-even (banker's) rounding."""
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round a double to remove floating-point noise caused by summation order."""
    return round_half_even(value, COMPARISON_PLACES)


def percentage_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return ``|actual - predicted| / |actual|`` as a fraction, or null if ``actual`` is approximately 0."""
    actual_col = as_column(actual)
    abs_actual = F.abs(actual_col)
    return F.when(
        abs_actual > 10.0**-COMPARISON_PLACES,
        F.abs(actual_col - as_column(predicted)) / abs_actual,
    )


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def mape(actuals: ColumnOrName, predictions: ColumnOrName) -> Column:
    """Return the mean `percentage_error` of two arrays, or null if it is undefined for every pair."""
    errors = F.array_compact(F.zip_with(actuals, predictions, percentage_error))
    return F.try_divide(array_sum(errors), F.size(errors))


def tail_mean(values: ColumnOrName, n: int) -> Column:
    """Return the mean of the last ``n`` elements of a non-empty array, or of all elements if it has fewer."""
    window_size = F.least(F.size(values), F.lit(n))
    return array_sum(F.slice(values, -window_size, window_size)) / window_size


def deterministic_rand(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the seed and the key columns.

    Unlike ``rand``, the result is independent of row order, file layout and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)
