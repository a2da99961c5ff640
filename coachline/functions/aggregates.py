"""Aggregate expressions. All use fixed-size state and support partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachline.functions.columns import ColumnOrName, as_column
from coachline.functions.numeric import finite


def row_count() -> Column:
    """Return the number of rows."""
    return F.count(F.lit(1))


def total(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def finite_mean(value: ColumnOrName) -> Column:
    """Return the mean of the finite values, or null if there are none."""
    return F.avg(finite(value))


def pooled_mean(sums: ColumnOrName, counts: ColumnOrName) -> Column:
    """Return the overall mean from pre-aggregated sums and counts."""
    return F.try_divide(F.sum(sums), F.sum(counts))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value.

    The input must be pre-aggregated to one row per group and value. ``mode`` needs no pre-aggregation,
    but it holds all of a group's distinct values in a single task's memory.
    """
    candidate = as_column(value)
    return F.min_by(
        candidate, F.when(candidate.isNotNull(), F.struct(-as_column(count), candidate))
    )


def last_row(
    columns: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> Column:
    """Return a struct of ``columns`` from the last row when sorted by ``order_by``."""
    return F.max_by(F.struct(*columns), F.struct(*order_by))


def accuracy(
    label: ColumnOrName, prediction: ColumnOrName, among: Column | bool = True
) -> Column:
    """Return the fraction of correct predictions (null-safe equality) over the rows matching ``among``."""
    return F.avg(
        F.when(
            F.lit(among), as_column(label).eqNullSafe(as_column(prediction)).cast("int")
        )
    )
