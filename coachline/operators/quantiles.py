"""Exact quantiles, interpolated linearly at position ``q * (n - 1)`` of the sorted values.

Unlike Spark's ``percentile``, these operators do not hold all of a group's distinct values in one task's memory.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachline.functions.aggregates import row_count
from coachline.functions.columns import ColumnOrName
from coachline.functions.numeric import finite

# The value range is unknown on the first pass, so it uses log-scale bins: this many per factor of e.
_BINS_PER_MAGNITUDE = 128
_BINS_PER_PASS = 4096


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


def quantile(df: DataFrame, value: ColumnOrName, q: float) -> float | None:
    """Return the exact quantile of a column's finite values, or None if there are none.

    To scale to any row count, each pass builds a bounded histogram and the next pass subdivides the bin
    containing the target position. Small integers take one pass; a trillion distinct doubles take about four.
    The result is independent of row order and partitioning.
    """
    x = F.col("x")
    values = df.select(finite(value).alias("x"))
    bins = _count_bins(
        values, F.expr(f"floor(signum(x) * log1p(abs(x)) * {_BINS_PER_MAGNITUDE})")
    )
    if not bins:
        return None
    position = q * (sum(bin_.size for bin_ in bins) - 1)
    while True:
        (low, high, size), position = _find_bin_for_position(bins, position)
        if low == high or size <= 2:
            return low + (high - low) * position / (size - 1 or 1)
        bins = _count_bins(
            values.filter(x.between(low, high)),
            F.floor((x - low) / (high - low) * _BINS_PER_PASS),
        )


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute named quantiles and the total count per group from one row per group and distinct value.

    Scales to any number of groups. Best suited to low-cardinality values, such as minutes.
    """
    value_window = Window.partitionBy(*keys).orderBy(value_column)
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum(count_column).over(
                value_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_size": F.sum(count_column).over(
                value_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )

    def interpolate_quantile(q: float) -> Column:
        position = (F.col("_size") - 1) * q
        lower, upper = (
            F.min(F.when(F.col("_up_to") > rank, F.col(value_column))).cast("double")
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * (position - F.floor(position))

    measures = [interpolate_quantile(q).alias(name) for name, q in quantiles.items()]
    return (
        cumulative.groupBy(*keys, "_size")
        .agg(*measures)
        .withColumnRenamed("_size", count_column)
    )


def _count_bins(values: DataFrame, bin_index: Column) -> list[_Bin]:
    """Return the non-empty bins in ascending order, ignoring null values."""
    bins = (
        values.filter("x IS NOT NULL")
        .groupBy(bin_index)
        .agg(F.min("x"), F.max("x"), row_count())
    )
    return sorted(_Bin(*stats) for _, *stats in bins.collect())


def _find_bin_for_position(bins: Sequence[_Bin], position: float) -> tuple[_Bin, float]:
    """Return the narrowest known range containing both values adjacent to ``position``, and the offset within it."""
    cumulative_counts = list(accumulate(bin_.size for bin_ in bins))
    index = bisect_right(cumulative_counts, math.floor(position))
    target_bin = bins[index]
    last_position = cumulative_counts[index] - 1
    if position > last_position:
        return _Bin(target_bin.high, bins[index + 1].low, 2), position - last_position
    if position == last_position:
        return _Bin(target_bin.high, target_bin.high, 1), 0.0
    return target_bin, position - (cumulative_counts[index] - target_bin.size)
