"""Feature scaling. Null and non-finite values are treated as 0, including when computing statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.functions.columns import ColumnOrName, named
from coachline.functions.numeric import clean_numeric, clip
from coachline.operators.grouping import table_stats
from coachline.operators.joins import LookupTable
from coachline.operators.quantiles import quantile

_STATS_COLUMN = "_stats"


def min_max_scale(
    df: DataFrame, inputs: Mapping[str, ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add a column for each entry in ``inputs``, min-max scaled to the range 0..100.

    Bounds are computed over the whole table or per ``within`` group. A constant input scales to 0.
    """
    values = {name: clean_numeric(value) for name, value in inputs.items()}
    bounds = {
        name: F.struct(F.min(x).alias("low"), F.max(x).alias("high"))
        for name, x in values.items()
    }
    if within:
        group_stats = df.groupBy(*within).agg(
            F.struct(*named(bounds)).alias(_STATS_COLUMN)
        )
        with_stats = LookupTable(group_stats, within).join(df)
    else:
        with_stats = df.withColumn(_STATS_COLUMN, table_stats(df, **bounds))

    def scale_column(name: str) -> Column:
        low = F.col(f"{_STATS_COLUMN}.{name}.low")
        high = F.col(f"{_STATS_COLUMN}.{name}.high")
        return F.when(high > low, (values[name] - low) / (high - low) * 100).otherwise(
            0.0
        )

    return with_stats.withColumns({name: scale_column(name) for name in values}).drop(
        _STATS_COLUMN
    )


def mean_and_stddev(value: ColumnOrName) -> Column:
    """Aggregate to a struct of ``mean`` and population standard ``deviation`` (exactly 0 for a constant column)."""
    x = clean_numeric(value)
    stddev = F.when(F.max(x) > F.min(x), F.stddev_pop(x)).otherwise(0.0)
    return F.struct(F.avg(x).alias("mean"), stddev.alias("deviation"))


def z_score(value: ColumnOrName, baseline: Column) -> Column:
    """Return the z-score against a `mean_and_stddev` baseline, or 0 if the standard deviation is 0."""
    stddev = baseline["deviation"]
    return F.when(
        stddev > 0, (clean_numeric(value) - baseline["mean"]) / stddev
    ).otherwise(0.0)


def standardize(df: DataFrame, inputs: Mapping[str, ColumnOrName]) -> DataFrame:
    """Add a z-score column for each entry in ``inputs`` using table-wide statistics, without shuffling the rows."""
    stats = table_stats(
        df, **{name: mean_and_stddev(value) for name, value in inputs.items()}
    )
    scores = {
        name: z_score(value, F.col(f"{_STATS_COLUMN}.{name}"))
        for name, value in inputs.items()
    }
    return df.withColumn(_STATS_COLUMN, stats).withColumns(scores).drop(_STATS_COLUMN)


def quantile_score(df: DataFrame, value: ColumnOrName, q: float) -> Column:
    """Clip negative values to 0, divide by the ``q`` quantile in ``df`` and cap at 1. Nulls are preserved.

    If the quantile is 0, the divisor falls back to the maximum, then to 1.
    """
    non_negative = clip(value, lower=0)
    divisor = quantile(df, non_negative, q) or quantile(df, non_negative, 1.0) or 1.0
    return clip(non_negative / divisor, upper=1.0)
