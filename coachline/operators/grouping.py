"""Per-group aggregation and row selection. Groups are reduced on the map side, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachline.functions.aggregates import most_frequent, last_row, row_count
from coachline.functions.columns import ColumnOrName, named, all_not_null


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], /, **aggregations: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregations. Rows with a null key are excluded."""
    return df.filter(all_not_null(keys)).groupBy(*keys).agg(*named(aggregations))


def aggregate_partial_sketches(
    df: DataFrame, keys: Sequence[str], /, **sketches: Column
) -> DataFrame:
    """Like `aggregate_by_keys`, but return up to 64 partial aggregates per group for the caller to merge.

    Every map task emits its own sketch per group, so this avoids merging them all on a single reducer.
    """
    return aggregate_by_keys(
        df.withColumn("_part", F.spark_partition_id() % 64),
        [*keys, "_part"],
        **sketches,
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row by ``order_by`` per non-null key, with the keys and ``columns`` (default: all others)."""
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    return aggregate_by_keys(df, keys, latest=last_row(columns, order_by)).select(
        *keys, "latest.*"
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order_by`` per non-null key, with all columns."""
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    return aggregate_by_keys(
        df, keys, earliest=F.min_by(value_struct, F.struct(*order_by))
    ).select(*keys, "earliest.*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, numbered from 1 in ``rank_column``.

    Spark plans this as a window group limit, so each map task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def tail_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows of each group when sorted ascending by ``order_by``."""
    return top_per_group(
        df, keys, [F.desc(name) for name in order_by], n, "_from_end"
    ).drop("_from_end")


def mode_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    name: str,
    weight_column: str | None = None,
) -> DataFrame:
    """Return each group's most frequent non-null ``value_column`` as ``name``, or null if there is none.

    Ties resolve to the smallest value. ``weight_column`` holds the number of rows that each row represents.
    """
    counts_df = df.groupBy(*keys, value_column).agg(
        (F.sum(weight_column) if weight_column else row_count()).alias("_rows")
    )
    return counts_df.groupBy(*keys).agg(
        most_frequent(value_column, "_rows").alias(name)
    )


def table_stats(df: DataFrame, /, **aggregations: Column) -> Column:
    """Return global aggregates as a struct column. Spark evaluates it once, as a scalar subquery."""
    return df.agg(F.struct(*named(aggregations))).scalar()
