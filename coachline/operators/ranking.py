"""Global ranking without the single-task bottleneck of an unpartitioned window.

Rows are sorted into range partitions and ranked within each. Local ranks are then offset by the number
of ranks in the preceding partitions, which requires collecting one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachline.execution import materialize, get_num_partitions
from coachline.functions.aggregates import row_count
from coachline.functions.columns import ColumnOrName, constant
from coachline.operators.joins import LookupTable

_SLICE, _ROW = "_slice", "_row"
# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def ordinal_rank(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1..n by ``order_by``, restarting for each non-null ``within`` group.

    The ordering must have no ties. Without groups, the output is also sorted in that order.
    """
    sorted_df = _sort_and_checkpoint(df, [*within, *order_by])
    offset = _partition_rank_offset(
        sorted_df, row_count(), identity=F.struct(_SLICE, _ROW)
    )
    ranked = sorted_df.withColumn(name, offset + F.col(_ROW) + 1).drop(_SLICE, _ROW)
    return _reset_rank_per_group(ranked, name, within)


def dense_rank(
    df: DataFrame,
    value_column: str,
    name: str,
    keys: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a dense rank by descending ``value_column``, starting at 1 for each ``within`` group.

    ``keys`` uniquely identify a row, which lets a heavily skewed value be split across partitions.
    """
    order_by = [*within, F.desc(value_column)]
    sorted_df = _sort_and_checkpoint(df, [*order_by, *keys])
    rank_key = F.struct(*within, value_column)
    offset = _partition_rank_offset(
        sorted_df, F.count_distinct(rank_key), identity=rank_key
    )
    local_rank = F.dense_rank().over(Window.partitionBy(_SLICE).orderBy(*order_by))
    return _reset_rank_per_group(
        sorted_df.withColumn(name, offset + local_rank).drop(_SLICE, _ROW), name, within
    )


def factorize(
    df: DataFrame, value_column: str, order_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Assign each distinct value a zero-based ``code`` in order of first appearance; null gets -1.

    Also returns each value's ``row_count`` and its minimum ``order_column`` as ``first_seen``.
    """
    distinct_values = df.groupBy(*within, value_column).agg(
        row_count().alias("row_count"), F.min(order_column).alias("first_seen")
    )
    return number_by_first_seen(
        distinct_values, value_column, "first_seen", "code", within
    )


def number_by_first_seen(
    distinct_values: DataFrame,
    value_column: str,
    first_seen_column: str,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign the same codes as `factorize` to a table that already has one row per value."""
    is_null = F.isnull(value_column)
    ranked = ordinal_rank(distinct_values, [is_null, first_seen_column], name, within)
    return ranked.withColumn(name, F.when(is_null, -1).otherwise(F.col(name) - 1))


def _sort_and_checkpoint(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and checkpoint the rows. Range partition boundaries are sampled, so recomputing could change them."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        df.orderBy(*order_by).withColumns(
            {_SLICE: F.spark_partition_id(), _ROW: position}
        )
    )


def _partition_rank_offset(
    sorted_df: DataFrame, rank_count_expr: Column, identity: Column
) -> Column:
    """Return the rank offset of each row's partition. Rows with equal ``identity`` tie, even across partitions."""
    offsets = [0] * get_num_partitions(sorted_df)
    if len(offsets) > 1:
        partition_stats = sorted_df.groupBy(_SLICE).agg(
            rank_count_expr, F.min_by(identity, _ROW), F.max_by(identity, _ROW)
        )
        max_rank, previous_key = 0, None
        for partition_id, rank_count, first_key, last_key in sorted(
            partition_stats.collect()
        ):
            offsets[partition_id] = max_rank - (first_key == previous_key)
            max_rank = offsets[partition_id] + rank_count
            previous_key = last_key
    return constant(offsets, "array<bigint>")[F.col(_SLICE)]


def _reset_rank_per_group(
    ranked: DataFrame, name: str, within: Sequence[str]
) -> DataFrame:
    if not within:
        return ranked
    min_ranks = LookupTable(
        ranked.groupBy(*within).agg(F.min(name).alias("_start")), within
    )
    return (
        min_ranks.join(ranked)
        .withColumn(name, F.col(name) - F.col("_start") + 1)
        .drop("_start")
    )
