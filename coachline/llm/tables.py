"""Transformations shared by the corpus operators, implemented with built-in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachline.execution import materialize
from coachline.functions.columns import constant
from coachline.operators.joins import LookupTable

RANGE_COLUMN = "_range"


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the inclusive running total of the integer ``value``, ordered by ``order_by``.

    The data is range-partitioned, then checkpointed because the sampled range bounds could change on recomputation.
    """
    ranged_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )
    return running_total_over_ranges(ranged_df, order_by, value, name)


def running_total_over_ranges(
    ranged_df: DataFrame, order_by: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Compute a `running_total` when `RANGE_COLUMN` already numbers consecutive ranges of ``order_by``.

    Ranges are summed in parallel, each offset by the total of the preceding ranges.
    """
    range_totals = dict(ranged_df.groupBy(RANGE_COLUMN).agg(F.sum(value)).collect())
    prefix_sums = [0]
    for range_id in range(max(range_totals, default=0)):
        prefix_sums.append(prefix_sums[-1] + range_totals.get(range_id, 0))
    running_window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_offset = constant(prefix_sums, "array<bigint>")[F.col(RANGE_COLUMN)]
    return ranged_df.withColumn(
        name, range_offset + F.sum(value).over(running_window)
    ).drop(RANGE_COLUMN)


def row_key(*content_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, so it works even if ``doc_id`` is null or not unique."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(*content_cols).alias("content"),
    )


def repeat_rows(df: DataFrame, key: Column, copy_counts_df: DataFrame) -> DataFrame:
    """Replicate the rows of ``df`` as specified by ``copy_counts_df``, preserving the columns of ``df``.

    ``copy_counts_df`` has one row per key, with columns ``key``, ``rows`` (input row count) and ``copies`` (total
    output row count). Rows that share a key are deduplicated first, and that step shuffles only those rows.
    """
    copies_lookup = LookupTable(
        copy_counts_df.filter("copies > 0").select("key", "rows", "copies"), ["key"]
    )
    duplicates_lookup = LookupTable(copies_lookup.table.filter("rows > 1"), ["key"])
    keyed_df = df.select(key.alias("key"), F.struct("*").alias("row"))
    selected_df = (
        copies_lookup.join(keyed_df).filter("rows = 1").select("row", "copies")
    )
    if not duplicates_lookup.is_empty:
        selected_df = selected_df.union(
            duplicates_lookup.join(keyed_df)
            .dropDuplicates(["key"])
            .select("row", "copies")
        )
    return selected_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
