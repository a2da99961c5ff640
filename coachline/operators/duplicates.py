"""Duplicate detection and deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.execution import materialize
from coachline.functions.aggregates import row_count
from coachline.operators.grouping import aggregate_by_keys
from coachline.operators.joins import LookupTable


def find_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Return rows that duplicate one with a smaller id, with their group's ``original_id`` and ``copy_count``.

    Null equals null and NaN equals NaN. The first pass shuffles only a hash per row to find candidate
    duplicates. These are then compared in full, so hash collisions do not affect the result.
    """
    content_columns = [name for name in df.columns if name != id_column]
    hashed_df = df.withColumn("_hash", F.xxhash64(*content_columns))
    duplicate_hashes_df = (
        aggregate_by_keys(hashed_df, ["_hash"], rows=row_count())
        .filter("rows > 1")
        .select("_hash")
    )
    candidates_df = LookupTable(duplicate_hashes_df, ["_hash"]).join(
        hashed_df, "left_semi", [id_column]
    )
    candidates_df = materialize(
        candidates_df.select(id_column, F.struct(*content_columns).alias("_content"))
    )
    groups_df = aggregate_by_keys(
        candidates_df,
        ["_content"],
        original_id=F.min(id_column),
        copy_count=row_count(),
    )
    return (
        LookupTable(groups_df, ["_content"])
        .join(candidates_df, row_id=[id_column])
        .filter(F.col(id_column) != F.col("original_id"))
        .select(id_column, "original_id", "copy_count", "_content.*")
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, assuming rows with the same key are identical.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a row would be shuffled
    to one task. Each Arrow batch is deduplicated first to limit this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
