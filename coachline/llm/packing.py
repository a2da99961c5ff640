"""Pack pieces into fixed-capacity sequences with bulk-synchronous best-fit bin packing.

Each superstep processes all pending pieces and all gaps, where a gap is a sequence's remaining capacity:

1. Open new empty sequences, using a lower bound on the number the pending pieces need.
2. Range-partition and sort gaps and pieces together by descending size, so the gaps that fit a piece precede it.
3. Compute a running total of +1 per gap and -1 per piece, then pair them as in parenthesis matching: each piece
   is assigned to the smallest gap that fits. When pieces compete for a gap, the first in sort order gets it and
   the others fall back to the next larger gaps.
4. Subtract the assigned sizes from the gaps. Unmatched pieces stay pending for the next superstep.

A gap that fits several copies of the longest piece is exploded into multiple slots, so short pieces need few
supersteps. Supersteps shuffle only ids and sizes. Heavily skewed sizes are salted across ranges, and no window
partition has more rows than one range or twice the capacity.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachline.execution import materialize
from coachline.functions.columns import constant
from coachline.llm.arrays import lengths_to_offsets
from coachline.llm.learning import lottery
from coachline.llm.tables import RANGE_COLUMN, running_total_over_ranges

_RANGES_PER_PARTITION = 8
_SLOTS_PER_PIECE = 4


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    Each row must have a ``length`` from 1 to ``capacity`` and is placed exactly once, including duplicates.
    Sequences are numbered from 0 and filled contiguously from offset 0, longest piece first. The number of
    sequences depends only on the lengths, but pieces of equal length may swap positions if the input is
    partitioned or ordered differently. Empty input produces empty output.
    """
    input_df = pieces.drop("sequence_id", "offset")
    indexed_df = materialize(
        input_df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
        )
    )
    size = F.coalesce("row.length", F.lit(0)).cast("long")
    state_df = indexed_df.select(F.lit(False).alias("is_gap"), "id", size.alias("size"))
    assignment_dfs = [
        indexed_df.select("id", F.col("id").alias("sequence_id")).limit(0)
    ]
    num_sequences = 0
    while True:
        piece_counts, gap_counts = _compute_size_histograms(state_df, capacity)
        if not piece_counts.any():
            break
        num_new = min_sequences_needed(piece_counts, gap_counts)
        new_gaps_df = indexed_df.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).select(F.lit(True), "id", F.lit(capacity))
        gap_counts[capacity], num_sequences = (
            gap_counts[capacity] + num_new,
            num_sequences + num_new,
        )
        result_df = materialize(
            _run_superstep(state_df.union(new_gaps_df), piece_counts, gap_counts)
        )
        assignment_dfs.append(
            result_df.filter(F.isnotnull("sequence_id")).select("id", "sequence_id")
        )
        state_df = result_df.filter(F.isnull("sequence_id")).drop("sequence_id")
    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy(size.desc(), "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assigned_df = indexed_df.join(reduce(DataFrame.union, assignment_dfs), "id")
    return assigned_df.select(
        "row.*", "sequence_id", (F.sum(size).over(offset_window) - size).alias("offset")
    )


def min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given size histograms of pending pieces and gaps.

    Pieces of at least a given size fit only in gaps of at least that size. The bound checks this for every size,
    by both token count and piece count.
    """
    sizes = np.arange(len(piece_counts))
    capacity = len(piece_counts) - 1
    lower_bound = 0
    for size in np.flatnonzero(piece_counts):
        excess_tokens = (piece_counts[size:] - gap_counts[size:]) @ sizes[size:]
        excess_pieces = piece_counts[size:].sum() - gap_counts[size:] @ (
            sizes[size:] // size
        )
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // size)),
        )
    return int(lower_bound)


def _compute_size_histograms(state_df: DataFrame, capacity: int) -> np.ndarray:
    """Count pending pieces (row 0) and gaps (row 1) by size."""
    histograms = np.zeros((2, capacity + 1), np.int64)
    size = F.col("size")
    valid_size = F.when(size.between(1, capacity), size).otherwise(0)
    for is_gap, size_bin, count in (
        state_df.groupBy("is_gap", valid_size).count().collect()
    ):
        histograms[int(is_gap), size_bin] = count
    if histograms[0, 0]:
        raise ValueError(
            f"{histograms[0, 0]} pieces have no length from 1 to {capacity}."
        )
    return histograms


def _run_superstep(
    state_df: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Match pieces to gaps. Return all pieces, with a ``sequence_id`` if assigned, and the gaps still usable."""
    is_gap, size = F.col("is_gap"), F.col("size")
    min_size, max_size = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    # Give each gap one slot per copy of the longest piece that fits, capped in proportion to the pending pieces.
    max_slots = 1 + _SLOTS_PER_PIECE * piece_counts.sum() // gap_counts[min_size:].sum()
    slots_by_size = np.where(
        np.arange(len(gap_counts)) < min_size,
        0,
        np.clip(np.arange(len(gap_counts)) // max_size, 1, max_slots),
    )
    num_slots = F.when(is_gap, _look_up(slots_by_size, size)).otherwise(1)
    exploded_df = state_df.filter(size >= min_size).withColumn(
        "slot", F.explode(F.sequence(F.lit(1), num_slots))
    )

    bucket = 2 * (len(gap_counts) - 1 - size) + F.when(is_gap, 0).otherwise(1)
    bucket_counts = np.column_stack([gap_counts * slots_by_size, piece_counts])[
        ::-1
    ].ravel()
    num_ranges = _RANGES_PER_PARTITION * int(
        state_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = _look_up(lengths_to_offsets(bucket_counts), bucket) + F.floor(
        lottery("id") * _look_up(bucket_counts, bucket)
    )
    ranged_df = exploded_df.withColumn("place", sort_key).withColumn(
        RANGE_COLUMN, F.floor(F.col("place") * (num_ranges / bucket_counts.sum()))
    )
    depth_df = running_total_over_ranges(
        ranged_df, ["place", "id"], F.when(is_gap, 1).otherwise(-1), "depth"
    )

    depth_window = Window.partitionBy(
        F.col("depth") + F.when(is_gap, 0).otherwise(1)
    ).orderBy("place", "id")
    matched_df = depth_df.withColumn(
        "sequence_id", F.when(~is_gap, F.lag("id").over(depth_window))
    ).filter("slot = 1")
    # Give each unmatched piece its own negative partition key, which cannot collide with a sequence id.
    partition_key = F.when(is_gap, F.col("id")).otherwise(
        F.coalesce("sequence_id", -1 - F.col("id"))
    )
    remaining_capacity = F.sum(F.when(is_gap, size).otherwise(-size)).over(
        Window.partitionBy(partition_key)
    )
    updated_df = matched_df.select(
        "is_gap",
        "id",
        F.when(is_gap, remaining_capacity).otherwise(size).alias("size"),
        "sequence_id",
    )
    return updated_df.filter(size >= min_size)


def _look_up(table: np.ndarray, index: Column) -> Column:
    return constant(table.tolist(), "array<bigint>")[index.cast("int")]
