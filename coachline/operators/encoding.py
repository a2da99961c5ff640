"""One-hot encoding for string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.execution import run_concurrently
from coachline.operators.joins import LookupTable
from coachline.operators.ranking import ordinal_rank


def one_hot_encode(
    df: DataFrame, id_column: str, columns: Sequence[str], first_position: int = 0
) -> DataFrame:
    """Add ``hot_positions``, the active feature index for each column, and the total ``feature_count``.

    Each column gets a block of indices: one per distinct value, sorted by code point, then one for null.
    The vocabulary stays in a DataFrame, whereas MLlib's ``StringIndexer`` would collect it to the driver.
    """
    values_df = df.select(F.posexplode(F.array(*columns)).alias("block", "value"))
    vocabulary_df = ordinal_rank(
        values_df.filter("value IS NOT NULL").distinct(), ["block", "value"], "rank"
    )
    cardinalities = dict(vocabulary_df.groupBy("block").count().collect())
    blocks = range(len(columns))
    block_ends = [
        first_position + end
        for end in accumulate(cardinalities.get(block, 0) + 1 for block in blocks)
    ]

    def build_index_lookup(block: int) -> LookupTable:
        # Ranks exclude nulls, so offset by one null index for each preceding block.
        feature_index = F.col("rank") + (first_position + block - 1)
        entries_df = vocabulary_df.filter(F.col("block") == block)
        column = columns[block]
        return LookupTable(
            entries_df.select(
                F.col("value").alias(column), feature_index.alias(f"_hot_{block}")
            ),
            [column],
        )

    encoded_df = df
    for lookup in run_concurrently(
        df.sparkSession, [partial(build_index_lookup, block) for block in blocks]
    ):
        encoded_df = lookup.join(encoded_df, "left", [id_column])
    active_indices = F.array(
        *(
            F.coalesce(f"_hot_{block}", F.lit(block_ends[block] - 1)).cast("int")
            for block in blocks
        )
    )
    return encoded_df.select(
        *df.columns,
        active_indices.alias("hot_positions"),
        F.lit(block_ends[-1]).alias("feature_count"),
    )
