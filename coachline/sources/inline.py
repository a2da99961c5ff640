"""Small DataFrames built from driver-side values, such as job metrics or fitted model parameters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachline.functions.columns import constant


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame of numbers, strings and lists that can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.range(1, numPartitions=1).select(
        F.inline(constant(records, f"array<{schema.simpleString()}>"))
    )
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
    return df if records else df.limit(0)
