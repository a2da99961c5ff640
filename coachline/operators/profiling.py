"""Column profiling with exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.execution import repartition_if_skewed
from coachline.functions.aggregates import total
from coachline.functions.columns import quote_identifier
from coachline.operators.grouping import aggregate_by_keys
from coachline.sources.inline import create_small_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts per column, plus code point counts for strings, even if ``df`` is empty.

    All columns are profiled in a single scan, with partial aggregation by value before the shuffle.
    """
    # Adding 0 normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    cast_exprs = (
        f"string({quote_identifier(name)}{' + 0D' * (dtype == 'double')}) AS {quote_identifier(name)}"
        for name, dtype in df.dtypes
    )
    unpivoted = (
        repartition_if_skewed(df)
        .selectExpr(*cast_exprs)
        .unpivot([], None, "column_name", "value")
    )
    placeholder_rows = [(name, None, 0) for name in df.columns]
    placeholders = create_small_dataframe(
        df.sparkSession,
        placeholder_rows,
        "column_name string, value string, count bigint",
    )
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return aggregate_by_keys(
        unpivoted.groupBy("column_name", "value").count().unionByName(placeholders),
        ["column_name"],
        row_count=total("count"),
        null_count=total(F.when(F.isnull("value"), F.col("count"))),
        distinct_count=F.count("value"),
        char_count=F.when(is_string, total(F.length("value") * F.col("count"))),
    )
