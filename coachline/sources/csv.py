"""Read and write CSV in the dialect that dashboards and spreadsheets expect: UTF-8, a header, and doubled quotes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachline.functions.numeric import finite

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
_LINE_SEPARATOR = "\n"


def format_for_export(df: DataFrame) -> DataFrame:
    """Format dates and timestamps as yyyy-MM-dd strings, and replace NaN and infinite values with null."""
    formatted_columns = {}
    for name, dtype in df.dtypes:
        if dtype in ("date", "timestamp", "timestamp_ntz"):
            formatted_columns[name] = F.col(name).cast("date").cast("string")
        elif dtype in ("double", "float"):
            formatted_columns[name] = finite(name)
    return df.withColumns(formatted_columns)


def write_export(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` to ``<folder>/<name>.csv``, overwriting any existing export, and return the path.

    An export is a directory of part files, each with a header. Reading them in filename order preserves row order.
    """
    path = f"{folder}/{name}.csv"
    format_for_export(df).write.options(**_CSV_OPTIONS).csv(
        path,
        mode="overwrite",
        lineSep=_LINE_SEPARATOR,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match ``schema``."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        lineSep=_LINE_SEPARATOR,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_text_csv(
    spark: SparkSession, path: str, columns: Collection[str]
) -> DataFrame:
    """Read external CSV as string columns named by its header. All files must have the same header.

    Only columns listed in ``columns`` are returned, using the first occurrence of any duplicate name.
    Files are split across tasks unless a value contains a newline, detected as a line with an odd number of quotes.
    """
    unbalanced_quotes_df = spark.read.text(path).filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    # Disable column pruning so even a single-column scan validates each file's full header against the first.
    options = _CSV_OPTIONS | {
        "multiLine": not unbalanced_quotes_df.isEmpty(),
        "columnPruning": False,
    }
    # Read the header as a data row because Spark renames duplicate columns, even if they differ in case.
    raw_df = spark.read.options(**options).csv(path, header=False)
    header = list(raw_df.first() or ())
    df = (
        spark.read.options(**options)
        .csv(path, enforceSchema=_has_blank_or_duplicate_names(header))
        .toDF(*raw_df.columns)
    )
    return df.select(
        *(
            df[header.index(name)].alias(name)
            for name in dict.fromkeys(header)
            if name in columns
        )
    )


def _has_blank_or_duplicate_names(header: list[str | None]) -> bool:
    """Check for blank or duplicate column names, which prevent Spark from validating headers across files."""
    return len({name.lower() for name in header if name}) < len(header)
