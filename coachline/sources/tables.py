"""Read and write tables stored as files or directories named ``<table>.parquet`` or ``<table>.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType

from coachline.execution import new_scratch_dir
from coachline.functions.columns import quote_identifier
from coachline.functions.parsing import build_parse_sql
from coachline.sources import files
from coachline.sources.csv import read_text_csv
from coachline.sources.schemas import Table
from coachline.sources.violations import InvalidInput, find_schema_violations


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a Parquet or CSV table and apply `validate_and_conform`. An empty Parquet directory yields no rows."""
    raw_df = read_raw_table(spark, data_dir, table)
    path = f"{data_dir}/{table.name}.parquet"
    if raw_df is None and files.is_directory(spark, path):
        return spark.read.schema(table.schema).parquet(path)
    return validate_and_conform(raw_df, table)


def validate_and_conform(
    raw_df: DataFrame | None, table: Table, *extra_columns: str
) -> DataFrame:
    """Apply `conform_to_schema`, or raise `InvalidInput` if the table or a required column is missing."""
    if violations := find_schema_violations(raw_df, table):
        raise InvalidInput(violations)
    return conform_to_schema(raw_df, table, *extra_columns)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``<folder>/<name>.parquet``, overwriting any existing table, and read it back."""
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the existing and new files of a Parquet table. The files must already use the declared types."""
    path = f"{data_dir}/{table.name}.parquet"
    if files.has_data_files(spark, path):
        validate_and_conform(spark.read.parquet(path), table)
    if files.exists(spark, path) and not files.is_directory(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = f"{data_dir}/{{{table.name}.parquet}}"
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_raw_table(
    spark: SparkSession, data_dir: str, table: Table, copy_csv: bool = True
) -> DataFrame | None:
    """Read a Parquet or CSV table without schema validation, or return None if it has no data files.

    CSV is parsed once and staged as Parquet in the shared scratch directory so that later scans can prune columns.
    Callers that persist the table themselves can pass ``copy_csv=False``; each scan then rereads the CSV.
    """
    parquet_path, csv_path = (
        f"{data_dir}/{table.name}.{suffix}" for suffix in ("parquet", "csv")
    )
    if files.has_data_files(spark, parquet_path):
        return spark.read.parquet(parquet_path)
    if files.has_data_files(spark, csv_path):
        raw_df = read_text_csv(spark, csv_path, table.columns)
        if not raw_df.columns:
            return raw_df
        typed_df = _cast_non_id_columns(raw_df, table)
        return (
            write_table(typed_df, new_scratch_dir(spark), table.name)
            if copy_csv
            else typed_df
        )
    return None


def _cast_non_id_columns(df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to their declared types. The ID stays a string so validation can detect malformed IDs."""
    dtypes = table.types | {table.id_column: StringType()}
    return df.selectExpr(
        *(
            f"{build_parse_sql(quote_identifier(name), dtypes[name])} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )


def conform_to_schema(
    raw_df: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Cast to the declared schema, keeping ``extra_columns``. Missing columns and unparseable values become null."""
    source_types = {field.name: field.dataType for field in raw_df.schema}
    if list(source_types.items()) == list(table.types.items()):
        return raw_df

    def build_cast_sql(name: str, target_type: DataType) -> str:
        if name not in source_types:
            return f"CAST(NULL AS {target_type.simpleString()})"
        if source_types[name] == target_type:
            return quote_identifier(name)
        if source_types[name] == StringType():
            return build_parse_sql(quote_identifier(name), target_type)
        return f"try_cast({quote_identifier(name)} AS {target_type.simpleString()})"

    column_exprs = (
        f"{build_cast_sql(name, dtype)} AS {quote_identifier(name)}"
        for name, dtype in table.types.items()
    )
    return raw_df.selectExpr(*column_exprs, *extra_columns)
