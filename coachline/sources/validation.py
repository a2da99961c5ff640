"""Validate report inputs: check for missing tables or required columns, bad dates, and malformed or duplicate IDs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.execution import run_concurrently
from coachline.functions.aggregates import total
from coachline.sources.schemas import RECORD_TABLES, Table
from coachline.sources.tables import conform_to_schema, read_raw_table
from coachline.sources.violations import (
    BAD_DATE,
    BAD_ID,
    DUPLICATE_ID,
    InvalidInput,
    Violation,
    find_schema_violations,
)

_ROW_VIOLATION_TYPES = (BAD_DATE, BAD_ID, DUPLICATE_ID)


def count_row_violations(
    df: DataFrame,
    id_column: str,
    date_column: str,
    by: Sequence[str] = (),
    unreadable: Column | bool = False,
) -> DataFrame:
    """Count null dates (``bad_date``), unparseable IDs (``bad_id``) and duplicate IDs (``duplicate_id``).

    ``unreadable`` flags unparseable IDs, which are excluded from the duplicate count. Null IDs are treated as equal.
    Returns one row per ``by`` group, or a single row for the whole table.
    """
    counts_by_id_df = df.groupBy(*by, id_column).agg(
        F.count_if(F.isnull(date_column)).alias(BAD_DATE),
        F.count_if(F.lit(unreadable)).alias(BAD_ID),
        F.greatest(F.count_if(~F.lit(unreadable)) - 1, F.lit(0)).alias(DUPLICATE_ID),
    )
    return counts_by_id_df.groupBy(*by).agg(
        *(total(name).alias(name) for name in _ROW_VIOLATION_TYPES)
    )


def validate_table(raw_df: DataFrame | None, table: Table) -> list[Violation]:
    """Return all violations in an input table. Row-level checks are skipped for a missing date or ID column.

    A non-blank, non-integer ID, such as "OP-001", is reported as ``bad_id`` and never as a duplicate.
    """
    violations = find_schema_violations(raw_df, table)
    if raw_df is None:
        return violations
    id_column = table.id_column
    has_id_sql = (
        f"coalesce(trim(string({id_column})), '') <> ''"
        if id_column in raw_df.columns
        else "false"
    )
    typed_df = conform_to_schema(
        raw_df.withColumn("_given", F.expr(has_id_sql)), table, "_given"
    )
    counts = count_row_violations(
        typed_df, id_column, "date", unreadable=F.col("_given") & F.isnull(id_column)
    ).first()
    for violation_type, count, column in zip(
        _ROW_VIOLATION_TYPES, counts, ("date", id_column, id_column), strict=True
    ):
        if count and column in raw_df.columns:
            violations.append(Violation(table.name, violation_type, column, count))
    return violations


def load_validated_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table] = RECORD_TABLES,
    copy_csv: bool = True,
) -> dict[str, DataFrame]:
    """Load tables with their declared schemas, keyed by name, or raise `InvalidInput` with all their violations.

    ``copy_csv`` is passed through to `read_raw_table`.
    """

    def read_and_validate(table: Table) -> tuple[DataFrame | None, list[Violation]]:
        raw_df = read_raw_table(spark, data_dir, table, copy_csv)
        return raw_df, validate_table(raw_df, table)

    results = dict(
        zip(
            tables,
            run_concurrently(spark, [partial(read_and_validate, t) for t in tables]),
            strict=True,
        )
    )
    violations = [
        violation
        for _, table_violations in results.values()
        for violation in table_violations
    ]
    if violations:
        raise InvalidInput(violations)
    return {
        table.name: conform_to_schema(raw_df, table)
        for table, (raw_df, _) in results.items()
    }
