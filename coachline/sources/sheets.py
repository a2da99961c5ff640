"""Parse depot workbook sheets, which arrive as a table of headers and a table of text rows.

Column order can vary between sheets. Each header is resolved once into a layout, which is then used to
look up each row's cells by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from coachline.functions.columns import constant
from coachline.functions.parsing import build_parse_sql
from coachline.operators.joins import LookupTable
from coachline.sources.schemas import RECORD_TABLES, Table

ROW_KEY = ("sheet_id", "row_no")
DELIVERY_ORDER = ("received_at", *ROW_KEY)

# The ID and date are the first two columns of every record table.
_ID, _DATE = 0, 1


def resolve_sheet_layouts(headers_df: DataFrame) -> DataFrame:
    """Resolve each header against the table that its sheet is named after. Names must match exactly.

    ``positions`` holds the first cell index of each declared column, or -1 if it is missing.
    ``absent_columns`` lists the missing required columns. Both are null for unrecognized sheet names.
    """

    def lookup_columns(columns_by_table: dict[str, list[str]]) -> Column:
        return F.try_element_at(
            constant(columns_by_table, "map<string, array<string>>"),
            F.col("sheet_name"),
        )

    declared_columns = lookup_columns(
        {table.name: table.columns for table in RECORD_TABLES}
    )
    required_columns = lookup_columns(
        {table.name: list(table.required) for table in RECORD_TABLES}
    )
    positions = F.transform(
        declared_columns,
        lambda name: (F.array_position("column_names", name) - 1).cast("int"),
    )
    return headers_df.select(
        "sheet_id",
        "workbook_id",
        "sheet_name",
        "received_at",
        positions.alias("positions"),
        F.array_except(required_columns, "column_names").alias("absent_columns"),
    )


def is_record_sheet(tables: Sequence[Table] = RECORD_TABLES) -> Column:
    """Return a predicate that matches sheets named after one of the record tables."""
    return F.col("sheet_name").isin([table.name for table in tables])


def align_rows(
    rows_df: DataFrame, layouts_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to their sheet layouts and parse ``record_id`` and ``record_date``. Unparseable values become null."""
    aligned_df = LookupTable(layouts_df, ["sheet_id"]).join(
        rows_df, how, row_id=["row_no"]
    )
    return aligned_df.selectExpr(
        "*",
        f"{build_parse_sql(cell_sql(_ID), LongType())} AS record_id",
        f"{build_parse_sql(cell_sql(_DATE), DateType())} AS record_date",
    )


def has_unparseable_id() -> Column:
    """Return a predicate that matches aligned rows whose ID cell is non-blank but not a valid integer."""
    return F.expr(f"record_id IS NULL AND coalesce(trim({cell_sql(_ID)}), '') <> ''")


def select_typed_rows(
    aligned_df: DataFrame, table: Table, *extra_exprs: str
) -> DataFrame:
    """Filter to ``table``'s sheets and select ``extra_exprs`` (column names or SQL), followed by its typed columns."""
    return aligned_df.filter(F.col("sheet_name") == table.name).selectExpr(
        *extra_exprs, *typed_column_exprs(table)
    )


def typed_column_exprs(table: Table) -> list[str]:
    """Build aliased SQL expressions that parse an aligned row's cells into ``table``'s typed columns."""
    return [
        f"{build_parse_sql(cell_sql(i), dtype)} AS {name}"
        for i, (name, dtype) in enumerate(table.types.items())
    ]


def cell_sql(column_index: int) -> str:
    """Build SQL that looks up an aligned row's raw cell by schema column index, yielding null if it is missing."""
    return f"get(cells, get(positions, {column_index}))"
