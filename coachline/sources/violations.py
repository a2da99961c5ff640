"""Violation types and errors for input validation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coachline.sources.schemas import Table

MISSING_TABLE = "missing_table"
MISSING_SHEET = "missing_sheet"
MISSING_COLUMN = "missing_column"
BAD_DATE = "bad_date"
BAD_ID = "bad_id"
DUPLICATE_ID = "duplicate_id"


@dataclass(frozen=True)
class Violation:
    """A single input validation failure."""

    source: str
    kind: str
    column: str | None = None
    bad_rows: int | None = None

    def __str__(self) -> str:
        column_suffix = f" {self.column}" if self.column else ""
        row_count_suffix = f" ({self.bad_rows} rows)" if self.bad_rows else ""
        return f"{self.source}: {self.kind}{column_suffix}{row_count_suffix}"


class InvalidInput(ValueError):
    """Raised once after all checks have run. ``total`` is the violation count; the message lists ``violations``.

    When the count scales with the input size, ``violations`` is truncated and the DataFrame ``table`` holds them all.
    """

    def __init__(
        self,
        violations: Iterable[Violation],
        summary: str = "The input check failed",
        total: int | None = None,
        table: DataFrame | None = None,
    ):
        self.violations = list(violations)
        self.total = total or len(self.violations)
        self.table = table
        super().__init__("\n- ".join([f"{summary}:", *map(str, self.violations)]))


def find_schema_violations(raw_df: DataFrame | None, table: Table) -> list[Violation]:
    """Return violations for a missing table or missing required columns (sorted by name), without scanning rows."""
    if raw_df is None:
        return [Violation(table.name, MISSING_TABLE)]
    return [
        Violation(table.name, MISSING_COLUMN, name)
        for name in sorted(table.required.keys() - raw_df.columns)
    ]
