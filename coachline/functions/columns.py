"""Helpers for column references, aliases and literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def all_not_null(names: Sequence[str]) -> Column:
    """Check that all named columns are non-null. The predicate can be pushed down to Parquet scans."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
        or "true"
    )


def constant(value: Any, ddl_type: str) -> Column:
    """Build a literal from a list or dict, sent to the JVM as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(value)), ddl_type)


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")
