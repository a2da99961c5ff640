"""Expressions that map conditions and numeric values to string labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachline.functions.columns import ColumnOrName, as_column

LOW, MEDIUM, HIGH = "Low", "Medium", "High"


def equals_ignore_case(label: ColumnOrName, expected: str) -> Column:
    """Compare a manually entered label to ``expected``, ignoring case and without trimming. Null never matches."""
    return F.lower(label).eqNullSafe(expected.lower())


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule, or ``default``. A null condition falls through to the next rule."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def bin_label(
    value: ColumnOrName,
    upper_bounds: Sequence[float],
    labels: Sequence[str] = (LOW, MEDIUM, HIGH),
) -> Column:
    """Label a number by bin, given ascending, inclusive upper bounds. The last bin is unbounded; null stays null."""
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError(
            f"{len(upper_bounds)} limits need {len(upper_bounds) + 1} labels, not {len(labels)}."
        )
    number = as_column(value)
    conditions = [*(number <= bound for bound in upper_bounds), number.isNotNull()]
    return first_match(dict(zip(labels, conditions, strict=True)))
