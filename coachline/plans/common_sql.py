"""DuckDB SQL fragments shared by the reference queries."""


def finite_or_null(column: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({column}) THEN {column} END)"


def total(column: str) -> str:
    """Return SQL that sums an integer column, defaulting to 0 if there are no values."""
    return f"coalesce(sum({column}), 0)::BIGINT"


def round_half_even_sql(value: str, decimals: int) -> str:
    """Return SQL that rounds ``value`` to ``decimals`` places using half-even rounding."""
    return f"(round_even(({value}) * {10**decimals}, 0) / {10**decimals})"


def level(value: str, low_max: float, medium_max: float) -> str:
    """Return SQL that classifies ``value`` as Low, Medium or High using inclusive upper bounds."""
    return f"""CASE WHEN {value} <= {low_max} THEN 'Low' WHEN {value} <= {medium_max} THEN 'Medium'
        WHEN {value} > {medium_max} THEN 'High' END"""


def group_mode_sql(source: str, keys: str, value: str, name: str) -> str:
    """Return a subquery for each group's mode, ignoring nulls and breaking ties by the smallest value."""
    return f"""(
        SELECT {keys}, {value} AS {name} FROM {source} WHERE {value} IS NOT NULL GROUP BY {keys}, {value}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {value}) = 1
    )"""


def corrected(table: str, updates: str, id_column: str) -> str:
    """Return two CTEs: ``winners`` (the latest valid update per id) and ``merged`` (``table`` after upserting them)."""
    return f"""
winners AS (
    SELECT * EXCLUDE (changed_at) FROM {updates} WHERE {id_column} IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT * FROM {table} WHERE {id_column} NOT IN (SELECT {id_column} FROM winners)
    UNION ALL BY NAME SELECT * FROM winners
)"""
