"""DuckDB SQL equivalents of the workbook validation and load jobs."""

from coachline.plans.common_sql import finite_or_null
from coachline.sources.schemas import RECORD_TABLES, TRIPS, Table


def _cell_sql(column: str) -> str:
    return f"cells[list_position(column_names, '{column}')]"


def _cast_cell_sql(table: Table, column: str) -> str:
    text = f"trim({_cell_sql(column)}, ' ')"
    parsed_date = f"try_strptime(replace({text}[1:10], '/', '-'), '%Y-%m-%d')::DATE"
    pattern, cast_expr = {
        "string": ("(?s).*", f"nullif({_cell_sql(column)}, '')"),
        "bigint": (
            r"[+-]?\d+(\.0)?",
            f"try_cast(split_part({text}, '.', 1) AS BIGINT)",
        ),
        "double": (
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
            finite_or_null(f"try_cast({text} AS DOUBLE)"),
        ),
        "date": (
            r"\d{4}(-\d\d-|/\d\d/)\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
            f"CASE WHEN {text}[1:4] <> '0000' THEN {parsed_date} END",
        ),
    }[table.types[column].simpleString()]
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {cast_expr} END AS {column}"


def _union_record_tables(template: str) -> str:
    """Render ``template`` with each record table's {name}, {id}, {columns} and {required}, and union the queries."""
    return "\nUNION ALL\n".join(
        template.format(
            name=t.name,
            id=t.id_column,
            columns=", ".join(t.columns),
            required=list(t.required),
        )
        for t in RECORD_TABLES
    )


_TYPED_SHEETS_CTES = ",\n".join(f"""typed_{table.name} AS (
        SELECT *, {", ".join(_cast_cell_sql(table, column) for column in table.columns)}
        FROM sheet_rows JOIN sheet_headers USING (sheet_id) WHERE sheet_name = '{table.name}'
    )""" for table in RECORD_TABLES)

_RECORD_TEMPLATE = """
    SELECT sheet_id, row_no, sheet_name, received_at, {id} AS record_id, date AS record_date,
           list_has_all(column_names, {required}) AS complete
    FROM typed_{name}"""
SHEET_RECORDS_CTES = (
    f"{_TYPED_SHEETS_CTES}, records AS ({_union_record_tables(_RECORD_TEMPLATE)})"
)

_VIOLATIONS_TEMPLATE = """
    SELECT workbook_id, '{name}' AS sheet_name, 'missing_sheet' AS violation, NULL AS column_name, NULL AS bad_rows
    FROM sheet_headers GROUP BY workbook_id HAVING NOT bool_or(sheet_headers.sheet_name = '{name}')
    UNION ALL
    SELECT workbook_id, sheet_name, 'missing_column', wanted, NULL FROM sheet_headers, unnest({required}) names(wanted)
    WHERE sheet_name = '{name}' AND list_position(column_names, wanted) IS NULL
    UNION ALL
    SELECT workbook_id, sheet_name, 'bad_date', 'date', count(*) FROM typed_{name}
    WHERE date IS NULL AND list_contains(column_names, 'date') GROUP BY workbook_id, sheet_name
    UNION ALL
    SELECT workbook_id, sheet_name, 'duplicate_id', '{id}', count(*) - 1 FROM typed_{name}
    WHERE list_contains(column_names, '{id}') GROUP BY workbook_id, sheet_name, sheet_id, {id} HAVING count(*) > 1"""
_VIOLATIONS_CTES = f"""{_TYPED_SHEETS_CTES},
violations AS (
    SELECT workbook_id, sheet_name, violation, column_name, sum(bad_rows)::BIGINT AS bad_rows
    FROM ({_union_record_tables(_VIOLATIONS_TEMPLATE)}) GROUP BY ALL
)"""

LOAD_TRIP_SHEETS = f"WITH {_TYPED_SHEETS_CTES} SELECT sheet_id, row_no, {', '.join(TRIPS.columns)} FROM typed_trips"

VALIDATE_INPUT = f"WITH {_VIOLATIONS_CTES} SELECT * FROM violations"


def _parse_stats_sql(table: Table) -> str:
    nulls = ", ".join(f"count(*) FILTER ({column} IS NULL)" for column in table.columns)
    unparsed = ", ".join(
        f"count(*) FILTER ({c} IS NULL AND trim({_cell_sql(c)}, ' ') <> '')"
        for c in table.columns
    )
    return f"""
SELECT '{table.name}' AS table_name, unnest({table.columns}) AS column_name, count(*) AS row_count,
       unnest([{nulls}]) AS null_count, unnest([{unparsed}]) AS unparsed_count
FROM typed_{table.name} WHERE workbook_id NOT IN (SELECT workbook_id FROM violations)
"""


LOAD_TABLES = f"WITH {_VIOLATIONS_CTES} {' UNION ALL '.join(map(_parse_stats_sql, RECORD_TABLES))}"

QUARANTINE_SHEET_ROWS = f"""
WITH {SHEET_RECORDS_CTES},
faults AS (
    SELECT *, CASE WHEN NOT complete THEN 'missing_column' WHEN record_id IS NULL THEN 'bad_id'
                   WHEN record_date IS NULL THEN 'bad_date' END AS fault
    FROM records
)
SELECT sheet_id, row_no, sheet_name, record_id, record_date,
       coalesce(fault, CASE WHEN row_number() OVER deliveries > 1 THEN 'duplicate_id' ELSE 'accepted' END) AS verdict
FROM faults WINDOW deliveries AS (PARTITION BY fault, sheet_name, record_id ORDER BY received_at, sheet_id, row_no)
"""

_DUPLICATE_IDS_TEMPLATE = """
SELECT sheet_name, {id} AS record_id, count(*) AS row_count, count(DISTINCT workbook_id) AS workbook_count,
       count(DISTINCT row({columns})) AS version_count
FROM typed_{name} WHERE {id} IS NOT NULL GROUP BY sheet_name, {id} HAVING count(*) > 1"""
DUPLICATE_RECORD_IDS = (
    f"WITH {_TYPED_SHEETS_CTES} {_union_record_tables(_DUPLICATE_IDS_TEMPLATE)}"
)
