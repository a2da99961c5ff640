"""Small tables of edge cases: nulls, NaN, ties, hot keys, inconsistent formatting and malformed values.

All data, including the deliberately garbled text, is synthetic.
"""

import math
import random
from datetime import datetime, timedelta

from coachline.sources.schemas import FINANCE, MAINTENANCE, RECORD_TABLES, TRIPS
from tests.support import day

_NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
_WORDS = [
    "kursi",
    "KOTOR",
    "sopir",
    "ramah",
    "telat",
    "dan",
    "tidak",
    "wi-fi",
    "kursi_12",
    "café",
    "座位很舒服",
    "2½",
    "x",
]
_SEPARATORS = [" ", " ", " ", ", ", "\t", "\n", "\u00a0", "\u2003", "!!! "]
_MALFORMED_CELLS = [
    "",
    " ",
    None,
    "n/a",
    "12,5",
    "12d",
    "inf",
    "NaN",
    "1e999",
    "9" * 24,
    "7.00",
    "\t7",
    "٧",
    "2024-02-30",
]

_VALUES_BY_COLUMN = {
    "route_id": ["R0", "R0", "R0", "R1", "R2", "r2", ""],
    "route_name": ["Alpha", "Alpha", "Alpha", 'B, "quoted"\nline ', "Ünï"],
    "departure_slot": ["Dawn", "Dawn", "Night"],
    "fleet_id": [
        "V0",
        "V0",
        "V0",
        "V0",
        "V1",
        "V2",
        "v2",
        "V3",
        "V4",
        "V5",
        "V6",
        "V7",
    ],
    "complaint_category": ["Crew", "CREW", "Crew ", "Cabin", "Lateness", ""],
    "delay_minutes": [-5, 0, 0, 3, 12, 29, 30, 31, 95, 2000],
    "tickets_sold": [-2, 0, 7, 19, 33, 58],
    "capacity_seats": [0, 32, 45],
    "fleet_status": ["Siap Jalan", "Butuh Servis", "Tidak Layak Jalan", "siap jalan"],
    "inspection_result": [
        "Lulus",
        "Lulus",
        "Lulus",
        "LULUS",
        "lulus",
        "Lulus ",
        "Gagal",
    ],
    "recurring_issue": ["Ya", "YA", "Ya ", "Bukan"],
    "kir_status": ["Aktif", "Aktif", "Aktif", "AKTIF", "Aktif ", "Habis"],
    "reorder_status": ["Critical", "CRITICAL", "Critical ", "Enough"],
    "health_score": [64.9, 65.0, 77.9, 78.0, 91.5, 91.5, 104.0, *_NON_FINITE_VALUES],
    "risk_score": [0, 5, 39, 39, 40, 69, 70],
    "days_to_service": [-20, 7, 8, 30, 75],
    "days_to_kir_expiry": [-3, 0, 1, 4, 30, 31, 180],
    "stock_qty": [-1, 12, 40, 41, 90, 200],
    "settlement_status": ["Cocok", "COCOK", "Cocok ", "Beda Nilai"],
    "settlement_diff": [0, -10_000, 10_000, 50_000, -50_001, 5_000_000_000],
    "profit_margin": [-0.3, -0.1, 0.0, 0.1, 0.2, 0.3, *_NON_FINITE_VALUES],
    "budget_usage_pct": [-0.3, 0.5, 0.8, 0.9, 1.0, 1.01, 40.0, *_NON_FINITE_VALUES],
}
_VALUES_BY_TYPE = {
    "string": ["a", "B", " b\\"],
    "bigint": [-7, 0, 1, 25, 25, 60, 3_000_000_000],
    "double": [0.0, 0.13, 1.0, 2.71, 4.9, 1e-7, *_NON_FINITE_VALUES],
    "date": [day(-40), day(200)],
}


def generate_edge_case_tables(seed, num_rows=400):
    """Return generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {table.name: _records(rng, table, num_rows) for table in RECORD_TABLES}
    for name, table in (
        ("trip_updates", TRIPS),
        ("maintenance_updates", MAINTENANCE),
        ("finance_updates", FINANCE),
    ):
        tables[name] = _generate_updates(rng, table, tables[table.name])
    tables["sheet_headers"], tables["sheet_rows"] = _generate_workbooks(rng)
    return tables


def _generate_record(rng, table, record_id):
    record = {}
    for name, data_type in table.types.items():
        choices = _VALUES_BY_COLUMN.get(name, _VALUES_BY_TYPE[data_type.simpleString()])
        record[name] = None if rng.random() < 0.08 else rng.choice(choices)
    for name in ("route_id", "fleet_id"):
        if name in record and rng.random() < 0.1:
            record[name] = f"rare{rng.randrange(30)}"
    if table is TRIPS:
        sentence = "".join(
            rng.choice(_WORDS) + rng.choice(_SEPARATORS)
            for _ in range(rng.randrange(1, 7))
        )
        record["feedback_text_clean"] = rng.choice(
            [sentence] * 5 + ["sopir ramah"] * 4 + [None, "", " \u00a0\n", "👍"]
        )
    # Skip March to leave a long gap in the time series and monthly aggregates.
    record_date = day(
        rng.choice([rng.randrange(1, 20), rng.randrange(1, 61), rng.randrange(92, 100)])
    )
    return record | {table.id_column: record_id, "date": record_date}


def _records(rng, table, num_rows):
    ids = rng.sample(range(-(10**6), 10**7), num_rows)
    records = [_generate_record(rng, table, record_id) for record_id in ids[20:]]
    return records + [
        rng.choice(records[:6]) | {table.id_column: record_id} for record_id in ids[:20]
    ]


def _generate_updates(rng, table, records):
    rare_key_rows = [
        row
        for row in records
        if any(str(value).startswith("rare") for value in row.values())
    ]
    ids = [
        row[table.id_column] for row in rng.sample(records, 15) + rare_key_rows[:15]
    ] + [10**8 + n for n in range(8)]
    updates = []
    for update_id in range(90):
        metadata = {
            "update_id": update_id,
            "changed_at": datetime(2024, 9, 1) + timedelta(hours=rng.randrange(3)),
        }
        null_overrides = rng.choice(
            [{}] * 14 + [{"date": None}, {table.id_column: None}]
        )
        updates.append(
            metadata | _generate_record(rng, table, rng.choice(ids)) | null_overrides
        )
    updates += rng.choices(updates, k=15)
    rng.shuffle(updates)
    return updates


def _generate_workbooks(rng):
    headers = []
    rows = [{"sheet_id": -1, "row_no": 1, "cells": ["a row without a header"]}]
    for workbook_id in range(24):
        inject_errors = workbook_id % 2
        received_at = datetime(2024, 9, rng.randrange(1, 4))
        for table in (
            rng.choices(RECORD_TABLES, k=4) if inject_errors else RECORD_TABLES
        ):
            columns = [
                *table.required,
                *rng.sample(list(table.optional), len(table.optional) - 1),
                "extra",
                None,
            ]
            rng.shuffle(columns)
            if inject_errors and rng.random() < 0.4:
                missing_column = rng.choice(
                    [table.id_column, "date", "date", table.columns[3]]
                )
                columns[columns.index(missing_column)] = missing_column.upper()
            sheet = {
                "sheet_id": len(headers),
                "workbook_id": workbook_id,
                "received_at": received_at,
            }
            sheet_name = (
                table.name.title()
                if inject_errors and rng.random() < 0.15
                else table.name
            )
            headers.append(
                sheet
                | {
                    "sheet_name": sheet_name,
                    "column_names": [*columns, table.columns[2]],
                }
            )
            ids = (
                rng.choices(range(12), k=rng.randrange(7))
                if inject_errors
                else rng.sample(range(12), rng.randrange(7))
            )
            for row_no, record_id in enumerate(ids, start=1):
                cells = _generate_cells(rng, table, columns, record_id, inject_errors)
                rows.append(
                    {"sheet_id": sheet["sheet_id"], "row_no": row_no, "cells": cells}
                )
    return headers, rows


def _generate_cells(rng, table, columns, record_id, inject_errors):
    """Generate a record as text cells. Invalid IDs or dates and truncated rows occur only with ``inject_errors``."""
    record = _generate_record(rng, table, record_id)
    is_exact_duplicate = record_id < 3
    if is_exact_duplicate:
        record = {table.id_column: record_id, "date": day(1)}
    cells = []
    for name in columns:
        value = record.get(name)
        if isinstance(value, int):
            variants = [f"{value}", f" {value} ", f"{value}.0", f"{value:+}"]
        elif isinstance(value, float):
            variants = [f"{value}", f"{value:E} ", f"{value}".lstrip("0")]
        elif hasattr(value, "year"):
            variants = [
                f"{value}",
                f"{value:%Y/%m/%d}",
                f" {value}T23:59:59",
                f"{value} 08:00:00 ",
            ]
        else:
            variants = [value]
        allow_malformed = (
            inject_errors
            if name in (table.id_column, "date")
            else not is_exact_duplicate
        )
        cells.append(
            rng.choice(
                _MALFORMED_CELLS
                if allow_malformed and rng.random() < 0.12
                else variants
            )
        )
    return (
        cells[: rng.randrange(len(cells))]
        if inject_errors and rng.random() < 0.1
        else [*cells, "under a repeated name"]
    )
