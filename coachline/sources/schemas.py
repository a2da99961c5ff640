"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Input must contain the required columns; missing optional columns are read as null."""

    name: str
    required: dict[str, DataType]
    optional: dict[str, DataType]

    @property
    def types(self) -> dict[str, DataType]:
        """Data types by column name, in schema order."""
        return self.required | self.optional

    @property
    def columns(self) -> list[str]:
        """Column names, in schema order."""
        return list(self.types)

    @property
    def id_column(self) -> str:
        """The name of the record ID column, which is always the first column."""
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    def requiring(self, names: Collection[str]) -> Table:
        """Return a copy of this definition with the given columns also marked as required."""
        optional = {
            name: dtype for name, dtype in self.optional.items() if name not in names
        }
        return Table(
            self.name,
            self.required | {name: self.types[name] for name in names},
            optional,
        )


TRIPS = Table(
    "trips",
    required={
        "operational_id": _WHOLE,
        "date": _DATE,
        "route_id": _TEXT,
        "route_name": _TEXT,
        "departure_slot": _TEXT,
        "fleet_id": _TEXT,
        "tickets_sold": _WHOLE,
        "occupancy_rate": _REAL,
        "recommended_frequency": _WHOLE,
        "delay_minutes": _WHOLE,
        "complaint_category": _TEXT,
        "feedback_text_clean": _TEXT,
    },
    optional={
        "capacity_seats": _WHOLE,
        "current_frequency": _WHOLE,
        "delay_reason": _TEXT,
        "distance_km": _WHOLE,
        "demand_index": _REAL,
        "bus_class": _TEXT,
        "season_period": _TEXT,
        "day_name": _TEXT,
        "passenger_rating": _REAL,
    },
)

MAINTENANCE = Table(
    "maintenance",
    required={
        "maintenance_id": _WHOLE,
        "date": _DATE,
        "fleet_id": _TEXT,
        "km_since_service": _WHOLE,
        "days_to_service": _WHOLE,
        "health_score": _REAL,
        "fleet_status": _TEXT,
        "risk_score": _WHOLE,
        "maintenance_priority": _TEXT,
        "inspection_result": _TEXT,
        "downtime_hours": _REAL,
        "recurring_issue": _TEXT,
        "spare_part_id": _TEXT,
        "spare_part_name": _TEXT,
        "stock_qty": _WHOLE,
        "min_stock": _WHOLE,
        "reorder_point": _WHOLE,
        "reorder_status": _TEXT,
        "days_to_kir_expiry": _WHOLE,
        "kir_status": _TEXT,
    },
    optional={
        "fleet_type": _TEXT,
        "bus_class": _TEXT,
        "engine_score": _WHOLE,
        "brake_score": _WHOLE,
        "tire_score": _WHOLE,
        "ac_score": _WHOLE,
        "electrical_score": _WHOLE,
        "action_recommendation": _TEXT,
        "spare_part_category": _TEXT,
        "kir_expiry_date": _DATE,
    },
)

FINANCE = Table(
    "finance",
    required={
        "finance_id": _WHOLE,
        "date": _DATE,
        "route_id": _TEXT,
        "route_name": _TEXT,
        "sales_channel": _TEXT,
        "tickets_sold": _WHOLE,
        "net_revenue": _WHOLE,
        "settlement_amount": _WHOLE,
        "settlement_diff": _WHOLE,
        "settlement_status": _TEXT,
        "total_operational_cost": _WHOLE,
        "net_profit": _WHOLE,
        "profit_margin": _REAL,
        "budget_category": _TEXT,
        "budget_amount": _WHOLE,
        "actual_amount": _WHOLE,
        "variance_amount": _WHOLE,
        "budget_usage_pct": _REAL,
        "budget_status": _TEXT,
    },
    optional={"break_even_load_factor": _REAL},
)

RECORD_TABLES = (TRIPS, MAINTENANCE, FINANCE)


def _define_update_feed(name: str, records: Table) -> Table:
    """Define a change feed in which each row is a complete updated record with an update ID and timestamp."""
    return Table(
        name,
        {"update_id": _WHOLE, "changed_at": _TIME} | records.required,
        records.optional,
    )


TRIP_UPDATES = _define_update_feed("trip_updates", TRIPS)
MAINTENANCE_UPDATES = _define_update_feed("maintenance_updates", MAINTENANCE)
FINANCE_UPDATES = _define_update_feed("finance_updates", FINANCE)
UPDATE_FEEDS = {
    TRIPS: TRIP_UPDATES,
    MAINTENANCE: MAINTENANCE_UPDATES,
    FINANCE: FINANCE_UPDATES,
}

SHEET_HEADERS = Table(
    "sheet_headers",
    required={
        "sheet_id": _WHOLE,
        "workbook_id": _WHOLE,
        "sheet_name": _TEXT,
        "received_at": _TIME,
        "column_names": ArrayType(_TEXT),
    },
    optional={"depot": _TEXT},
)

SHEET_ROWS = Table(
    "sheet_rows",
    required={"sheet_id": _WHOLE, "row_no": _WHOLE, "cells": ArrayType(_TEXT)},
    optional={},
)
