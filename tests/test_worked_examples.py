"""Test jobs on small inputs against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from coachline.catalog import all_jobs
from coachline.plans.operations.keywords import TEXT_COLUMN
from tests.support import day, write_tables

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
READY = "Siap Jalan"
SERVICE = "Butuh Servis"
UNFIT = "Tidak Layak Jalan"
NO_CERTIFICATE, NO_PART = [None] * 5, [None] * 7


def rows(columns, *values, **common_fields):
    """Build row dicts from space-separated ``columns`` and ``values``, adding ``common_fields`` to each row."""
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


def series_rows(columns, *values):
    return rows(columns, *values, route_name="n", departure_slot="s")


# Document frequencies across the four non-blank documents: "late" 3, "bus" 2, all other terms at most 1.
FEEDBACK = rows(
    f"{TEXT_COLUMN} complaint_category",
    ("Late, late bus", "Time "),
    ("bus a late", "time"),
    ("LATE", None),
    ("ok", "misc"),
    (" ", "x"),
)
LATE = math.log(5 / 4) + 1
BUS = math.log(5 / 3) + 1
FIRST = math.hypot(2 * LATE, BUS)
SECOND = math.hypot(LATE, BUS)

# Each job's input tables and its expected rows.
EXAMPLES = {
    "sparepart_kir_alerts": (
        {
            "maintenance": rows(
                "spare_part_id stock_qty min_stock reorder_point reorder_status",
                ("at minimum", 3, 3, 20, "CRITICAL"),
                ("at minimum", 21, 3, 21, "Critical"),
                ("at minimum", None, 3, None, "critical "),
                ("at reorder", 4, 3, 4, None),
                ("above", 5, 3, 4, "Critical"),
                *[("half", stock, 0, None, "Enough") for stock in (0, 0, 0, 1)],
                ("uncounted", None, 3, 4, None),
                spare_part_name="n",
                spare_part_category="c",
            )
            + rows(
                "fleet_id kir_status days_to_kir_expiry",
                ("today", "Aktif", 0),
                ("soon", "AKTIF", 30),
                ("renewed", "Mati", -5),
                ("renewed", "Aktif", 31),
                ("padded", "Aktif ", 99),
                ("blank", None, None),
            )
        },
        [
            (
                "Spare Part",
                "Critical",
                "at minimum",
                "n",
                "Stock min 3; avg stock 12.0; reorder point 20.5",
            )
            + ("c", 12.0, 3, 3.0, 20.5, 2, "CRITICAL", *NO_CERTIFICATE),
            (
                "Spare Part",
                "Reorder",
                "at reorder",
                "n",
                "Stock min 4; avg stock 4.0; reorder point 4.0",
            )
            + ("c", 4.0, 4, 3.0, 4.0, 0, None, *NO_CERTIFICATE),
            (
                "Spare Part",
                "Critical",
                "half",
                "n",
                "Stock min 0; avg stock 0.2; reorder point nan",
            )
            + ("c", 0.25, 0, 0.0, None, 0, "Enough", *NO_CERTIFICATE),
            (
                "KIR",
                "Expired/Invalid",
                "today",
                "today",
                "KIR status Aktif; expires in 0 days",
            )
            + (*NO_PART, None, 0, "Aktif", None, None),
            (
                "KIR",
                "Due <= 30 Days",
                "soon",
                "soon",
                "KIR status AKTIF; expires in 30 days",
            )
            + (*NO_PART, None, 30, "AKTIF", None, None),
            (
                "KIR",
                "Expired/Invalid",
                "padded",
                "padded",
                "KIR status Aktif ; expires in 99 days",
            )
            + (*NO_PART, None, 99, "Aktif ", None, None),
            (
                "KIR",
                "Expired/Invalid",
                "blank",
                "blank",
                "KIR status nan; expires in nan days",
            )
            + (*NO_PART, *NO_CERTIFICATE),
        ],
    ),
    "spare_part_monthly_stock": (
        {
            "maintenance": rows(
                "date stock_qty",
                *[
                    (day(1), 2),
                    (day(9), 10),
                    (day(31), None),
                    (FEBRUARY, 5),
                    (MARCH, 6),
                ],
                spare_part_id="P",
                min_stock=2,
                reorder_point=5,
            )
        },
        [
            ("P", JANUARY, 3, 2, 6.0, 2.0, 5.0, 10, "Critical"),
            ("P", FEBRUARY, 1, 5, 5.0, 2.0, 5.0, 5, "Reorder"),
            ("P", MARCH, 1, 6, 6.0, 2.0, 5.0, 6, "OK"),
        ],
    ),
    "service_score_components": (
        {
            "maintenance": rows(
                "fleet_id km_since_service days_to_service health_score downtime_hours recurring_issue",
                ("A", 100, 40, 60.0, 2.0, "YA"),
                ("B", 300, -5, math.nan, 2.0, "Ya "),
            )
        },
        [
            ("A", "km_since_service", 100.0, 0.0, 0.0),
            ("A", "days_to_service_pressure", 0.0, 0.0, 0.0),
            ("A", "health_gap", 40.0, 100.0, 25.0),
            ("A", "downtime_hours", 2.0, 0.0, 0.0),
            ("A", "recurring_issue_flag", 1.0, 100.0, 15.0),
            ("B", "km_since_service", 300.0, 100.0, 25.0),
            ("B", "days_to_service_pressure", 35.0, 100.0, 20.0),
            ("B", "health_gap", 0.0, 0.0, 0.0),
            ("B", "downtime_hours", 2.0, 0.0, 0.0),
            ("B", "recurring_issue_flag", 0.0, 0.0, 0.0),
        ],
    ),
    "service_priority_monthly": (
        {
            "maintenance": rows(
                "fleet_id date km_since_service days_to_service health_score downtime_hours",
                ("A", JANUARY, 10, 0, 100.0, 5.0),
                ("B", MARCH, 20, 30, 50.0, 0.0),
            )
        },
        [
            (JANUARY, "A", 1, 0.0, "Low"),
            (FEBRUARY, "A", 1, 0.0, "Low"),
            (MARCH, "A", 1, 35.0, "Low"),
            (MARCH, "B", 2, 50.0, "Medium"),
        ],
    ),
    "fleet_status_daily": (
        {
            "maintenance": rows(
                "fleet_id date risk_score",
                *[
                    (None, day(1), 0),
                    ("A", day(2), 39),
                    ("B", day(4), 0),
                    ("B", day(4), 70),
                    ("A", day(4), 40),
                ],
                inspection_result="Lulus",
            )
        },
        [(day(1), 0, 0, 0), (day(2), 0, 0, 1), (day(3), 0, 0, 1), (day(4), 1, 1, 0)],
    ),
    "recent_vehicle_health": (
        {
            "maintenance": rows(
                "fleet_id date health_score downtime_hours recurring_issue",
                *[("A", day(n), 10.0 * n, 1.5, "ya") for n in range(9, 0, -1)],
                ("B", day(1), math.inf, None, "no"),
                *[
                    ("C", day(n), score, None, None)
                    for n, score in enumerate([80.0, 2.0**200, *[None] * 6], start=1)
                ],
            )
        },
        [
            ("A", 7, 2, day(3), 60.0, 15.0, 10.5, 7),
            ("B", 1, 0, day(1), None, None, 0.0, 0),
            ("C", 7, 1, day(2), 2.0**200, 80.0, 0.0, 0),
        ],
    ),
    "vehicle_scorecard": (
        {
            "trips": rows(
                "fleet_id route_id distance_km delay_minutes",
                ("A", "b", 10, 30),
                ("A", "a", 5, 29),
            ),
            "maintenance": rows(
                "fleet_id date downtime_hours health_score",
                *[("B", day(2), 1.5, 65.0), ("B", day(1), math.nan, 64.0)],
                inspection_result="LULUS",
            ),
        },
        [
            ("A", 2, 15, 1, "a", 0, 0.0, None, None),
            ("B", 0, 0, 0, None, 2, 1.5, day(2), SERVICE),
        ],
    ),
    "fleet_status_rule_agreement": (
        {
            "maintenance": rows(
                "fleet_status days_to_service inspection_result",
                *[
                    (READY, 8, "Lulus"),
                    (READY, None, "Lulus"),
                    (READY, 7, "Lulus"),
                    (UNFIT, 8, "Lulus "),
                    (None, 8, None),
                ],
            )
        },
        [
            (READY, READY, 2, 3, 2 / 3, 0.75),
            (READY, SERVICE, 1, 3, 1 / 3, 0.75),
            (UNFIT, UNFIT, 1, 1, 1.0, 0.75),
        ],
    ),
    "route_scorecard": (
        {
            "trips": rows(
                "route_id occupancy_rate passenger_rating delay_minutes complaint_category",
                *[
                    ("A", 0.5, 4.0, 30, "b"),
                    ("A", 1.0, math.nan, 0, "B"),
                    ("A", None, 5.0, None, None),
                ],
            ),
            "finance": rows(
                "route_id net_revenue net_profit profit_margin",
                ("B", 100, 30, 0.3),
                ("B", 10, -4, -0.4),
            ),
        },
        [
            ("A", 3, 0.75, 4.5, 0.5, "B", 0, 0, 0, None, None),
            ("B", 0, None, None, None, None, 2, 110, 26, -0.05, "Rugi"),
        ],
    ),
    "monthly_route_profit": (
        {
            "finance": rows(
                "route_id date net_profit profit_margin",
                ("A", day(5), 10, 0.1),
                ("B", day(6), 10, 0.0),
                ("C", day(7), None, math.nan),
                ("A", FEBRUARY, -3, -0.03),
                ("A", APRIL, 9, 0.09),
                net_revenue=100,
            )
        },
        [
            ("A", JANUARY, 1, 100, 10, 0.1, "Untung", 1, None),
            ("B", JANUARY, 1, 100, 10, 0.0, "Margin Tipis", 1, None),
            ("C", JANUARY, 1, 100, 0, None, "Untung", 2, None),
            ("A", FEBRUARY, 1, 100, -3, -0.03, "Rugi", 1, -13),
            ("A", APRIL, 1, 100, 9, 0.09, "Margin Tipis", 1, None),
        ],
    ),
    "settlement_exceptions": (
        {
            "finance": rows(
                "settlement_status settlement_diff",
                *[
                    ("COCOK", 900),
                    (None, None),
                    ("Cocok ", -50),
                    *[("Beda Nilai", 5)] * 10,
                ],
                sales_channel="Web",
            )
        },
        [
            ("Web", JANUARY, 1, 3, "Cocok ", -50, 12, 100),
            *[
                ("Web", JANUARY, rank, rank + 2, "Beda Nilai", 5, 12, 100)
                for rank in range(2, 11)
            ],
        ],
    ),
    "finance_arithmetic_audit": (
        {
            "finance": rows(
                "settlement_amount settlement_diff total_operational_cost net_profit actual_amount variance_amount",
                *[(90, 10, 70, 30, 8, 3), (None, 999, 70, None, 8, -3)],
                net_revenue=100,
                budget_amount=5,
            )
        },
        [(2, "net_profit", None, 30, None), (2, "variance_amount", -3, 3, 6)],
    ),
    "departure_gap_plan": (
        {
            "trips": series_rows(
                "route_id date tickets_sold capacity_seats current_frequency",
                *[
                    ("A", day(1), 60, 40, 1),
                    ("A", day(3), 100, 40, None),
                    ("B", day(1), 41, 40, 2),
                ],
                *[("C", day(1), -5, 40, 1), ("D", day(1), 9, 0, 1)],
            )
        },
        [
            ("A", "n", "s", day(3), 2, 1.0, 1.0, "add"),
            ("B", "n", "s", day(1), 2, 2.0, 0.0, "keep"),
            ("C", "n", "s", day(1), 0, 1.0, -1.0, "cut"),
            ("D", "n", "s", day(1), None, 1.0, None, None),
        ],
    ),
    "forecast_method_choice": (
        {
            "trips": series_rows(
                "route_id date tickets_sold",
                *[
                    ("A", day(1), 1),
                    ("A", day(28), 2),
                    ("B", day(1), 1),
                    ("B", day(27), 2),
                ],
                *[("C", day(1), None), ("C", day(2), 0), ("C", day(40), 0)],
            )
        },
        [
            ("A", "n", "s", day(1), day(28), 28, 2, 26, False, "holt_winters"),
            ("B", "n", "s", day(1), day(27), 27, 2, 25, False, "rolling_average"),
            ("C", "n", "s", day(1), day(40), 40, 3, 37, True, "rolling_average"),
        ],
    ),
    # The gap-filled series is 10, 20, 30, 0. The forecasts from the first two origins are 10 and 15.
    "rolling_origin_mape": (
        {
            "trips": series_rows(
                "route_id date tickets_sold",
                ("A", day(1), 10),
                ("A", day(3), 30),
                ("A", day(4), 0),
            )
        },
        [("A", "n", "s", 1, 2, 0.5), ("A", "n", "s", 2, 1, 2 / 3)],
    ),
    "route_delay_quantiles": (
        {
            "trips": rows(
                "route_id departure_slot delay_minutes",
                *[
                    ("A", "s", 0),
                    ("A", "s", 100),
                    ("A", None, 200),
                    (None, "s", -100),
                    ("B", "s", None),
                ],
            )
        },
        [
            ("slot", "A", "s", 2, 50.0, 95.0, 99.0),
            ("route", "A", None, 3, 100.0, 190.0, 198.0),
            ("network", None, None, 4, 50.0, 185.0, 197.0),
        ],
    ),
    "model_gates": (
        {
            "trips": rows(
                f"{TEXT_COLUMN} delay_minutes",
                *[("a", 29)] * 17,
                ("b", None),
                ("b", 0),
                ("b ", 0),
                (" ", 0),
            ),
            "maintenance": rows("fleet_status", [READY], [READY], [UNFIT], [None]),
            "finance": [{}] * 49,
        },
        [
            ("I1.2", 21, 1, 21, False),
            ("I1.3", 20, 3, 1, True),
            ("I2.1", 4, 2, 1, True),
            ("I3.3", 49, None, None, False),
        ],
    ),
    "duplicate_record_ids": (
        {
            "sheet_headers": rows(
                "sheet_id workbook_id sheet_name column_names",
                (1, 1, "trips", ["operational_id", "tickets_sold"]),
                (2, 2, "trips", ["extra", "tickets_sold", "operational_id"]),
                (3, 2, "finance", ["finance_id", "route_id"]),
            ),
            "sheet_rows": rows(
                "sheet_id row_no cells",
                *[
                    (1, 1, ["7", "3"]),
                    (2, 1, ["x", "3.0", " 7.0"]),
                    (1, 2, ["8", "3"]),
                    (1, 3, [None]),
                    (1, 4, ["n/a"]),
                ],
                *[(3, 1, ["7", "a"]), (3, 2, ["7", "A"]), (3, 3, ["7", "a"])],
            ),
        },
        [("trips", 7, 2, 2, 1), ("finance", 7, 3, 1, 2)],
    ),
    "feedback_tfidf": (
        {"trips": FEEDBACK},
        [
            (1, "late", 2, 3, 2 * LATE / FIRST),
            (1, "bus", 1, 2, BUS / FIRST),
            (2, "late", 1, 3, LATE / SECOND),
            (2, "bus", 1, 2, BUS / SECOND),
            (3, "late", 1, 3, 1.0),
        ],
    ),
    "category_centroid_keywords": (
        {"trips": FEEDBACK},
        [
            ("time", 1, "late", (2 * LATE / FIRST + LATE / SECOND) / 2),
            ("time", 2, "bus", (BUS / FIRST + BUS / SECOND) / 2),
            ("misc", 1, "bus", 0.0),
            ("misc", 2, "late", 0.0),
        ],
    ),
    "feedback_category_suggestions": (
        {
            "trips": rows(
                f"{TEXT_COLUMN} complaint_category",
                *[
                    ("late", "Time"),
                    ("?", "time"),
                    ("dirty", "b"),
                    ("dirty", "a"),
                    ("late", None),
                    ("dirty", None),
                    ("hm", None),
                ],
            )
        },
        [(5, "time", 0.5), (6, "a", 0.0), (7, None, None)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Yield result futures keyed by job name. Jobs run concurrently because each small job uses only one core."""
    jobs = all_jobs()
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(
                lambda name: jobs[name](spark, data_dirs[name]).collect(), name
            )
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(outcomes, name):
    def sort_rows(table):
        return sorted(
            map(tuple, table),
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    expected = sort_rows(EXAMPLES[name][1])
    expected_approx = [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]
    assert sort_rows(outcomes[name].result()) == expected_approx
