"""Edge case tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType

from coachline.functions import labels, numeric, text
from coachline.functions.parsing import build_parse_sql
from coachline.plans.finance.routes import margin_status
from coachline.plans.maintenance import rules
from coachline.plans.operations.delays import delay_label
from coachline.sources.schemas import MAINTENANCE, TRIPS
from tests.support import collect_column, make_dataframe


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, ddl_type, cases):
        input_df = spark.createDataFrame([(value,) for value in cases], f"x {ddl_type}")
        assert dict(zip(cases, collect_column(input_df, expression))) == cases

    return assert_cases


def test_clean_numeric(check):
    check(
        numeric.clean_numeric("x"),
        "double",
        {1.5: 1.5, None: 0, math.nan: 0, math.inf: 0, -math.inf: 0},
    )
    check(numeric.clean_numeric("x"), "string", {"2": 2, "two": 0})


def test_clip_preserves_null(check):
    check(numeric.clip("x", 0, 10), "bigint", {-1: 0, 5: 5, 11: 10, None: None})


def test_safe_ceil(check):
    check(
        numeric.safe_ceil("x"),
        "double",
        {1.01: 2, 3.0: 3, -5.0: 0, None: 0, math.nan: 0},
    )


def test_round_half_even(check):
    check(
        numeric.round_half_even("x", 2),
        "double",
        {0.125: 0.12, 0.375: 0.38, -0.125: -0.12, None: None},
    )


def test_percentage_error_is_null_for_zero_actuals(check):
    check(
        numeric.percentage_error("x", F.lit(15)),
        "double",
        {0.0: None, 1e-12: None, 20.0: 0.25, -15.0: 2.0},
    )


def test_label_matching_ignores_case_without_trimming(check):
    check(
        labels.equals_ignore_case("x", "ya"),
        "string",
        {"Ya": True, "YA": True, "Ya ": False, None: False},
    )


def test_bin_upper_bounds_are_inclusive(check):
    cases = {
        0.0: "Low",
        35.0: "Low",
        35.01: "Medium",
        65.0: "Medium",
        100.0: "High",
        None: None,
    }
    check(labels.bin_label("x", (35, 65)), "double", cases)
    with pytest.raises(ValueError):
        labels.bin_label("x", (35,))


def test_margin_status(check):
    cases = {
        -0.01: "Rugi",
        -1e-12: "Margin Tipis",
        0.0999: "Margin Tipis",
        0.1: "Untung",
        None: "Untung",
    }
    check(margin_status("x"), "double", cases)


def test_has_text_treats_unicode_whitespace_as_blank(check):
    cases = {
        "": False,
        "\t\n": False,
        "\u00a0\u2003\u0085": False,
        " ? ": True,
        None: None,
    }
    check(text.has_text("x"), "string", cases)


def test_tokenization_and_bigrams(check):
    check(
        text.words("x"),
        "string",
        {"Wi-Fi\u00a0MATI! - kursi_2": ["wifi", "mati", "kursi2"], "👍": []},
    )
    cases = {
        "Wi-Fi a É_2": ["wi", "fi", "é_2", "wi fi", "fi é_2"],
        "bus": ["bus"],
        "?": [],
    }
    check(text.append_bigrams(text.tokenize("x")), "string", cases)


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (StringType(), {" a ": " a ", " ": " "}, []),
        (
            LongType(),
            {
                " +7.0 ": 7,
                "-007": -7,
                str(2**63 - 1): 2**63 - 1,
                str(-(2**63)): -(2**63),
            },
            ["7.00", "7.", "7.5", "1e3", "\t7", "7\n", "12d", "٧", "1 2", str(2**63)],
        ),
        (
            DoubleType(),
            {" -1.5E+3": -1500.0, ".5": 0.5, "5.": 5.0, "9" * 24: 1e24},
            ["12,5", "12d", "1f", "inf", "NaN", "1e999", "0x1p3", ".", "1e"],
        ),
        (
            DateType(),
            {
                "2024-02-29": date(2024, 2, 29),
                " 2024/03/01T23:59:59 ": date(2024, 3, 1),
            },
            [
                "2023-02-29",
                "2024",
                "2024-1-5",
                "2024-01/05",
                "0000-01-01",
                "2024-01-05 24:00:00",
                "2024-01-05 08:00",
            ],
        ),
    ],
)
def test_parses_valid_values_and_nulls_malformed_values(
    check, data_type, readable, unreadable
):
    check(
        F.expr(build_parse_sql("x", data_type)),
        "string",
        readable | dict.fromkeys([*unreadable, "", None]),
    )


def test_parsing_rejects_unsupported_types():
    with pytest.raises(TypeError):
        build_parse_sql("x", BooleanType())


def test_delay_of_at_least_30_minutes_is_high_risk(spark):
    trips_df = make_dataframe(
        spark, TRIPS, [{"delay_minutes": minutes} for minutes in (29, 30, None)]
    )
    assert collect_column(trips_df, delay_label()) == ["Normal", "High Risk", "Normal"]


def test_vehicle_status_thresholds(spark):
    cases = {
        (64.9, 0, 30, "Lulus"): rules.UNFIT,
        (90.0, 70, 30, "Lulus"): rules.UNFIT,
        (90.0, 0, 30, None): rules.UNFIT,
        (65.0, 0, 30, "Lulus"): rules.NEEDS_SERVICE,
        (90.0, 40, 30, "Lulus"): rules.NEEDS_SERVICE,
        (90.0, 0, 7, "Lulus"): rules.NEEDS_SERVICE,
        (78.0, 39, 8, "LULUS"): rules.READY,
        (-math.inf, None, None, "lulus"): rules.READY,
    }
    columns = ("health_score", "risk_score", "days_to_service", "inspection_result")
    df = make_dataframe(
        spark, MAINTENANCE, [dict(zip(columns, case)) for case in cases]
    )
    assert collect_column(df, rules.status_by_rules()) == list(cases.values())


def test_certificate_alert_thresholds(spark):
    cases = {
        ("Aktif", 0): rules.EXPIRED,
        ("Segera Habis", 26): rules.EXPIRED,
        (None, 90): rules.EXPIRED,
        ("Aktif", 30): rules.DUE_SOON,
        ("AKTIF", 31): rules.OK,
        ("Aktif", None): rules.OK,
    }
    df = make_dataframe(
        spark,
        MAINTENANCE,
        [{"kir_status": status, "days_to_kir_expiry": days} for status, days in cases],
    )
    assert collect_column(df, rules.certificate_alert()) == list(cases.values())
