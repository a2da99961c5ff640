"""Threshold-based business rules for classifying maintenance records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.functions.labels import first_match, is_true, equals_ignore_case
from coachline.functions.numeric import finite
from coachline.operators.grouping import latest_per_key

# Vehicle statuses as recorded by the workshops: ready, needs service, not roadworthy.
READY = "Siap Jalan"
NEEDS_SERVICE = "Butuh Servis"
UNFIT = "Tidak Layak Jalan"
# Source values for a passed inspection, a valid roadworthiness certificate (KIR) and "yes".
PASSED, VALID, YES = "lulus", "aktif", "ya"
# Alert levels for certificates and spare part stock.
EXPIRED = "Expired/Invalid"
DUE_SOON = "Due <= 30 Days"
CRITICAL, REORDER = "Critical", "Reorder"
OK = "OK"

# A status applies when the health score is below its threshold or the risk score is at or above its threshold.
UNFIT_HEALTH, UNFIT_RISK = 65, 70
SERVICE_HEALTH, SERVICE_RISK = 78, 40
# Number of days in advance that a service or certificate expiry is flagged as due.
SERVICE_NOTICE_DAYS = 7
CERTIFICATE_NOTICE_DAYS = 30

STOCK_LEVEL_COLUMNS = ("stock_qty", "min_stock", "reorder_point")
# A vehicle may be inspected several times a day; IDs follow entry order, so they break ties.
INSPECTION_ORDER = ("date", "maintenance_id")


def latest_checks(
    maintenance: DataFrame,
    columns: Sequence[str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``fleet_id`` and ``columns`` from the latest record per vehicle and ``within`` group."""
    return latest_per_key(maintenance, [*within, "fleet_id"], INSPECTION_ORDER, columns)


def not_roadworthy() -> Column:
    """Flag low health, high risk or any inspection result other than a pass. Missing scores breach no threshold."""
    return is_true(
        _breaches_thresholds(UNFIT_HEALTH, UNFIT_RISK)
        | ~equals_ignore_case("inspection_result", PASSED)
    )


def status_by_rules() -> Column:
    """Derive the vehicle status from the rules, ignoring the status recorded by the mechanic."""
    service_due = _breaches_thresholds(SERVICE_HEALTH, SERVICE_RISK) | (
        F.col("days_to_service") <= SERVICE_NOTICE_DAYS
    )
    return first_match({UNFIT: not_roadworthy(), NEEDS_SERVICE: service_due}, READY)


def has_recurring_issue() -> Column:
    """Flag records where the mechanic reported a recurring issue."""
    return equals_ignore_case("recurring_issue", YES)


def certificate_invalid(days_after_inspection: Column | int = 0) -> Column:
    """Flag certificates that were invalid at inspection or expire within ``days_after_inspection`` days of it."""
    return is_true(
        ~equals_ignore_case("kir_status", VALID)
        | (F.col("days_to_kir_expiry") <= days_after_inspection)
    )


def certificate_alert() -> Column:
    """Return the certificate alert level as of the inspection date."""
    expires_soon = F.col("days_to_kir_expiry") <= CERTIFICATE_NOTICE_DAYS
    return first_match({EXPIRED: certificate_invalid(), DUE_SOON: expires_soon}, OK)


def stock_aggregates() -> dict[str, Column]:
    """Return the per-part aggregate expressions required by `stock_alert`."""
    return {"min_stock_qty": F.min("stock_qty")} | {
        f"avg_{name}": F.avg(name) for name in STOCK_LEVEL_COLUMNS
    }


def stock_alert() -> Column:
    """Return Critical if stock ever fell to its minimum, or Reorder if it averages at or below the reorder point."""
    return first_match(
        {
            CRITICAL: F.col("min_stock_qty") <= F.col("avg_min_stock"),
            REORDER: F.col("avg_stock_qty") <= F.col("avg_reorder_point"),
        },
        OK,
    )


def _breaches_thresholds(health_threshold: int, risk_threshold: int) -> Column:
    return (finite("health_score") < health_threshold) | (
        F.col("risk_score") >= risk_threshold
    )
