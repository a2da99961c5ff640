"""DuckDB batch queries defining the expected result of each stream once all available input is processed."""

from coachline.plans.common_sql import corrected, finite_or_null, total
from coachline.plans.finance.settlements_sql import reconciliation_sql
from coachline.plans.intake.sheets_sql import SHEET_RECORDS_CTES
from coachline.plans.maintenance.rules_sql import (
    CERTIFICATE_ALERT,
    FLEET_STATUS,
    latest,
)
from coachline.plans.operations.demand_sql import SERIES_KEYS, SERIES_TRIPS

STREAM_DAILY_DEMAND = f"""
SELECT {SERIES_KEYS}, date, count(*) AS trip_count, {total("tickets_sold")} AS tickets_sold,
       avg({finite_or_null("occupancy_rate")}) AS occupancy_rate, avg(delay_minutes) AS avg_delay_minutes,
       count(*) FILTER (delay_minutes >= 30) AS high_delay_count
FROM {SERIES_TRIPS} GROUP BY ALL
"""

STREAM_VEHICLE_ALERTS = f"""
SELECT fleet_id, maintenance_id, date, record_count, {FLEET_STATUS} AS predicted_fleet_status,
       {CERTIFICATE_ALERT} AS kir_alert_level
FROM {latest()} JOIN (SELECT fleet_id, count(*) AS record_count FROM maintenance GROUP BY ALL) USING (fleet_id)
"""

STREAM_SETTLEMENT_RECON = f"WITH {corrected('finance', 'finance_updates', 'finance_id')} {reconciliation_sql('merged')}"

_MEASURES = f"coalesce({finite_or_null('budget_usage_pct')}, 0) AS u, coalesce(abs(variance_amount), 0) AS v"
STREAM_BUDGET_SCORING = f"""
WITH baseline AS (
    SELECT avg(u) AS u_mean, CASE WHEN min(u) < max(u) THEN stddev_pop(u) END AS u_deviation,
           avg(v) AS v_mean, CASE WHEN min(v) < max(v) THEN stddev_pop(v) END AS v_deviation
    FROM (SELECT {_MEASURES} FROM finance)
)
SELECT update_id, finance_id,
       (coalesce(abs(u - u_mean) / u_deviation, 0) + coalesce(abs(v - v_mean) / v_deviation, 0)) / 2 AS anomaly_score,
       CASE WHEN (budget_usage_pct > 1 AND NOT isnan(budget_usage_pct)) OR round(anomaly_score, 9) >= 2
            THEN 'Anomaly' ELSE 'Normal' END AS anomaly_flag
FROM (SELECT DISTINCT update_id, finance_id, budget_usage_pct, {_MEASURES} FROM finance_updates), baseline
"""

STREAM_SHEET_INGEST = f"""
WITH {SHEET_RECORDS_CTES},
outcomes AS (
    SELECT sheet_id, row_no, record_date, record_id IS NOT NULL AND record_date IS NOT NULL AS loaded FROM records
)
SELECT sheet_id, sheet_name, count(*) FILTER (loaded) AS loaded_rows, count(*) FILTER (NOT loaded) AS quarantined_rows,
       count(*) FILTER (loaded IS NULL) AS ignored_rows, min(record_date) FILTER (loaded) AS first_date,
       max(record_date) FILTER (loaded) AS last_date
FROM sheet_rows LEFT JOIN outcomes USING (sheet_id, row_no) LEFT JOIN sheet_headers USING (sheet_id) GROUP BY ALL
"""
