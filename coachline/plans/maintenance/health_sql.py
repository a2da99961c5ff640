"""DuckDB SQL equivalents of the vehicle status jobs that require no model training."""

from coachline.plans.common_sql import finite_or_null
from coachline.plans.maintenance.rules_sql import FLEET_STATUS, latest

FLEET_HEALTH_RULES = f"""
SELECT date, fleet_id, fleet_type, bus_class, {finite_or_null("health_score")} AS health_score, risk_score, engine_score,
       brake_score, tire_score, inspection_result, fleet_status, {FLEET_STATUS} AS predicted_fleet_status,
       maintenance_priority
FROM {latest()}
"""

FLEET_STATUS_RULE_AGREEMENT = f"""
WITH judged AS (
    SELECT fleet_status, {FLEET_STATUS} AS predicted_fleet_status FROM maintenance WHERE fleet_status IS NOT NULL
),
sizes AS (SELECT fleet_status, count(*) AS class_size FROM judged GROUP BY ALL)
SELECT fleet_status, predicted_fleet_status, count(*) AS record_count, class_size, count(*) / class_size AS class_share,
       (SELECT avg((fleet_status = predicted_fleet_status)::INT) FROM judged) AS accuracy
FROM judged JOIN sizes USING (fleet_status) GROUP BY fleet_status, predicted_fleet_status, class_size
"""
