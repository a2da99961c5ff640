"""DuckDB SQL equivalents of the service urgency jobs."""

from coachline.plans.common_sql import finite_or_null, round_half_even_sql, level
from coachline.plans.maintenance.rules_sql import latest

# Requires a "checks" CTE with one record per vehicle and month.
_SCORING_CTES = f"""
raw AS (
    SELECT month, fleet_id, unnest(range(5)) AS place,
           unnest(['km_since_service', 'days_to_service_pressure', 'health_gap', 'downtime_hours',
                   'recurring_issue_flag']) AS component,
           unnest([0.25, 0.20, 0.25, 0.15, 0.15]::DOUBLE[]) AS weight,
           unnest([coalesce(km_since_service, 0), greatest(30 - days_to_service, 0),
                   greatest(100 - {finite_or_null("health_score")}, 0), coalesce({finite_or_null("downtime_hours")}, 0),
                   coalesce(lower(recurring_issue) = 'ya', false)::INT]) AS raw_value
    FROM checks
),
scaled AS (
    SELECT *, coalesce((raw_value - min(raw_value) OVER w) / nullif(max(raw_value) OVER w - min(raw_value) OVER w, 0)
                       * 100, 0) AS scaled_value
    FROM raw WINDOW w AS (PARTITION BY month, component)
),
scores AS (
    SELECT month, fleet_id, {round_half_even_sql("sum(scaled_value * weight ORDER BY place)", 2)} AS service_priority_score
    FROM scaled GROUP BY ALL
)"""
_CURRENT_SCORES_CTES = (
    f"checks AS (SELECT 'now' AS month, * FROM {latest()}), {_SCORING_CTES}"
)
_PRIORITY = level("service_priority_score", 35, 65)

SERVICE_PRIORITY = f"""
WITH {_CURRENT_SCORES_CTES}
SELECT date, fleet_id, fleet_type, bus_class, km_since_service, days_to_service,
       {finite_or_null("health_score")} AS health_score, risk_score, {finite_or_null("downtime_hours")} AS downtime_hours,
       recurring_issue, maintenance_priority, service_priority_score, {_PRIORITY} AS service_priority_python,
       action_recommendation
FROM checks JOIN scores USING (fleet_id)
"""

SERVICE_SCORE_COMPONENTS = f"""
WITH {_CURRENT_SCORES_CTES} SELECT fleet_id, component, raw_value, scaled_value, scaled_value * weight AS points FROM scaled
"""

SERVICE_PRIORITY_MONTHLY = f"""
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))::DATE AS month
    FROM maintenance
),
checks AS {latest("months JOIN maintenance ON date <= last_day(month)", "month, fleet_id")},
{_SCORING_CTES}
SELECT month, fleet_id, maintenance_id, service_priority_score, {_PRIORITY} AS priority
FROM checks JOIN scores USING (month, fleet_id)
"""
