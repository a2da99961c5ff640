"""DuckDB SQL equivalents of the delay jobs that do not require a fitted model."""

from coachline.plans.common_sql import group_mode_sql, finite_or_null, level
from coachline.plans.operations.demand_sql import SERIES_KEYS

_DUTY_KEYS = f"{SERIES_KEYS}, fleet_id"
_SCORED_CTES = """
floored AS (SELECT *, CASE WHEN delay_minutes < 0 THEN 0 ELSE delay_minutes END AS b FROM trips),
divisor AS (SELECT coalesce(nullif(quantile_cont(b, 0.95), 0), nullif(max(b), 0), 1) AS d FROM floored),
scored AS (SELECT *, CASE WHEN b > d THEN 1 ELSE b / d END AS score FROM floored, divisor)"""

TRIP_DELAY_SCORES = f"""
WITH {_SCORED_CTES}
SELECT operational_id, delay_minutes,
       CASE WHEN delay_minutes >= 30 THEN 'High Risk' ELSE 'Normal' END AS delay_risk_label, score AS delay_score
FROM scored
"""

DELAY_RISK_RULES = f"""
WITH {_SCORED_CTES},
duties AS (
    SELECT {_DUTY_KEYS}, count(*) AS trip_count, avg(delay_minutes) AS avg_delay_minutes,
           max(delay_minutes) AS max_delay_minutes, count(*) FILTER (delay_minutes >= 30) AS high_delay_count,
           avg(score) AS avg_delay_risk_probability
    FROM scored WHERE route_id || route_name || departure_slot || fleet_id IS NOT NULL GROUP BY ALL
)
SELECT *,
       row_number() OVER (
           ORDER BY round(avg_delay_risk_probability, 9) DESC NULLS LAST,
                    round(avg_delay_minutes, 9) DESC NULLS LAST, {_DUTY_KEYS}
       ) AS risk_rank,
       {level("round(avg_delay_risk_probability, 9)", 0.33, 0.66)} AS risk_category
FROM duties LEFT JOIN {group_mode_sql("trips", _DUTY_KEYS, "delay_reason", "main_delay_reason")} USING ({_DUTY_KEYS})
"""

_QUANTILES = """count(*) AS delay_count, quantile_cont(delay_minutes, 0.5) AS p50,
       quantile_cont(delay_minutes, 0.95) AS p95, quantile_cont(delay_minutes, 0.99) AS p99
FROM trips WHERE delay_minutes IS NOT NULL"""

ROUTE_DELAY_QUANTILES = f"""
SELECT 'slot' AS scope, route_id, departure_slot, {_QUANTILES} AND route_id || departure_slot IS NOT NULL
GROUP BY route_id, departure_slot
UNION ALL SELECT 'route', route_id, NULL, {_QUANTILES} AND route_id IS NOT NULL GROUP BY route_id
UNION ALL SELECT 'network', NULL, NULL, {_QUANTILES} HAVING count(*) > 0
"""

DELAY_FEATURE_MATRIX = f"""
WITH cells AS (
    SELECT operational_id, unnest(range(5)) AS block,
           unnest([route_name, departure_slot, bus_class, season_period, day_name]) AS value
    FROM trips
),
indicators AS (
    SELECT *, (4 + row_number() OVER (ORDER BY block, value NULLS LAST))::INT AS position
    FROM (SELECT block, value FROM cells UNION SELECT range, NULL FROM range(5))
),
hot AS (
    SELECT operational_id, list(position ORDER BY position) AS hot_positions
    FROM cells c JOIN indicators i ON c.block = i.block AND c.value IS NOT DISTINCT FROM i.value GROUP BY ALL
)
SELECT operational_id, coalesce(delay_minutes >= 30, false)::INT AS label,
       list_transform([distance_km, tickets_sold, occupancy_rate, demand_index, current_frequency],
                      lambda x: coalesce({finite_or_null("x")}, 0)) AS numeric_features,
       hot_positions, (SELECT max(position) + 1 FROM indicators) AS feature_count
FROM trips JOIN hot USING (operational_id)
"""
