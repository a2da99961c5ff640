"""DuckDB SQL equivalents of the vehicle history jobs."""

from coachline.plans.common_sql import group_mode_sql, finite_or_null, total
from coachline.plans.maintenance.rules_sql import NOT_ROADWORTHY, FLEET_STATUS, latest

_LATEST_DAILY_INSPECTIONS = latest(keys="fleet_id, date")

VEHICLE_HEALTH_FILLED = """
WITH readings AS (
    SELECT fleet_id, date, avg(health_score) AS score FROM maintenance WHERE isfinite(health_score) GROUP BY ALL
),
calendar AS (
    SELECT fleet_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM maintenance WHERE fleet_id IS NOT NULL GROUP BY fleet_id
)
SELECT c.*,
       CASE WHEN b.date < a.date THEN b.score + (a.score - b.score) * (c.date - b.date) / (a.date - b.date)
            ELSE coalesce(b.score, a.score) END AS health_score,
       CASE WHEN b.date = a.date THEN 'observed' WHEN b.date < a.date THEN 'interpolated'
            WHEN coalesce(b.date, a.date) IS NOT NULL THEN 'edge' ELSE 'none' END AS source
FROM calendar c
ASOF LEFT JOIN readings b ON b.fleet_id = c.fleet_id AND c.date >= b.date
ASOF LEFT JOIN readings a ON a.fleet_id = c.fleet_id AND c.date <= a.date
"""

RECENT_VEHICLE_HEALTH = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY fleet_id ORDER BY date DESC, maintenance_id DESC) <= 7 AS recent
    FROM maintenance WHERE fleet_id IS NOT NULL
)
SELECT fleet_id, count(*) FILTER (recent) AS recent_count, count(*) FILTER (NOT recent) AS earlier_count,
       min(date) FILTER (recent) AS recent_since,
       avg({finite_or_null("health_score")}) FILTER (recent) AS recent_health,
       avg({finite_or_null("health_score")}) FILTER (NOT recent) AS earlier_health,
       coalesce(sum({finite_or_null("downtime_hours")}) FILTER (recent), 0) AS recent_downtime_hours,
       count(*) FILTER (recent AND lower(recurring_issue) = 'ya') AS recent_recurring_count
FROM marked GROUP BY fleet_id
"""

FLEET_STATUS_DAILY = f"""
WITH calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM maintenance),
states AS (
    SELECT days.date, {FLEET_STATUS} AS status
    FROM (SELECT * FROM calendar, (SELECT DISTINCT fleet_id FROM maintenance)) days
    ASOF JOIN {_LATEST_DAILY_INSPECTIONS} checks ON checks.fleet_id = days.fleet_id AND days.date >= checks.date
)
SELECT date, count(*) FILTER (status = 'Tidak Layak Jalan') AS unfit_count,
       count(*) FILTER (status = 'Butuh Servis') AS service_count,
       count(*) FILTER (status = 'Siap Jalan') AS ready_count
FROM calendar LEFT JOIN states USING (date) GROUP BY date
"""

TRIPS_ON_UNFIT_VEHICLES = f"""
SELECT * FROM (
    SELECT operational_id, t.date, route_id, t.fleet_id, maintenance_id, (t.date - m.date)::INT AS days_since_check,
           {NOT_ROADWORTHY} AS not_roadworthy,
           coalesce(lower(kir_status) IS DISTINCT FROM 'aktif' OR days_to_kir_expiry <= t.date - m.date, false)
               AS certificate_invalid
    FROM trips t ASOF JOIN {_LATEST_DAILY_INSPECTIONS} m ON m.fleet_id = t.fleet_id AND t.date >= m.date
) WHERE not_roadworthy OR certificate_invalid
"""

VEHICLE_SCORECARD = f"""
WITH vehicles AS (
    SELECT fleet_id, count(operational_id) AS trip_count, {total("distance_km")} AS distance_km,
           count(*) FILTER (delay_minutes >= 30) AS high_delay_count, count(maintenance_id) AS check_count,
           coalesce(sum({finite_or_null("downtime_hours")}), 0) AS downtime_hours
    FROM (FROM trips UNION ALL BY NAME FROM maintenance) WHERE fleet_id IS NOT NULL GROUP BY fleet_id
),
last_checks AS (SELECT fleet_id, date AS last_check_date, {FLEET_STATUS} AS predicted_fleet_status FROM {latest()})
SELECT fleet_id, trip_count, distance_km, high_delay_count, main_route_id, check_count, downtime_hours,
       last_check_date, predicted_fleet_status
FROM vehicles LEFT JOIN last_checks USING (fleet_id)
LEFT JOIN {group_mode_sql("trips", "fleet_id", "route_id", "main_route_id")} USING (fleet_id)
"""
