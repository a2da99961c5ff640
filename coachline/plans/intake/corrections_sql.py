"""DuckDB reference queries that compute the expected stored tables after corrections as full rebuilds."""

from coachline.plans.common_sql import corrected, finite_or_null, total
from coachline.plans.finance.routes_sql import profitability_sql
from coachline.plans.maintenance.rules_sql import latest
from coachline.plans.operations.demand_sql import SERIES_KEYS

_CORRECTED_TRIPS_CTES = corrected("trips", "trip_updates", "operational_id")

UPSERT_TRIPS = f"WITH {_CORRECTED_TRIPS_CTES} SELECT * EXCLUDE (update_id), update_id AS last_update_id FROM merged"

DAILY_DEMAND_BACKFILL = f"""
WITH {_CORRECTED_TRIPS_CTES},
touched AS (SELECT date FROM winners UNION SELECT date FROM trips SEMI JOIN winners USING (operational_id))
SELECT {SERIES_KEYS}, date, count(*) AS trip_count, {total("tickets_sold")} AS tickets_sold,
       date IN (SELECT date FROM touched) AS refreshed
FROM merged WHERE route_id || route_name || departure_slot IS NOT NULL GROUP BY {SERIES_KEYS}, date
"""

FLEET_SNAPSHOT_MERGE = f"""
WITH {corrected("maintenance", "maintenance_updates", "maintenance_id")},
earlier AS (SELECT fleet_id, maintenance_id AS previous_maintenance_id FROM {latest()})
SELECT fleet_id, previous_maintenance_id, maintenance_id, date, {finite_or_null("health_score")} AS health_score, risk_score,
       fleet_status, kir_status,
       CASE WHEN previous_maintenance_id IS NULL THEN 'added' WHEN maintenance_id IS NULL THEN 'removed'
            WHEN previous_maintenance_id <> maintenance_id THEN 'replaced'
            WHEN maintenance_id IN (SELECT maintenance_id FROM winners) THEN 'corrected' ELSE 'kept' END AS change_type
FROM earlier FULL JOIN {latest("merged")} USING (fleet_id)
"""

ROUTE_PROFITABILITY_REFRESH = f"""
WITH {corrected("finance", "finance_updates", "finance_id")}
SELECT route_id, route_name, now.trip_count, now.net_revenue, now.net_profit, now.avg_profit_margin,
       now.profitability_status, now.profit_rank, earlier.net_profit AS previous_net_profit,
       earlier.profit_rank AS previous_profit_rank
FROM ({profitability_sql("merged")}) now LEFT JOIN ({profitability_sql("finance")}) earlier USING (route_id, route_name)
"""
