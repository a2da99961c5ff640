"""DuckDB reference queries for the route profitability jobs."""

from coachline.plans.common_sql import group_mode_sql, finite_or_null, total

_AVG_MARGIN = f"avg({finite_or_null('profit_margin')})"
_PROFITABILITY_STATUS = f"""CASE WHEN round({_AVG_MARGIN}, 9) < 0 THEN 'Rugi' WHEN round({_AVG_MARGIN}, 9) < 0.1 THEN 'Margin Tipis'
    ELSE 'Untung' END"""
_EARNINGS_AGGREGATES = f"{total('net_revenue')} AS net_revenue, {total('net_profit')} AS net_profit, {_AVG_MARGIN} AS avg_profit_margin"


def profitability_sql(source: str) -> str:
    """Build a query that aggregates the finance rows in ``source`` by route and ranks the routes by profit."""
    return f"""
SELECT route_id, route_name, count(*) AS trip_count, {total("tickets_sold")} AS tickets_sold,
       {total("net_revenue")} AS net_revenue, {total("total_operational_cost")} AS total_operational_cost,
       {total("net_profit")} AS net_profit, {_AVG_MARGIN} AS avg_profit_margin,
       avg({finite_or_null("break_even_load_factor")}) AS avg_break_even_load_factor, {_PROFITABILITY_STATUS} AS profitability_status,
       dense_rank() OVER (ORDER BY {total("net_profit")} DESC) AS profit_rank
FROM {source} WHERE route_id || route_name IS NOT NULL GROUP BY route_id, route_name
"""


ROUTE_PROFITABILITY = profitability_sql("finance")

MONTHLY_ROUTE_PROFIT = f"""
WITH months AS (
    SELECT route_id, date_trunc('month', date)::DATE AS month, count(*) AS trip_count, {_EARNINGS_AGGREGATES},
           {_PROFITABILITY_STATUS} AS profitability_status
    FROM finance WHERE route_id IS NOT NULL GROUP BY ALL
)
SELECT m.*, dense_rank() OVER (PARTITION BY m.month ORDER BY m.net_profit DESC) AS profit_rank,
       m.net_profit - earlier.net_profit AS profit_change
FROM months m LEFT JOIN months earlier ON earlier.route_id = m.route_id AND earlier.month + INTERVAL 1 MONTH = m.month
"""

ROUTE_SCORECARD = f"""
SELECT route_id, count(operational_id) AS trip_count, avg({finite_or_null("occupancy_rate")}) AS avg_occupancy_rate,
       avg({finite_or_null("passenger_rating")}) AS avg_passenger_rating, avg((delay_minutes >= 30)::INT) AS high_delay_share,
       main_complaint_category, count(finance_id) AS booking_count, {_EARNINGS_AGGREGATES},
       CASE WHEN booking_count > 0 THEN {_PROFITABILITY_STATUS} END AS profitability_status
FROM (FROM trips UNION ALL BY NAME FROM finance)
LEFT JOIN {group_mode_sql("trips", "route_id", "complaint_category", "main_complaint_category")} USING (route_id)
WHERE route_id IS NOT NULL GROUP BY route_id, main_complaint_category
"""
