"""DuckDB SQL equivalents of the daily demand jobs."""

from coachline.plans.common_sql import finite_or_null, total

SERIES_KEYS = "route_id, route_name, departure_slot"
SERIES_TRIPS = "trips WHERE route_id IS NOT NULL AND route_name IS NOT NULL AND departure_slot IS NOT NULL"

FILLED_SERIES_CTES = f"""
daily AS (SELECT {SERIES_KEYS}, date, {total("tickets_sold")}::DOUBLE AS sold FROM {SERIES_TRIPS} GROUP BY ALL),
calendar AS (
    SELECT {SERIES_KEYS}, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily GROUP BY {SERIES_KEYS}
),
filled AS (
    SELECT c.*, b.date = c.date AS observed,
           CASE WHEN observed THEN b.sold
                ELSE b.sold + (a.sold - b.sold) * (c.date - b.date) / (a.date - b.date) END AS tickets_sold
    FROM calendar c
    ASOF JOIN daily b ON b.route_id = c.route_id AND b.route_name = c.route_name
                     AND b.departure_slot = c.departure_slot AND c.date >= b.date
    ASOF JOIN daily a ON a.route_id = c.route_id AND a.route_name = c.route_name
                     AND a.departure_slot = c.departure_slot AND c.date <= a.date
),
averaged AS (
    SELECT *, avg(tickets_sold) OVER (PARTITION BY {SERIES_KEYS} ORDER BY date ROWS 6 PRECEDING) AS trailing_mean
    FROM filled
)"""

DAILY_DEMAND_ROLLUP = f"""
SELECT {SERIES_KEYS}, date, count(*) AS trip_count, {total("tickets_sold")} AS tickets_sold,
       avg({finite_or_null("occupancy_rate")}) AS occupancy_rate, avg(current_frequency) AS current_frequency,
       avg(recommended_frequency) AS recommended_frequency_actual
FROM {SERIES_TRIPS} GROUP BY ALL
"""

DEMAND_SERIES_FILLED = f"WITH {FILLED_SERIES_CTES} SELECT * FROM averaged"
