"""DuckDB SQL equivalents of the forecast jobs that require no model fitting."""

from coachline.plans.common_sql import round_half_even_sql
from coachline.plans.operations.demand_sql import (
    FILLED_SERIES_CTES,
    SERIES_KEYS,
    SERIES_TRIPS,
)

_FLAT_FORECAST_CTES = f"""
{FILLED_SERIES_CTES},
seats AS (SELECT route_id, departure_slot, avg(capacity_seats) AS capacity FROM trips GROUP BY ALL),
ends AS (
    SELECT {SERIES_KEYS}, max(date) AS last_date, greatest(arg_max(trailing_mean, date), 0) AS demand
    FROM averaged GROUP BY ALL
),
flat AS (
    SELECT *, CASE WHEN capacity > 0 THEN ceil(round(demand / capacity, 9))::BIGINT END AS needed
    FROM ends LEFT JOIN seats USING (route_id, departure_slot)
)"""

FORECAST_DEMAND_RULES = f"""
WITH {_FLAT_FORECAST_CTES}
SELECT last_date + ahead::INT AS forecast_date, {SERIES_KEYS}, {round_half_even_sql("demand", 2)} AS predicted_tickets_sold,
       {round_half_even_sql("capacity", 2)} AS avg_capacity_seats, needed AS recommended_frequency_python,
       'rolling_average' AS model_method
FROM flat, range(1, 8) days(ahead)
"""

DEPARTURE_GAP_PLAN = f"""
WITH {_FLAT_FORECAST_CTES},
timetable AS (
    SELECT {SERIES_KEYS}, avg(current_frequency) AS current_frequency
    FROM {SERIES_TRIPS} AND current_frequency IS NOT NULL GROUP BY {SERIES_KEYS}, date
    QUALIFY date = max(date) OVER (PARTITION BY {SERIES_KEYS})
)
SELECT {SERIES_KEYS}, last_date, needed AS needed_frequency, current_frequency,
       needed - current_frequency AS frequency_gap,
       CASE sign(frequency_gap) WHEN 1 THEN 'add' WHEN -1 THEN 'cut' WHEN 0 THEN 'keep' END AS advice
FROM flat LEFT JOIN timetable USING ({SERIES_KEYS})
"""

FORECAST_METHOD_CHOICE = f"""
WITH {FILLED_SERIES_CTES},
gaps AS (SELECT *, date - lag(date) OVER (PARTITION BY {SERIES_KEYS} ORDER BY date) - 1 AS gap FROM daily)
SELECT {SERIES_KEYS}, min(date) AS first_date, max(date) AS last_date, max(date) - min(date) + 1 AS day_count,
       count(*) AS observed_days, coalesce(max(gap), 0) AS longest_gap_days,
       count(DISTINCT sold) = 1 AS is_constant,
       CASE WHEN day_count >= 28 AND NOT is_constant THEN 'holt_winters' ELSE 'rolling_average' END AS model_method
FROM gaps GROUP BY {SERIES_KEYS}
"""

HOLT_WINTERS_FIXED = f"""
WITH RECURSIVE {FILLED_SERIES_CTES},
long_series AS (
    SELECT row_number() OVER (ORDER BY {SERIES_KEYS}) AS id, {SERIES_KEYS}, max(date) AS last_date,
           list(tickets_sold ORDER BY date) AS y
    FROM filled GROUP BY {SERIES_KEYS} HAVING count(*) >= 28
),
smoothing AS (
    SELECT id, 0 AS done, list_avg(y[1:7]) AS level, (list_avg(y[8:14]) - list_avg(y[1:7])) / 7 AS trend,
           list_transform(y[1:7], lambda v: v - list_avg(y[1:7])) AS season
    FROM long_series
    UNION ALL
    SELECT id, done + 1, level + trend + 0.3 * e, trend + 0.015 * e,
           list_transform(season, lambda s, i: CASE WHEN i = done % 7 + 1 THEN s + 0.2 * e ELSE s END)
    FROM (
        SELECT smoothing.*, y[done + 1] - level - trend - season[done % 7 + 1] AS e
        FROM smoothing JOIN long_series USING (id) WHERE done < len(y)
    )
)
SELECT {SERIES_KEYS}, ahead::INT AS horizon, last_date + ahead::INT AS forecast_date,
       level + ahead * trend + season[(done + ahead - 1) % 7 + 1] AS forecast
FROM smoothing JOIN long_series USING (id), range(1, 8) days(ahead) WHERE done = len(y)
"""

ROLLING_ORIGIN_MAPE = f"""
WITH {FILLED_SERIES_CTES},
origins AS (
    SELECT {SERIES_KEYS}, ahead::INT AS horizon, date + ahead::INT AS date, trailing_mean
    FROM averaged, range(1, 8) days(ahead)
)
SELECT {SERIES_KEYS}, horizon, count(*) AS pair_count, avg(abs(tickets_sold - trailing_mean) / abs(tickets_sold)) AS mape
FROM origins JOIN filled USING ({SERIES_KEYS}, date) WHERE abs(tickets_sold) > 1e-9 GROUP BY ALL
"""
