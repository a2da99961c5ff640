"""DuckDB SQL equivalent of the category encoding job."""

CATEGORY_CODES = """
WITH cells AS (
    SELECT operational_id,
           unnest(['route_name', 'fleet_id', 'complaint_category', 'feedback_text_clean']) AS column_name,
           unnest([route_name, fleet_id, complaint_category, feedback_text_clean]) AS category_value
    FROM trips
)
SELECT column_name,
       CASE WHEN category_value IS NULL THEN 0
            ELSE row_number() OVER (PARTITION BY column_name, category_value IS NULL ORDER BY min(operational_id))
       END - 1 AS code,
       category_value, count(*) AS row_count, min(operational_id) AS first_operational_id
FROM cells GROUP BY column_name, category_value
"""
