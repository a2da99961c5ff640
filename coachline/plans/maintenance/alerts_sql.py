"""DuckDB SQL equivalents of the stock and certificate alert jobs."""

from coachline.plans.common_sql import group_mode_sql, round_half_even_sql
from coachline.plans.maintenance.rules_sql import CERTIFICATE_ALERT, STOCK_ALERT, latest

_PART_KEYS = "spare_part_id, spare_part_name, spare_part_category"
_STOCK_AGGREGATES = """min(stock_qty) AS min_stock_qty, avg(stock_qty) AS avg_stock_qty, avg(min_stock) AS avg_min_stock,
    avg(reorder_point) AS avg_reorder_point"""

SPAREPART_KIR_ALERTS = f"""
WITH parts AS (
    SELECT {_PART_KEYS}, {_STOCK_AGGREGATES}, count(*) FILTER (lower(reorder_status) = 'critical') AS critical_records
    FROM maintenance WHERE spare_part_id || spare_part_name || spare_part_category IS NOT NULL GROUP BY ALL
),
alerts AS (
    SELECT 'Spare Part' AS alert_type, {STOCK_ALERT} AS alert_level, spare_part_id AS entity_id,
           spare_part_name AS entity_name,
           printf('Stock min %d; avg stock %.1f; reorder point ', min_stock_qty, {round_half_even_sql("avg_stock_qty", 1)})
               || coalesce(printf('%.1f', {round_half_even_sql("avg_reorder_point", 1)}), 'nan') AS alert_detail,
           spare_part_category, avg_stock_qty, min_stock_qty, avg_min_stock, avg_reorder_point, critical_records,
           reorder_status
    FROM parts LEFT JOIN {group_mode_sql("maintenance", _PART_KEYS, "reorder_status", "reorder_status")} USING ({_PART_KEYS})
    UNION ALL BY NAME
    SELECT 'KIR' AS alert_type, {CERTIFICATE_ALERT} AS alert_level, fleet_id AS entity_id, fleet_id AS entity_name,
           printf('KIR status %s; expires in %s days', coalesce(kir_status, 'nan'),
                  coalesce(days_to_kir_expiry::VARCHAR, 'nan')) AS alert_detail,
           kir_expiry_date, days_to_kir_expiry, kir_status, inspection_result, action_recommendation
    FROM {latest()}
)
SELECT * FROM alerts WHERE alert_level <> 'OK'
"""

SPARE_PART_MONTHLY_STOCK = f"""
WITH months AS (
    SELECT spare_part_id, date_trunc('month', date)::DATE AS month, count(*) AS record_count, {_STOCK_AGGREGATES},
           last(stock_qty ORDER BY date, maintenance_id) FILTER (stock_qty IS NOT NULL) AS closing_stock_qty
    FROM maintenance WHERE spare_part_id IS NOT NULL GROUP BY ALL
)
SELECT *, {STOCK_ALERT} AS alert_level FROM months
"""
