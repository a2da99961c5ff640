"""DuckDB reference queries for the finance audits."""

from coachline.sources.schemas import FINANCE

FINANCE_ARITHMETIC_AUDIT = """
WITH checks(finance_id, column_name, stored_value, expected_value) AS (
    SELECT finance_id, 'settlement_diff', settlement_diff, net_revenue - settlement_amount FROM finance
    UNION ALL SELECT finance_id, 'net_profit', net_profit, net_revenue - total_operational_cost FROM finance
    UNION ALL SELECT finance_id, 'variance_amount', variance_amount, actual_amount - budget_amount FROM finance
)
SELECT *, abs(stored_value - expected_value) AS abs_error FROM checks
WHERE expected_value IS NOT NULL AND (stored_value IS NULL OR stored_value <> expected_value)
"""

FINANCE_DUPLICATE_ENTRIES = f"""
SELECT finance_id, min(finance_id) OVER w AS original_finance_id, count(*) OVER w AS copy_count,
       date, route_id, net_revenue
FROM finance WINDOW w AS (PARTITION BY {", ".join(FINANCE.columns[1:])}) QUALIFY finance_id > original_finance_id
"""
