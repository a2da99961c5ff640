"""DuckDB reference query for the expected contents of the finance CSV export when read back."""

from coachline.plans.common_sql import finite_or_null

EXPORT_FINANCE_CSV = f"""
SELECT * REPLACE (
    strftime(date, '%Y-%m-%d') AS date, nullif(route_id, '') AS route_id, nullif(route_name, '') AS route_name,
    nullif(sales_channel, '') AS sales_channel, nullif(settlement_status, '') AS settlement_status,
    nullif(budget_category, '') AS budget_category, nullif(budget_status, '') AS budget_status,
    {finite_or_null("profit_margin")} AS profit_margin, {finite_or_null("budget_usage_pct")} AS budget_usage_pct,
    {finite_or_null("break_even_load_factor")} AS break_even_load_factor
) FROM finance
"""
