"""DuckDB reference queries for the budget jobs that do not fit a model."""

from coachline.plans.common_sql import finite_or_null, total


def _z_score_sql(column: str) -> str:
    x = f"coalesce({finite_or_null(f'{column}::DOUBLE')}, 0)"
    return f"""CASE WHEN min({x}) OVER () = max({x}) OVER () THEN 0
        ELSE ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER () END"""


_SCORED_CTES = f"""
z AS (SELECT *, {_z_score_sql("budget_usage_pct")} AS usage_z, {_z_score_sql("abs(variance_amount)")} AS variance_z FROM finance),
scored AS (
    SELECT *, (abs(usage_z) + abs(variance_z)) / 2 AS anomaly_score,
           CASE WHEN (budget_usage_pct > 1 AND NOT isnan(budget_usage_pct)) OR round(anomaly_score, 9) >= 2
                THEN 'Anomaly' ELSE 'Normal' END AS anomaly_flag
    FROM z
)"""

BUDGET_ZSCORES = f"WITH {_SCORED_CTES} SELECT finance_id, usage_z, variance_z, anomaly_score, anomaly_flag FROM scored"

BUDGET_ANOMALIES_RULES = f"""
WITH {_SCORED_CTES}
SELECT *, greatest(actual_amount - budget_amount, 0) AS overbudget_amount FROM (
    SELECT budget_category, budget_status, anomaly_flag, count(*) AS record_count,
           {total("budget_amount")} AS budget_amount, {total("actual_amount")} AS actual_amount,
           {total("variance_amount")} AS variance_amount, avg({finite_or_null("budget_usage_pct")}) AS avg_budget_usage_pct,
           avg(anomaly_score) AS avg_anomaly_score
    FROM scored WHERE budget_category || budget_status IS NOT NULL GROUP BY ALL
)
"""

BUDGET_FEATURES_SCALED = f"""
SELECT finance_id, {_z_score_sql("budget_amount")} AS budget_amount_scaled, {_z_score_sql("actual_amount")} AS actual_amount_scaled,
       {_z_score_sql("variance_amount")} AS variance_amount_scaled, {_z_score_sql("budget_usage_pct")} AS budget_usage_pct_scaled,
       {_z_score_sql("total_operational_cost")} AS total_operational_cost_scaled
FROM finance
"""
