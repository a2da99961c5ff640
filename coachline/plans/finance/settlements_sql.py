"""DuckDB reference queries for the settlement jobs."""

from coachline.plans.common_sql import level, total


def reconciliation_sql(source: str) -> str:
    """Build the settlement reconciliation query over the finance rows in ``source``."""
    return f"""
SELECT sales_channel, settlement_status, count(*) AS transaction_count, {total("tickets_sold")} AS tickets_sold,
       {total("net_revenue")} AS net_revenue, {total("settlement_amount")} AS settlement_amount,
       {total("settlement_diff")} AS total_settlement_diff, avg(abs(settlement_diff)) AS avg_abs_settlement_diff,
       max(abs(settlement_diff)) AS max_abs_settlement_diff,
       {level("avg_abs_settlement_diff", 10000, 50000)} AS reconciliation_priority
FROM {source} WHERE sales_channel || settlement_status IS NOT NULL GROUP BY sales_channel, settlement_status
"""


SETTLEMENT_RECON = reconciliation_sql("finance")

SETTLEMENT_EXCEPTIONS = """
WITH unmatched AS (
    SELECT *, date_trunc('month', date)::DATE AS month FROM finance
    WHERE lower(settlement_status) IS DISTINCT FROM 'cocok' AND sales_channel IS NOT NULL
)
SELECT sales_channel, month,
       (row_number() OVER (w ORDER BY abs(settlement_diff) DESC NULLS LAST, finance_id))::INT AS exception_rank,
       finance_id, settlement_status, settlement_diff, count(*) OVER w AS unmatched_count,
       coalesce(sum(abs(settlement_diff)) OVER w, 0)::BIGINT AS unmatched_abs_diff
FROM unmatched WINDOW w AS (PARTITION BY sales_channel, month) QUALIFY exception_rank <= 10
"""
