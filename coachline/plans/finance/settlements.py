"""Reconciliation of booked revenue against the amounts settled by each sales channel."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import materialize
from coachline.functions.aggregates import row_count, total
from coachline.functions.columns import month_start, all_not_null
from coachline.functions.labels import bin_label, equals_ignore_case
from coachline.operators.grouping import aggregate_by_keys, top_per_group
from coachline.plans.report import HeadlineMetric, Report
from coachline.sources.schemas import FINANCE
from coachline.sources.tables import read_table

# The status of a settlement that matches its revenue.
MATCHED = "cocok"
# Inclusive upper bounds on the mean absolute difference for Low and Medium priority.
PRIORITY_THRESHOLDS = (10_000, 50_000)
TOP_N_EXCEPTIONS = 10

_GROUP_KEYS = ("sales_channel", "settlement_status")
# Input columns required by `settlement_totals`.
SETTLEMENT_COLUMNS = (
    *_GROUP_KEYS,
    "tickets_sold",
    "net_revenue",
    "settlement_amount",
    "settlement_diff",
)
_SUM_COLUMNS = (
    "transaction_count",
    "tickets_sold",
    "net_revenue",
    "settlement_amount",
    "total_settlement_diff",
)
_LISTED = "_listed"


def is_unmatched() -> Column:
    """Return whether the settlement status is null or anything other than matched."""
    return ~equals_ignore_case("settlement_status", MATCHED)


def settlement_totals(finance: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute counts, sums and the maximum absolute difference per ``within`` group, channel and status."""
    abs_diff = F.abs("settlement_diff")
    return aggregate_by_keys(
        finance,
        [*within, *_GROUP_KEYS],
        transaction_count=row_count(),
        tickets_sold=total("tickets_sold"),
        net_revenue=total("net_revenue"),
        settlement_amount=total("settlement_amount"),
        total_settlement_diff=total("settlement_diff"),
        gap_sum=F.sum(abs_diff),
        gap_count=F.count(abs_diff),
        gap_max=F.max(abs_diff),
    )


def merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `settlement_totals` into overall totals per channel and status."""
    sums = {name: F.sum(name) for name in (*_SUM_COLUMNS, "gap_sum", "gap_count")}
    return aggregate_by_keys(
        partial_totals, _GROUP_KEYS, **sums, gap_max=F.max("gap_max")
    )


def reconcile(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build the reconciliation report from `settlement_totals`, sorted by descending mean absolute difference."""
    mean_abs_diff = F.try_divide("gap_sum", "gap_count")
    return totals.select(
        *within,
        *_GROUP_KEYS,
        *_SUM_COLUMNS,
        mean_abs_diff.alias("avg_abs_settlement_diff"),
        F.col("gap_max").alias("max_abs_settlement_diff"),
        bin_label(mean_abs_diff, PRIORITY_THRESHOLDS).alias("reconciliation_priority"),
    ).orderBy(*within, F.desc("avg_abs_settlement_diff"), *_GROUP_KEYS)


def get_top_exceptions(finance: DataFrame, top_n: int = TOP_N_EXCEPTIONS) -> DataFrame:
    """Return the ``top_n`` unmatched settlements by absolute difference for each channel and month.

    Each row also includes totals over all unmatched settlements in its channel and month.
    """
    keys = ["sales_channel", "month"]
    unmatched = finance.filter(
        is_unmatched() & F.isnotnull("sales_channel")
    ).withColumn("month", month_start("date"))
    abs_diff = F.abs("settlement_diff")
    top_unmatched = top_per_group(
        unmatched, keys, [abs_diff.desc(), "finance_id"], top_n, "exception_rank"
    )
    totals = aggregate_by_keys(
        unmatched, keys, unmatched_count=row_count(), unmatched_abs_diff=total(abs_diff)
    )
    exceptions = top_unmatched.select(
        *keys, "exception_rank", "finance_id", "settlement_status", "settlement_diff"
    )
    return exceptions.join(totals, keys)


class SettlementRecon(Report):
    """Settlement differences by channel and unnormalized status. Stored differences are used as is, not recomputed."""

    code = "I3.1"
    title = "settlement_recon"
    source = FINANCE
    method = "Classification / Rule-Based Reconciliation"
    metric_name = "Non-Matched Transaction Count"
    key = _GROUP_KEYS

    @cached_property
    def totals(self) -> DataFrame:
        """The `settlement_totals` shared by the report table and the headline metric.

        Records with a null channel or status count only toward the headline metric. Their groups have ``_listed``
        set to false, null keys replaced by empty strings, and amounts excluded.
        """
        masked_amounts = {
            name: F.when(F.col(_LISTED), F.col(name))
            for name in SETTLEMENT_COLUMNS
            if name not in _GROUP_KEYS
        }
        records = (
            self.records.withColumn(_LISTED, all_not_null(_GROUP_KEYS))
            .withColumns(masked_amounts)
            .fillna("", _GROUP_KEYS)
        )
        return settlement_totals(records, [*self.within, _LISTED])

    def keep_table(self) -> DataFrame:
        self.totals = materialize(self.totals)
        return super().keep_table()

    def build(self) -> DataFrame:
        return reconcile(self.totals.filter(_LISTED), self.within)

    def flagged(self) -> DataFrame:
        return self.totals.filter(is_unmatched())

    def flagged_count(self) -> Column:
        return total("transaction_count")

    def headline(self) -> HeadlineMetric:
        return HeadlineMetric(
            self.flagged().agg(self.flagged_count()).first()[0],
            "Finance rows not marked as matched.",
        )


@job
def settlement_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlement differences and reconciliation priority per sales channel and status."""
    return SettlementRecon(read_table(spark, data_dir, FINANCE)).table


@job
def settlement_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten unmatched settlements by absolute difference per sales channel and month, for review."""
    return get_top_exceptions(read_table(spark, data_dir, FINANCE))
