"""Budget anomaly detection using an isolation forest or z-score rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import materialize, ensure_parallelism
from coachline.functions.aggregates import finite_mean, row_count, total
from coachline.functions.labels import first_match
from coachline.functions.numeric import clip, round_for_comparison
from coachline.models.isolation_forest import fit_forest
from coachline.operators.grouping import aggregate_by_keys
from coachline.operators.joins import LookupTable
from coachline.operators.quantiles import quantile
from coachline.operators.scaling import mean_and_stddev, standardize, z_score
from coachline.plans.report import HeadlineMetric, Report
from coachline.sources.schemas import FINANCE
from coachline.sources.tables import read_table

ANOMALY, NORMAL = "Anomaly", "Normal"
# Input features for the isolation forest.
FEATURES = (
    "budget_amount",
    "actual_amount",
    "variance_amount",
    "budget_usage_pct",
    "total_operational_cost",
)
MIN_FOREST_ROWS = 50
# The forest flags scores above this quantile; the rule flags a mean absolute z-score at or above the threshold.
INLIER_FRACTION = 0.92
Z_SCORE_THRESHOLD = 2

_BUDGET_GROUP_KEYS = ("budget_category", "budget_status")


def compute_spending_baseline(
    finance: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``baseline`` mean and stddev of budget usage and absolute variance, overall or per group."""
    usage = mean_and_stddev("budget_usage_pct")
    variance = mean_and_stddev(F.abs("variance_amount"))
    return finance.groupBy(*within).agg(
        F.struct(usage.alias("usage"), variance.alias("variance")).alias("baseline")
    )


def score_against_baseline(finance: DataFrame, baseline: Column) -> DataFrame:
    """Add usage and variance z-scores, their mean absolute value as ``anomaly_score``, and ``anomaly_flag``.

    ``baseline`` comes from `compute_spending_baseline`. A row is flagged if it is an outlier or is over
    budget by any amount, which includes any spending against a zero budget.
    """
    scored = finance.withColumn("_baseline", baseline).withColumns(
        {
            "usage_z": z_score("budget_usage_pct", F.col("_baseline.usage")),
            "variance_z": z_score(
                F.abs("variance_amount"), F.col("_baseline.variance")
            ),
        }
    )
    score = (F.abs("usage_z") + F.abs("variance_z")) / 2
    is_over_budget = (F.col("budget_usage_pct") > 1) & ~F.isnan("budget_usage_pct")
    flag = first_match(
        {ANOMALY: is_over_budget | (round_for_comparison(score) >= Z_SCORE_THRESHOLD)},
        NORMAL,
    )
    return scored.withColumns({"anomaly_score": score, "anomaly_flag": flag}).drop(
        "_baseline"
    )


def score_by_rule(finance: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Apply `score_against_baseline` using the overall baseline, or that of each ``within`` group."""
    if not within:
        return score_against_baseline(
            finance, compute_spending_baseline(finance).scalar()
        )
    with_baseline = LookupTable(
        compute_spending_baseline(finance, within), within
    ).join(finance, row_id=[FINANCE.id_column])
    return score_against_baseline(with_baseline, F.col("baseline")).drop("baseline")


def score_by_isolation_forest(finance: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` with the isolation forest ``anomaly_score`` and an ``anomaly_flag`` marking the top 8%."""
    forest = fit_forest(finance, "finance_id", FEATURES)
    features_df = ensure_parallelism(
        finance.select(*dict.fromkeys([*keep_columns, *FEATURES]))
    )
    scored = materialize(
        features_df.select(*keep_columns, forest.score().alias("anomaly_score"))
    )
    threshold = quantile(scored, "anomaly_score", INLIER_FRACTION)
    return scored.withColumn(
        "anomaly_flag",
        first_match({ANOMALY: F.col("anomaly_score") > F.lit(threshold)}, NORMAL),
    )


class BudgetAnomalies(Report):
    """Spending by category, status and anomaly flag, sorted with anomalies first, then by descending budget usage."""

    code = "I3.3"
    title = "budget_anomalies"
    source = FINANCE
    method = "Estimation / Classification"
    metric_name = "Anomaly Group Count"
    key = (*_BUDGET_GROUP_KEYS, "anomaly_flag")

    def data_allows_model(self) -> bool:
        return self.records.count() >= MIN_FOREST_ROWS

    def build(self) -> DataFrame:
        amount_columns = ("budget_amount", "actual_amount", "variance_amount")
        if self.uses_model:
            scored = score_by_isolation_forest(
                self.records, *_BUDGET_GROUP_KEYS, *amount_columns, "budget_usage_pct"
            )
        else:
            scored = score_by_rule(self.records, self.within)
        return aggregate_by_keys(
            scored,
            [*self.within, *self.key],
            record_count=row_count(),
            **{name: total(name) for name in amount_columns},
            avg_budget_usage_pct=finite_mean("budget_usage_pct"),
            avg_anomaly_score=F.avg("anomaly_score"),
            overbudget_amount=clip(
                total("actual_amount") - total("budget_amount"), lower=0
            ),
        ).orderBy(
            *self.within,
            "anomaly_flag",
            F.desc("avg_budget_usage_pct"),
            *_BUDGET_GROUP_KEYS,
        )

    def flagged(self) -> DataFrame:
        return self.table.filter(F.col("anomaly_flag") == ANOMALY)

    def headline(self) -> HeadlineMetric:
        method = (
            "Isolation forest"
            if self.uses_model
            else "Rule: overspending or an outlying z-score"
        )
        return HeadlineMetric(
            self.flagged().count(), f"{method}; report rows flagged {ANOMALY}."
        )


@job
def budget_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by budget category, status and isolation forest anomaly flag."""
    return BudgetAnomalies(read_table(spark, data_dir, FINANCE)).table


@job
def budget_anomalies_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by budget category, status and rule-based anomaly flag (over budget or z-score outlier)."""
    return BudgetAnomalies(read_table(spark, data_dir, FINANCE), use_models=False).table


@job
def budget_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores and anomaly flag of each budget line so that the anomaly totals can be audited."""
    scored = score_by_rule(read_table(spark, data_dir, FINANCE))
    return scored.select(
        "finance_id", "usage_z", "variance_z", "anomaly_score", "anomaly_flag"
    )


@job
def budget_isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each budget line with an isolation forest and flag the top 8% as anomalies."""
    return score_by_isolation_forest(read_table(spark, data_dir, FINANCE), "finance_id")


@job
def budget_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the five budget features to zero mean and unit variance, as input for outlier models."""
    scaled_columns = {f"{name}_scaled": name for name in FEATURES}
    return standardize(read_table(spark, data_dir, FINANCE), scaled_columns).select(
        "finance_id", *scaled_columns
    )
