"""Tests for isolation forest anomaly scoring of budget line items."""

import math

import numpy as np
import pandas as pd
import pytest

from coachline.models.isolation_forest import average_path_length
from coachline.plans.finance import budget
from coachline.sources.schemas import FINANCE
from coachline.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, collect_column, make_dataframe


@pytest.fixture(scope="module", params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    scores_pdf = budget.budget_isolation_scores(spark, data_dir).toPandas()
    return pd.read_parquet(f"{data_dir}/finance.parquet").merge(
        scores_pdf, how="outer", validate="one_to_one"
    )


def test_average_path_length():
    assert [average_path_length(n) for n in (1, 2, 3)] == pytest.approx([0, 1, 5 / 3])


def test_scores_match_reference_forest_on_standardized_features(lines):
    features = np.nan_to_num(
        lines[list(budget.FEATURES)].to_numpy(float), posinf=0, neginf=0
    )
    expected = brute_force.isolation_scores(
        (features - features.mean(axis=0)) / features.std(axis=0)
    )
    assert np.abs(lines.anomaly_score - expected).mean() < 0.02
    assert np.corrcoef(lines.anomaly_score, expected)[0, 1] > 0.97


def test_scores_above_92nd_percentile_are_flagged(lines):
    assert lines.anomaly_score.between(0, 1, inclusive="right").all()
    assert (
        (lines.anomaly_flag == "Anomaly")
        == (lines.anomaly_score > lines.anomaly_score.quantile(0.92))
    ).all()


def test_identical_features_have_identical_scores(lines):
    assert (
        lines.groupby(list(budget.FEATURES), dropna=False).anomaly_score.nunique().max()
        == 1
    )


def test_report_aggregates_match_row_scores_after_repartitioning(
    spark, data_dir, lines
):
    group_keys = ["budget_category", "budget_status", "anomaly_flag"]
    report = budget.BudgetAnomalies(read_table(spark, data_dir, FINANCE).repartition(5))
    actual_pdf = report.table.toPandas().set_index(group_keys)
    groups = lines.groupby(group_keys)
    assert actual_pdf.record_count.to_dict() == groups.size().to_dict()
    assert actual_pdf.actual_amount.to_dict() == groups.actual_amount.sum().to_dict()
    assert actual_pdf.avg_anomaly_score.to_dict() == pytest.approx(
        groups.anomaly_score.mean().to_dict()
    )
    assert report.headline().value == sum(
        flag == "Anomaly" for *_, flag in actual_pdf.index
    )


def test_injected_outlier_has_highest_score(spark):
    inliers = [
        {"budget_amount": 1000 + n % 17, "actual_amount": 990 + n % 23}
        for n in range(300)
    ]
    scored_df = budget.score_by_isolation_forest(
        make_dataframe(spark, FINANCE, [*inliers, {"actual_amount": 10**9}]),
        "finance_id",
    )
    assert collect_column(scored_df.orderBy("anomaly_score"), "finance_id")[-1] == 301


@pytest.mark.parametrize("rows", [1, 2, 60])
def test_identical_rows_are_not_flagged(spark, rows):
    scored_df = budget.score_by_isolation_forest(
        make_dataframe(spark, FINANCE, [{"budget_amount": 5}] * rows)
    )
    assert collect_column(scored_df, "anomaly_score") == pytest.approx([0.5] * rows)
    assert set(collect_column(scored_df, "anomaly_flag")) == {"Normal"}


def test_small_table_falls_back_to_rule_based_scoring(spark):
    base_row = {"budget_category": "Fuel", "budget_status": "Exceeded"}
    df = make_dataframe(
        spark,
        FINANCE,
        [base_row | {"budget_usage_pct": x} for x in [0.5] * 47 + [math.inf, math.nan]],
    )
    assert_same_rows(
        budget.BudgetAnomalies(df).table,
        budget.BudgetAnomalies(df, use_models=False).table,
    )
    assert budget.BudgetAnomalies(df.union(df.limit(1))).uses_model
