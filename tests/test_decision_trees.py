"""Tests for the train/test split, decision tree training, and the delay and fleet status models."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from coachline.functions.numeric import clean_numeric
from coachline.models import decision_tree, tree_counts
from coachline.models.decision_tree import (
    DecisionTree,
    TreeSettings,
    fit_tree,
    fit_trees,
)
from coachline.operators import sampling
from coachline.operators.sampling import StratifiedSplit
from coachline.plans import suite
from coachline.plans.maintenance import health
from coachline.plans.operations import delay_model
from coachline.sources.schemas import MAINTENANCE, TRIPS
from coachline.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    make_dataframe,
    read_rows,
    collect_rows,
    settings,
    write_tables,
)


def to_feature_matrix(pdf, columns):
    return np.nan_to_num(pdf[list(columns)].to_numpy(float), posinf=0, neginf=0)


def assert_stratified_quarter_holdout(pdf, label_col):
    for _, class_rows in pdf.groupby(label_col, dropna=False):
        assert abs((class_rows.split == "test").sum() - len(class_rows) / 4) <= max(
            1, len(class_rows) / 1000
        )


@pytest.fixture(scope="module", params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def delay_report(spark, data_dir):
    return delay_model.DelayRisk(read_table(spark, data_dir, TRIPS))


@pytest.fixture(scope="module")
def scored_trips(spark, data_dir):
    scored = delay_model.trip_delay_probabilities(spark, data_dir).toPandas()
    return pd.read_parquet(f"{data_dir}/trips.parquet").merge(
        scored, how="outer", validate="one_to_one"
    )


@pytest.fixture(scope="module")
def health_report(spark, data_dir):
    return health.FleetHealth(read_table(spark, data_dir, MAINTENANCE))


@pytest.fixture(scope="module")
def scored_checks(spark, data_dir):
    scored = health.fleet_status_predictions(spark, data_dir).toPandas()
    return pd.read_parquet(f"{data_dir}/maintenance.parquet").merge(
        scored, how="outer", validate="one_to_one"
    )


@pytest.mark.parametrize(
    "bins_per_magnitude", [128, 0.1], ids=["fine bins", "bins that need a second pass"]
)
def test_stratified_split_is_within_one_row_for_all_class_sizes(
    spark, monkeypatch, bins_per_magnitude
):
    monkeypatch.setattr(sampling, "_BINS_PER_MAGNITUDE", bins_per_magnitude)
    df = spark.range(100_000).withColumn(
        "label", F.nullif(F.floor(F.sqrt("id")), F.lit(7))
    )
    assert_stratified_quarter_holdout(
        StratifiedSplit(df, "id", "label").rows.toArrow().to_pandas(), "label"
    )


def test_singleton_class_disables_stratification(spark):
    df = spark.range(200).withColumn("label", F.least("id", F.lit(150)))
    split = StratifiedSplit(df, "id", "label", pool_if_lone=True)
    assert split.class_count == 151
    assert Counter(collect_column(split.rows, "split"))["test"] == 50


def test_high_cardinality_status_preserves_split_leaf_limits_and_accuracy(
    spark, larger_dir, tmp_path
):
    inspections = read_rows(larger_dir, "maintenance")
    for i, inspection in enumerate(inspections[::4]):
        inspection["fleet_status"] = f"status {i % 1000}"
    data_dir = write_tables(tmp_path, maintenance=inspections)
    predictions = health.fleet_status_predictions(spark, data_dir).toPandas()
    scored = (
        pd.DataFrame(inspections)
        .drop(columns="fleet_status")
        .merge(predictions, validate="one_to_one")
        .fillna({"fleet_status": ""})
    )
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert (
        len(scored) == len(inspections) and abs(len(test) - len(inspections) / 4) <= 1
    )
    assert train.leaf_id.nunique() <= 32 and train.leaf_id.value_counts().min() >= 30
    correct_count = (train.fleet_status == train.predicted_fleet_status).sum()
    assert (
        correct_count
        == train.groupby("leaf_id")
        .fleet_status.agg(lambda labels: labels.value_counts().max())
        .sum()
    )
    reference_correct = brute_force.count_greedy_tree_correct(
        to_feature_matrix(train, health.FEATURES), pd.factorize(train.fleet_status)[0]
    )
    assert correct_count >= reference_correct - 0.005 * len(train)
    export = suite.run_suite(spark, data_dir, str(tmp_path), department="maintenance")[
        0
    ]
    assert export.row_count == scored.fleet_id.nunique()
    assert export.headline.value == pytest.approx(
        (test.fleet_status == test.predicted_fleet_status).mean()
    )
    assert (
        sum(collect_column(export.report.model.leaves(), "train_correct"))
        == correct_count
    )


@pytest.mark.parametrize(
    ("job", "label", "prediction"),
    [
        (delay_model.trip_delay_probabilities, "label", "prediction"),
        (health.fleet_status_predictions, "fleet_status", "predicted_fleet_status"),
    ],
)
def test_observation_reports_test_accuracy(spark, sample_dir, job, label, prediction):
    observation = Observation()
    test = [
        row
        for row in job(spark, sample_dir, observation=observation).collect()
        if row.split == "test"
    ]
    assert observation.get == {
        "test_accuracy": pytest.approx(
            np.mean([row[label] == row[prediction] for row in test])
        )
    }


def test_split_is_unbiased_across_routes_months_and_id_ranges(
    spark, data_dir, scored_trips
):
    assert_stratified_quarter_holdout(scored_trips, "label")
    months = scored_trips.date.astype(str).str[:7]
    for group_key in (
        scored_trips.route_id,
        months,
        pd.qcut(scored_trips.operational_id, 10),
    ):
        for _, splits in scored_trips.split.groupby(group_key, observed=True):
            assert abs((splits == "test").mean() - 0.25) <= 2.5 / math.sqrt(len(splits))
    standalone_split = delay_model.delay_stratified_split(spark, data_dir).toPandas()
    assert len(standalone_split.merge(scored_trips)) == len(scored_trips)


def test_delay_probabilities_match_training_positive_rates(scored_trips):
    leaves = (
        scored_trips[scored_trips.split == "train"]
        .groupby("probability")
        .label.agg(["mean", "size"])
    )
    assert 1 < scored_trips.probability.nunique() == len(leaves) <= 32
    assert leaves["size"].min() >= 30
    assert leaves["mean"].tolist() == pytest.approx(leaves.index.tolist())
    assert (scored_trips.prediction == (scored_trips.probability > 0.5)).all()


def test_delay_tree_is_as_accurate_as_brute_force(scored_trips):
    train = scored_trips[scored_trips.split == "train"]
    one_hot = pd.get_dummies(
        train[list(delay_model.CATEGORICAL_FEATURES)], dummy_na=True
    )
    features = np.column_stack(
        [to_feature_matrix(train, delay_model.NUMERIC_FEATURES), one_hot]
    )
    reference_accuracy = brute_force.count_greedy_tree_correct(
        features, train.label.to_numpy()
    ) / len(train)
    assert (train.label == train.prediction).mean() >= reference_accuracy - 0.005


def test_delay_report_ranks_by_mean_probability(delay_report, scored_trips):
    keys = ["route_id", "route_name", "departure_slot", "fleet_id"]
    report = delay_report.table.toArrow().to_pandas()
    expected = scored_trips.groupby(keys).probability.mean()
    assert report.set_index(keys).avg_delay_risk_probability.to_dict() == pytest.approx(
        expected.to_dict()
    )
    assert report.risk_rank.tolist() == list(range(1, len(report) + 1))
    assert report.avg_delay_risk_probability.round(9).is_monotonic_decreasing
    test = scored_trips[scored_trips.split == "test"]
    assert delay_report.headline().value == pytest.approx(
        (test.label == test.prediction).mean()
    )


def test_status_tree_predicts_majority_class_per_leaf(scored_checks):
    assert_stratified_quarter_holdout(scored_checks, "fleet_status")
    train = scored_checks[scored_checks.split == "train"]
    assert 1 < scored_checks.leaf_id.nunique() == train.leaf_id.nunique() <= 32
    for _, leaf in train.groupby("leaf_id"):
        status_counts = Counter(leaf.fleet_status)
        assert len(leaf) >= 30
        assert {status_counts[label] for label in leaf.predicted_fleet_status} == {
            max(status_counts.values())
        }


def test_status_tree_is_as_accurate_as_brute_force(scored_checks):
    train = scored_checks[scored_checks.split == "train"]
    labels = pd.factorize(train.fleet_status, use_na_sentinel=False)[0]
    reference_accuracy = brute_force.count_greedy_tree_correct(
        to_feature_matrix(train, health.FEATURES), labels
    ) / len(train)
    assert (
        train.fleet_status == train.predicted_fleet_status
    ).mean() >= reference_accuracy - 0.005


def test_status_leaves_count_rows_and_correct_predictions(
    spark, data_dir, scored_checks
):
    leaves = (
        health.fleet_status_tree_leaves(spark, data_dir).toPandas().set_index("leaf_id")
    )
    is_correct = scored_checks.fleet_status.fillna(
        ""
    ) == scored_checks.predicted_fleet_status.fillna("")
    for split in ("train", "test"):
        in_split = scored_checks.split == split
        for column, mask in (
            (f"{split}_rows", in_split),
            (f"{split}_correct", in_split & is_correct),
        ):
            assert (
                leaves[column].to_dict()
                == mask.groupby(scored_checks.leaf_id).sum().to_dict()
            )


def test_health_report_uses_prediction_for_latest_inspection(
    health_report, scored_checks
):
    sorted_inspections = scored_checks.sort_values(["date", "maintenance_id"]).dropna(
        subset="fleet_id"
    )
    expected = dict(
        zip(sorted_inspections.fleet_id, sorted_inspections.predicted_fleet_status)
    )
    assert {
        row["fleet_id"]: row["predicted_fleet_status"]
        for row in collect_rows(health_report.table)
    } == expected
    test = scored_checks[scored_checks.split == "test"].fillna("")
    assert health_report.headline().value == pytest.approx(
        (test.fleet_status == test.predicted_fleet_status).mean()
    )


def test_status_tree_beats_majority_baseline_on_realistic_holdout(spark, larger_dir):
    statuses = pd.read_parquet(f"{larger_dir}/maintenance.parquet").fleet_status
    model = health.fit_status_model(
        health.split_inspections(read_table(spark, larger_dir, MAINTENANCE))
    )
    assert model.test_accuracy() > statuses.value_counts(normalize=True).max()


def test_single_class_reports_fall_back_to_rules(spark):
    base_trip = {
        "route_id": "R",
        "route_name": "r",
        "departure_slot": "Dawn",
        "fleet_id": "V",
    }
    on_time_trips = make_dataframe(
        spark, TRIPS, [base_trip | {"delay_minutes": n % 30} for n in range(100)]
    )
    inspections = make_dataframe(
        spark,
        MAINTENANCE,
        [{"fleet_id": "V", "fleet_status": s} for s in ("Siap Jalan", None) * 50],
    )
    for report_class, df in (
        (delay_model.DelayRisk, on_time_trips),
        (health.FleetHealth, inspections),
    ):
        report = report_class(df)
        assert not report.uses_model and report.headline().value is None
        assert_same_rows(report.table, report_class(df, use_models=False).table)


@pytest.mark.parametrize(("delay", "probability"), [(None, 0.0), (30, 1.0)])
def test_single_class_probability_is_zero_or_one(spark, tmp_path, delay, probability):
    scored = delay_model.trip_delay_probabilities(
        spark, write_tables(tmp_path, trips=[{"delay_minutes": delay}])
    )
    assert collect_column(scored, "probability") == [probability]


def test_probability_at_threshold_is_not_predicted_late(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trips=[{"delay_minutes": minutes} for minutes in (0, 30) * 4]
    )
    scored = delay_model.trip_delay_probabilities(spark, data_dir)
    assert scored.select("probability", "prediction").distinct().collect() == [(0.5, 0)]


def test_leaf_rules_reproduce_leaf_row_counts(delay_report):
    leaves = collect_rows(delay_report.model.leaves())
    conditions = [
        leaf["rule"].replace(" is not ", " IS DISTINCT FROM ").replace(" is ", " <=> ")
        for leaf in leaves
    ]
    trips = delay_report.records.withColumns(
        {name: clean_numeric(name) for name in delay_model.NUMERIC_FEATURES}
    )
    match_counts = trips.selectExpr(
        *(f"count_if({condition})" for condition in conditions)
    ).first()
    assert list(match_counts) == [
        leaf["train_rows"] + leaf["test_rows"] for leaf in leaves
    ]
    correct_count, test_count = (
        sum(leaf[name] for leaf in leaves) for name in ("test_correct", "test_rows")
    )
    assert correct_count / test_count == pytest.approx(
        delay_report.model.test_accuracy()
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rows labelled by a large numeric threshold, one category in a thousand, and the null category."""
    return spark.range(6000).selectExpr(
        "id",
        "1e12 + id % 101 AS x",
        "CASE id % 7 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 1000) END AS kind",
        "CASE WHEN kind = 'hot' THEN 'a' WHEN kind IS NULL THEN NULL WHEN x >= 1e12 + 60 THEN 'b' ELSE 'c' END AS y",
    )


@pytest.fixture(scope="module")
def tree(planted):
    return fit_tree(planted, "id", "y", ["x"], ["kind"])


def test_tree_recovers_synthetic_rules_exactly(planted, tree):
    assert len(tree.splits) <= 5
    assert collect_column(planted, tree.prediction(tree.leaf())) == collect_column(
        planted, "y"
    )


def test_tree_fits_without_numeric_features(planted):
    assert {
        split.category
        for split in fit_tree(planted, "id", "y", [], ["kind"]).splits.values()
    } == {"hot", None}


def test_tree_is_independent_of_partitioning(planted, tree):
    assert fit_tree(planted.repartition(7), "id", "y", ["x"], ["kind"]) == tree


@pytest.mark.parametrize("rows", [10**8, 10**12], ids=["bigint", "decimal"])
def test_large_table_plan_finds_same_splits(planted, rows):
    node_df = planted.selectExpr(
        "int(id % 2) + 2 AS node", "y AS _class", "x - 1e12 AS x_bin", "kind"
    )
    small_table_splits, large_table_splits = (
        decision_tree._SplitSearch(["x"], ["kind"], 30, size).best_splits(
            node_df, [2, 3]
        )
        for size in (6000, rows)
    )
    assert len(small_table_splits) == 2 and list(
        map(tuple, large_table_splits)
    ) == list(map(tuple, small_table_splits))


def test_batch_fitted_trees_match_individually_fitted_trees(
    spark, planted, monkeypatch
):
    df = planted.selectExpr(
        "id",
        "id % 3 AS period",
        "x + period / 3 AS x",
        "kind",
        "IF(id % 11 = 0, 'a', y) AS y",
    )
    fit_args = (
        "id",
        "y",
        ["x"],
        ["kind"],
        "a",
        TreeSettings(bins=8, edge_sample=100, max_depth=3),
    )
    individual_trees = [
        fit_tree(df.where(df.period <= last_period), *fit_args)
        for last_period in range(3)
    ]
    monkeypatch.setattr(tree_counts, "_BLOCK_ROWS", 400)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        batch_trees = fit_trees(df, df.period, 3, *fit_args)
    assert (
        batch_trees == individual_trees
        and individual_trees[0].splits != individual_trees[2].splits
    )
    for last_period, model in enumerate(batch_trees):
        correct_df = df.where(
            (df.period <= last_period) & df.y.eqNullSafe(model.prediction(model.leaf()))
        )
        assert model.training_hits == correct_df.count()


def test_bins_and_edge_sample_control_threshold_resolution(spark):
    df = spark.range(30_000).selectExpr(
        "id", "double(id) AS x", "string(id >= 12345) AS y"
    )
    fine, coarse = (
        fit_tree(df, "id", "y", ["x"], settings=TreeSettings(bins, 30_000, 1))
        for bins in (30_000, 4)
    )
    assert (fine.splits[1].threshold, coarse.splits[1].threshold) == (12345, 15000)


def test_tree_serialization_round_trip(spark, tree):
    assert DecisionTree.from_table(tree.to_table(spark)) == tree


def test_unseen_category_is_not_treated_as_null(spark, tree):
    unseen_df = spark.createDataFrame(
        [(math.nan, "new"), (math.inf, "new"), (None, None)], "x double, kind string"
    )
    assert collect_column(unseen_df, tree.prediction(tree.leaf())) == ["c", "c", None]
