"""Tests for checkpointing to shared storage and for query plan properties needed at scale."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from coachline import execution
from coachline.catalog import all_jobs
from tests.support import (
    NO_BROADCAST_CONF,
    add_file,
    get_executed_plan,
    plans_run,
    settings,
    write_equal_sized_files,
)

JOBS = all_jobs()


def make_session_without_shared_storage(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_checkpoints_and_default_outputs_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert execution.materialize(spark.range(5)).count() == 5
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    first_dir, second_dir = (
        execution.resolve_output_dir(spark, None, "job") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


@pytest.mark.parametrize(("rows", "total"), [(0, 0), (100, 4950)])
def test_total_is_computed_once_during_checkpointing(spark, rows, total):
    sorted_groups = (
        spark.range(100)
        .filter(f"id < {rows}")
        .groupBy("id")
        .count()
        .orderBy("count", "id")
    )
    materialized_df, actual_total = execution.materialize_with_total(
        sorted_groups, sorted_groups["id"]
    )
    assert (materialized_df.count(), actual_total) == (rows, total)
    assert execution.materialize_with_total(sorted_groups.limit(0))[1] == 0


@pytest.mark.parametrize("labels", [[], ["a", "a", "b", "other", None]])
def test_writes_and_counts_labels_in_single_pass(spark, tmp_path, labels):
    labels_df = spark.createDataFrame([(label,) for label in labels], "label string")
    path = str(tmp_path / "rows")
    with plans_run(spark) as plans:
        counts = execution.write_with_counts(
            labels_df, lambda df: df.write.parquet(path), "label", ["a", "b", "c"]
        )
    assert counts == {label: labels.count(label) for label in "abc"}
    assert (len(plans), spark.read.parquet(path).count()) == (1, len(labels))


def test_labels_are_still_counted_when_listener_times_out(spark, monkeypatch):
    monkeypatch.setattr(execution, "_LISTENER_WAIT_SECONDS", 0)
    labels_df = spark.createDataFrame([("a",), ("a",), (None,)], "label string")
    assert execution.write_with_counts(labels_df, Mock(), "label", ["a", "b"]) == {
        "a": 2,
        "b": 0,
    }


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(make_session_without_shared_storage(master))


def test_local_session_defaults_to_temp_checkpoint_dir():
    session = make_session_without_shared_storage("local[2]")
    execution.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


@pytest.mark.parametrize(
    "name", ["delay_risk_rules", "budget_isolation_scores", "quarantine_sheet_rows"]
)
def test_results_do_not_depend_on_persisted_rdds(spark, sample_dir, name):
    result = JOBS[name](spark, sample_dir)
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert result.count() > 0


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    partitioned_df = spark.range(100, numPartitions=50)
    assert execution.ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        execution.ensure_parallelism(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        > 1
    )


def test_repartitions_only_when_input_is_skewed(spark):
    parallelism = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(100 * parallelism, numPartitions=parallelism)
    assert execution.repartition_if_skewed(balanced_df) is balanced_df
    repartitioned_df = execution.repartition_if_skewed(balanced_df.filter("id < 100"))
    assert (
        repartitioned_df.selectExpr("spark_partition_id()").distinct().count()
        == parallelism
    )
    assert execution.repartition_if_skewed(balanced_df.filter("id < 0")).count() == 0


@pytest.mark.parametrize(
    ("rows_per_file", "is_spread", "is_counted"),
    [
        ([0], True, False),
        ([10], True, False),
        ([10] * 3, False, False),
        ([10] * 40, False, False),
        ([20_000, 10, 10], True, True),
    ],
)
def test_skew_check_counts_rows_only_if_file_metadata_is_inconclusive(
    spark, tmp_path, rows_per_file, is_spread, is_counted
):
    data_dir = tmp_path / "100% odd+näme"
    for row_count in rows_per_file:
        add_file(data_dir, "finance", [{}] * row_count)
    source_df = spark.read.parquet(f"{data_dir}/finance.parquet")
    with plans_run(spark) as plans:
        result_df = execution.repartition_if_skewed(source_df)
    assert (result_df is not source_df, bool(plans)) == (is_spread, is_counted)
    assert result_df.count() == sum(rows_per_file)


@pytest.mark.parametrize("name", ["store_delivery", "export_finance_csv"])
def test_tables_read_in_parallel_are_not_repartitioned(spark, tmp_path, name):
    with plans_run(spark) as plans:
        JOBS[name](spark, write_equal_sized_files(tmp_path)).collect()
    assert plans and "RoundRobinPartitioning" not in "".join(plans)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_executed_plan(JOBS["vehicle_health_filled"](spark, sample_dir))
    assert "ReadSchema: struct<date:date,fleet_id:string,health_score:double>" in plan
    assert "PushedFilters: [IsNotNull(fleet_id), IsNotNull(date)]" in plan


@pytest.mark.parametrize(
    "name", ["settlement_exceptions", "route_top_keywords", "forecast_demand_rules"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "demand_series_filled",
        "rolling_origin_mape",
        "holt_winters_fit",
        "holdout_backtest",
    ],
)
def test_time_series_jobs_shuffle_once_by_day_and_once_by_series(
    spark, sample_dir, name
):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("delay_risk", "trips", 3),
        ("fleet_health", "maintenance", 3),
        ("recent_vehicle_health", "maintenance", 2),
        ("sparepart_kir_alerts", "maintenance", 2),
        ("duplicate_record_ids", "sheet_rows", 1),
    ],
)
def test_source_table_has_expected_scan_count(spark, sample_dir, name, table, scans):
    with plans_run(spark) as plans:
        JOBS[name](spark, sample_dir).collect()
    assert len(re.findall(f"Location: .*/{table}.parquet", "".join(plans))) == scans


@pytest.mark.parametrize(
    "name",
    [
        "feedback_tfidf",
        "feedback_kmeans",
        "feedback_clusters",
        "feedback_category_suggestions",
    ],
)
def test_feedback_scoring_does_not_use_text_as_join_key(spark, sample_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert set(re.findall(r"Join \[(\w+)", plan)) <= {"theme"}
