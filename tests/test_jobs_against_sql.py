"""Check that deterministic jobs match their DuckDB reference queries and that all jobs handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from coachline.catalog import all_jobs
from coachline.plans import gates, gates_sql
from coachline.plans.finance import (
    audit,
    audit_sql,
    budget,
    budget_sql,
    export,
    export_sql,
    routes,
    routes_sql,
    settlements,
    settlements_sql,
)
from coachline.plans.intake import (
    checks,
    corrections,
    corrections_sql,
    loading,
    sheets_sql,
)
from coachline.plans.maintenance import (
    alerts,
    alerts_sql,
    health,
    health_sql,
    history,
    history_sql,
    service,
    service_sql,
)
from coachline.plans.operations import (
    corpus,
    delay_model,
    delays,
    delays_sql,
    demand,
    demand_sql,
    dimensions,
    dimensions_sql,
    feedback_sql,
    forecast,
    forecast_sql,
    keywords,
    themes,
)
from coachline.streaming import ingest, results_sql, scoring, totals
from tests.support import assert_same_rows, get_executed_plan, run_sql

JOBS = all_jobs()
SQL_BY_JOB = {
    audit.finance_arithmetic_audit: audit_sql.FINANCE_ARITHMETIC_AUDIT,
    audit.finance_double_entries: audit_sql.FINANCE_DUPLICATE_ENTRIES,
    budget.budget_anomalies_rules: budget_sql.BUDGET_ANOMALIES_RULES,
    budget.budget_features_scaled: budget_sql.BUDGET_FEATURES_SCALED,
    budget.budget_zscores: budget_sql.BUDGET_ZSCORES,
    export.export_finance_csv: export_sql.EXPORT_FINANCE_CSV,
    routes.monthly_route_profit: routes_sql.MONTHLY_ROUTE_PROFIT,
    routes.route_profitability: routes_sql.ROUTE_PROFITABILITY,
    routes.route_scorecard: routes_sql.ROUTE_SCORECARD,
    settlements.settlement_exceptions: settlements_sql.SETTLEMENT_EXCEPTIONS,
    settlements.settlement_recon: settlements_sql.SETTLEMENT_RECON,
    gates.model_gates: gates_sql.MODEL_ELIGIBILITY,
    checks.duplicate_record_ids: sheets_sql.DUPLICATE_RECORD_IDS,
    checks.validate_input: sheets_sql.VALIDATE_INPUT,
    corrections.daily_demand_backfill: corrections_sql.DAILY_DEMAND_BACKFILL,
    corrections.fleet_snapshot_merge: corrections_sql.FLEET_SNAPSHOT_MERGE,
    corrections.route_profitability_refresh: corrections_sql.ROUTE_PROFITABILITY_REFRESH,
    corrections.upsert_trips: corrections_sql.UPSERT_TRIPS,
    loading.load_tables: sheets_sql.LOAD_TABLES,
    loading.load_trip_sheets: sheets_sql.LOAD_TRIP_SHEETS,
    loading.quarantine_sheet_rows: sheets_sql.QUARANTINE_SHEET_ROWS,
    alerts.spare_part_monthly_stock: alerts_sql.SPARE_PART_MONTHLY_STOCK,
    alerts.sparepart_kir_alerts: alerts_sql.SPAREPART_KIR_ALERTS,
    health.fleet_health_rules: health_sql.FLEET_HEALTH_RULES,
    health.fleet_status_rule_agreement: health_sql.FLEET_STATUS_RULE_AGREEMENT,
    history.fleet_status_daily: history_sql.FLEET_STATUS_DAILY,
    history.recent_vehicle_health: history_sql.RECENT_VEHICLE_HEALTH,
    history.trips_on_unfit_vehicles: history_sql.TRIPS_ON_UNFIT_VEHICLES,
    history.vehicle_health_filled: history_sql.VEHICLE_HEALTH_FILLED,
    history.vehicle_scorecard: history_sql.VEHICLE_SCORECARD,
    service.service_priority: service_sql.SERVICE_PRIORITY,
    service.service_priority_monthly: service_sql.SERVICE_PRIORITY_MONTHLY,
    service.service_score_components: service_sql.SERVICE_SCORE_COMPONENTS,
    corpus.category_centroid_keywords: feedback_sql.CATEGORY_CENTROID_KEYWORDS,
    corpus.feedback_category_suggestions: feedback_sql.FEEDBACK_CATEGORY_SUGGESTIONS,
    corpus.feedback_tfidf: feedback_sql.FEEDBACK_TFIDF,
    delay_model.delay_feature_matrix: delays_sql.DELAY_FEATURE_MATRIX,
    delay_model.delay_risk_rules: delays_sql.DELAY_RISK_RULES,
    delays.route_delay_quantiles: delays_sql.ROUTE_DELAY_QUANTILES,
    delays.trip_delay_scores: delays_sql.TRIP_DELAY_SCORES,
    demand.daily_demand_rollup: demand_sql.DAILY_DEMAND_ROLLUP,
    demand.demand_series_filled: demand_sql.DEMAND_SERIES_FILLED,
    dimensions.category_codes: dimensions_sql.CATEGORY_CODES,
    forecast.departure_gap_plan: forecast_sql.DEPARTURE_GAP_PLAN,
    forecast.forecast_demand_rules: forecast_sql.FORECAST_DEMAND_RULES,
    forecast.forecast_method_choice: forecast_sql.FORECAST_METHOD_CHOICE,
    forecast.holt_winters_fixed: forecast_sql.HOLT_WINTERS_FIXED,
    forecast.rolling_origin_mape: forecast_sql.ROLLING_ORIGIN_MAPE,
    keywords.route_top_keywords: feedback_sql.ROUTE_TOP_KEYWORDS,
    themes.feedback_clusters_rules: feedback_sql.FEEDBACK_CLUSTERS_RULES,
    ingest.stream_sheet_ingest: results_sql.STREAM_SHEET_INGEST,
    scoring.stream_budget_scoring: results_sql.STREAM_BUDGET_SCORING,
    totals.stream_daily_demand: results_sql.STREAM_DAILY_DEMAND,
    totals.stream_settlement_recon: results_sql.STREAM_SETTLEMENT_RECON,
    totals.stream_vehicle_alerts: results_sql.STREAM_VEHICLE_ALERTS,
}

# Exercise large-data code paths on small tables: disable broadcasts and keep results spread across partitions.
LARGE_DATA_CONF = {
    "spark.coachline.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
CASES = [
    (job.__name__, tables)
    for tables in ("sample_dir", "awkward_dir")
    for job in SQL_BY_JOB
]
CASES += [(name, "empty_dir") for name in JOBS]


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected cases up front and yield their futures.

    Cases run concurrently because a small job uses only one core.
    """
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)

    def run_job(name, session, data_dir):
        result_df = JOBS[name](session, data_dir)
        return result_df.toArrow(), get_executed_plan(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for case in selected_cases:
        name, tables = case["name"], case["tables"]
        session = large_data_session if tables == "awkward_dir" else spark
        futures[name, tables] = pool.submit(
            run_job, name, session, request.getfixturevalue(tables)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_output_and_physical_plan(request, results, name, tables):
    actual, plan = results[name, tables].result()
    if JOBS[name] in SQL_BY_JOB:
        assert_same_rows(
            actual, run_sql(SQL_BY_JOB[JOBS[name]], request.getfixturevalue(tables))
        )
    assert actual.num_rows or tables == "empty_dir"
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize(
    ("keys", "values"),
    [
        ([1], [1.0]),
        ([1, 2], [1.0, 0.0]),
        ([1, 2], [1.00001, None]),
        ([1, 2], [1, None]),
    ],
)
def test_assert_same_rows_detects_mismatches(keys, values):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"k": [1, 2], "x": [1.0, None]}),
            pa.table({"k": keys, "x": values}),
        )
