"""Tests for DataFrame operators on small handwritten inputs and random multi-partition data."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coachline.operators import grouping, joins, quantiles, ranking, scaling, timeseries
from coachline.operators.duplicates import find_duplicates
from coachline.operators.encoding import one_hot_encode
from coachline.operators.keywords import (
    deduplicate_texts,
    explode_keywords,
    top_keywords,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    day,
    get_executed_plan,
    settings,
)


@pytest.fixture
def many_partitions(spark):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, no_coalesce_conf):
        yield


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def largest_partition_share(df):
    sizes = collect_column(
        df.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count(),
        "count",
    )
    return max(sizes) / sum(sizes)


def test_mode_per_group_ignores_nulls_and_breaks_ties_by_sort_order(spark):
    df = table(spark, k=[1, 1, 1, 1, 2], v=["b", "a", None, None, None])
    assert dict(grouping.mode_per_group(df, ["k"], "v", "top").collect()) == {
        1: "a",
        2: None,
    }


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = table(
        spark,
        k=["a", "a", "a", None],
        at=[2, 2, 1, 9],
        id=[1, 2, 3, 4],
        v=["x", None, "y", "z"],
    )
    assert grouping.latest_per_key(df, ["k"], ["at", "id"]).collect() == [
        ("a", 2, 2, None)
    ]


def test_factorize_assigns_codes_by_first_occurrence(spark):
    codes_df = ranking.factorize(
        table(spark, id=[1, 2, 3, 4], v=["b", None, "a", "b"]), "v", "id"
    )
    assert dict(codes_df.select("v", "code").collect()) == {"b": 0, "a": 1, None: -1}


@pytest.mark.parametrize("within", [[], ["group"]])
def test_ranks_match_pandas_when_ties_span_partitions(spark, many_partitions, within):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": range(3000),
            "group": rng.integers(3, size=3000),
            "v": rng.integers(-99, 99, size=3000),
        }
    )
    pdf.loc[::2, "v"] = 0
    ranked_df = ranking.dense_rank(table(spark, **pdf), "v", "dense", ["id"], within)
    assert largest_partition_share(ranked_df) < 0.4
    actual_pdf = (
        ranking.ordinal_rank(ranked_df, [F.desc("v"), "id"], "first", within)
        .orderBy("id")
        .toPandas()
    )
    values = pdf.groupby(within).v if within else pdf.v
    for method in ("dense", "first"):
        assert (
            actual_pdf[method].tolist()
            == values.rank(method=method, ascending=False).tolist()
        )


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.sampled_from([0.0, 1.0]), min_size=1, max_size=40
    ),
    st.floats(0, 1),
)
def test_quantile_matches_numpy(spark, values, q):
    df = table(spark, x=[*values, None, math.nan, math.inf])
    assert quantiles.quantile(df, "x", q) == pytest.approx(
        np.quantile(values, q), rel=1e-9, abs=1e-3
    )


def test_quantile_is_accurate_for_tightly_clustered_values(spark):
    rng = np.random.default_rng(0)
    for values in (
        np.append(1e6 + rng.random(5000) ** 3 * 1e-3, 1e6 + 900),
        rng.normal(size=5000),
    ):
        expected = np.quantile(values, 0.9201)
        assert quantiles.quantile(table(spark, x=values), "x", 0.9201) == pytest.approx(
            expected, rel=1e-15
        )


def test_min_max_scale_treats_null_as_zero(spark):
    scaled_df = scaling.min_max_scale(
        table(spark, a=[None, 10, 20], b=[7, 7, 7]), {"x": "a", "y": "b"}
    )
    assert scaled_df.select("x", "y").collect() == [(0, 0), (50, 0), (100, 0)]


def test_standardize_uses_population_stddev(spark):
    scaled_df = scaling.standardize(
        table(spark, a=[1, 3] * 50, b=[0.1] * 100), {"x": "a", "y": "b"}
    )
    assert np.allclose(scaled_df.select("x", "y").collect(), [(-1, 0), (1, 0)] * 50)


@pytest.mark.parametrize(
    ("delays", "scores"),
    [
        ([-5, 0, 10, None], [0, 0, 1, None]),
        ([0] * 60 + [2, 8], [0] * 60 + [0.25, 1]),
        ([-3, 0], [0, 0]),
    ],
)
def test_quantile_score_denominator_falls_back_to_max_then_one(spark, delays, scores):
    df = table(spark, delay=delays)
    assert collect_column(df, scaling.quantile_score(df, "delay", 0.95)) == scores


def test_fill_daily_gaps_interpolates_linearly_and_fills_edges_with_nearest_value(
    spark,
):
    daily_df = table(
        spark,
        k=list("aaaab"),
        date=[day(n) for n in (1, 2, 5, 7, 3)],
        v=[None, 10, 40, None, None],
    )
    filled_df = timeseries.fill_daily_gaps(daily_df, ["k"], "v").orderBy("k", "date")
    assert collect_column(filled_df, "v") == [10, 10, 20, 30, 40, 40, 40, None]
    expected_sources = (
        "edge observed interpolated interpolated observed edge edge none".split()
    )
    assert collect_column(filled_df, "source") == expected_sources


def test_top_keywords_breaks_ties_by_first_occurrence(spark):
    df = deduplicate_texts(
        table(spark, id=[2, 1], t=["also this", "Late, very late bus"]), [], "t", "id"
    )
    assert (
        top_keywords(explode_keywords(df, [], "t", ["this"], 4), [], 6, "top")
        .first()
        .top
        == "late, very, also"
    )


def test_one_hot_encode_reserves_null_index_per_column(spark):
    encoded_df = one_hot_encode(
        table(spark, id=[1, 2, 3], a=["b", "B", None], b=["x"] * 3), "id", ["a", "b"], 5
    ).orderBy("id")
    assert encoded_df.select("hot_positions", "feature_count").collect() == [
        ([6, 8], 10),
        ([5, 8], 10),
        ([7, 8], 10),
    ]


def test_find_duplicates_handles_hash_collisions(spark):
    # Spark's hash skips nulls, so rows 1 and 2 have the same hash.
    df = table(
        spark,
        id=[1, 2, 3, 4, 5],
        a=[1.0, None, math.nan, math.nan, None],
        b=[None, 1.0, None, None, None],
    )
    assert find_duplicates(df, "id").select(
        "id", "original_id", "copy_count"
    ).collect() == [(4, 3, 2)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_mitigates_skew_above_broadcast_threshold(
    spark, many_partitions, how
):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS k"
    )
    lookup_df = spark.range(400).selectExpr("id AS k", "string(id) AS name")
    with settings(spark, {joins.BROADCAST_BYTES_KEY: "1000"}):
        joined_df = joins.LookupTable(lookup_df, ["k"]).join(skewed_df, how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", how))
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.2


def test_as_of_join_matches_pandas_merge_asof(spark):
    rng = np.random.default_rng(0)
    events_pdf = pd.DataFrame(
        {"k": rng.integers(6, size=500), "on": np.sort(rng.integers(200, size=500))}
    )
    events_pdf["id"] = events_pdf.index
    states_pdf = pd.DataFrame(
        {
            "k": rng.integers(1, 9, size=40),
            "since": np.sort(rng.integers(-30, 230, size=40)),
        }
    )
    states_pdf = states_pdf.drop_duplicates()
    expected_pdf = pd.merge_asof(
        events_pdf, states_pdf, left_on="on", right_on="since", by="k"
    ).dropna()
    joined_df = joins.as_of_join(
        table(spark, **events_pdf).withColumn(
            "event_date", F.date_from_unix_date("on")
        ),
        table(spark, **states_pdf).withColumn(
            "state_date", F.date_from_unix_date("since")
        ),
        "k",
        "event_date",
        "state_date",
    )
    assert sorted(joined_df.select("id", "since").collect()) == sorted(
        zip(expected_pdf.id, expected_pdf.since)
    )
