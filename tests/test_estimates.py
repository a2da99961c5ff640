"""Tests that approximate aggregations stay within tolerance of exact results."""

from collections import Counter, defaultdict

import pytest

from coachline.plans.operations import delays, dimensions, keywords
from coachline.plans.operations.demand import SERIES_KEYS
from tests.support import read_rows, collect_rows


@pytest.fixture(scope="module", params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(data_dir):
    return read_rows(data_dir, "trips")


def test_approx_quantiles_are_observed_delays_within_rank_tolerance(
    spark, data_dir, trips
):
    delays_by_group = defaultdict(list)
    for trip in trips:
        if trip["route_id"] is not None and trip["delay_minutes"] is not None:
            for month in (trip["date"].replace(day=1), None):
                delays_by_group[trip["route_id"], month].append(trip["delay_minutes"])
    rows = collect_rows(delays.delay_quantiles_approx(spark, data_dir))
    assert len(rows) == len(delays_by_group)
    for row in rows:
        values = delays_by_group[row["route_id"], row["month"]]
        assert row["delay_count"] == len(values)
        for name, q in delays.QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (q + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (q - 0.005) * len(values) - 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, trips):
    rows = collect_rows(dimensions.distinct_counts_approx(spark, data_dir))
    assert len(rows) == len({trip["date"].replace(day=1) for trip in trips}) + 1
    for row in rows:
        group_trips = [
            trip
            for trip in trips
            if row["month"] in (None, trip["date"].replace(day=1))
        ]
        distinct_values = {
            "route_count": {trip["route_id"] for trip in group_trips} - {None},
            "vehicle_count": {trip["fleet_id"] for trip in group_trips} - {None},
            "series_count": {
                key
                for trip in group_trips
                if None not in (key := tuple(trip[name] for name in SERIES_KEYS))
            },
            "text_count": {
                text
                for trip in group_trips
                if (text := trip[keywords.TEXT_COLUMN] or "").strip()
            },
        }
        assert row["trip_count"] == len(group_trips)
        for name, values in distinct_values.items():
            assert row[name] == pytest.approx(len(values), rel=0.03)


def test_empty_table_returns_overall_row_with_zero_counts(spark, empty_dir):
    assert dimensions.distinct_counts_approx(spark, empty_dir).collect() == [
        (None, 0, 0, 0, 0, 0)
    ]


def test_frequent_keywords_match_exact_counts(spark, data_dir, trips):
    tokens = (
        token
        for trip in trips
        for token in (trip[keywords.TEXT_COLUMN] or "").lower().split()
    )
    cleaned_tokens = ("".join(filter(str.isalnum, token)) for token in tokens)
    counts = Counter(
        word
        for word in cleaned_tokens
        if len(word) >= 4 and word not in keywords.STOP_WORDS
    )
    expected = {
        (word, n, counts.total())
        for word, n in counts.items()
        if n >= 0.005 * counts.total()
    }
    assert (
        set(map(tuple, keywords.frequent_keywords_approx(spark, data_dir).collect()))
        == expected
    )


def test_approx_quantiles_are_accurate_for_group_much_larger_than_sketch(spark):
    row_count = 400_000
    trips = spark.range(row_count, numPartitions=70).selectExpr(
        "'R' AS route_id",
        "date_add(DATE '2024-01-01', int(id % 90)) AS date",
        "id AS delay_minutes",
    )
    overall = (
        delays.compute_approx_delay_quantiles(trips).filter("month IS NULL").first()
    )
    assert overall.delay_count == row_count
    assert {
        name: overall[name] / row_count for name in delays.QUANTILES
    } == pytest.approx(delays.QUANTILES, abs=0.004)
