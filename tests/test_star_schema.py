"""Tests for the star schema's fact and dimension tables."""

import pytest

from coachline.plans import star_schema
from coachline.sources.schemas import RECORD_TABLES
from tests.support import (
    NO_BROADCAST_CONF,
    day,
    read_rows,
    collect_rows,
    settings,
    write_tables,
)


def test_dimensions_use_latest_name_and_map_null_ids_to_unknown_member(spark, tmp_path):
    name_history = [
        (1, "Old"),
        (1, "Old"),
        (1, "Old"),
        (2, "New"),
        (2, "Newer"),
        (2, "Mistyped"),
        (3, None),
    ]
    trips = [
        {"route_id": "R", "date": day(n), "route_name": name}
        for n, name in name_history
    ]
    finance = [
        {"route_id": "R", "date": day(2), "route_name": name}
        for name in ("Newer", "New")
    ]
    finance.append({"date": day(5), "route_name": "Nowhere"})
    data_dir = write_tables(tmp_path, trips=trips, finance=finance)
    assert star_schema.dashboard_star_schema(spark, data_dir).orderBy(
        "dimension", "member_key"
    ).collect() == [
        ("route", None, 0, None, day(5), day(5), 0, 0, 1),
        ("route", "R", 1, "New", day(1), day(3), 7, 0, 2),
        ("spare_part", None, 0, None, None, None, 0, 0, 0),
        ("vehicle", None, 0, None, day(1), day(3), 7, 0, 0),
    ]


def test_rerun_preserves_one_fact_per_record_with_correct_foreign_keys(
    spark, awkward_dir, tmp_path
):
    initial_members = collect_rows(
        star_schema.dashboard_star_schema(spark, awkward_dir, str(tmp_path))
    )
    with settings(spark, NO_BROADCAST_CONF):
        members = collect_rows(
            star_schema.dashboard_star_schema(spark, awkward_dir, str(tmp_path))
        )
    assert sorted(map(repr, members)) == sorted(map(repr, initial_members))
    id_by_key = {
        (row["dimension"], row["member_key"]): row["member_id"] for row in members
    }
    for table in RECORD_TABLES:
        facts = read_rows(tmp_path / "star_schema", f"fact_{table.name}")
        projected_facts = [
            {name: fact[name] for name in table.columns} for fact in facts
        ]
        assert sorted(map(repr, projected_facts)) == sorted(
            map(repr, read_rows(awkward_dir, table.name))
        )
        for dim in (
            candidate
            for candidate in star_schema.DIMENSIONS
            if table in candidate.tables
        ):
            assert all(
                id_by_key[dim.name, fact[dim.key_column]] == fact[dim.id_column]
                for fact in facts
            )


def test_referential_integrity_check_rejects_orphaned_and_duplicate_keys(spark):
    members_df = spark.createDataFrame([(0,), (1,), (1,)], "member_key bigint")
    with pytest.raises(RuntimeError, match="2 route keys"):
        star_schema.check_referential_integrity(
            star_schema.DIMENSIONS[0], spark.range(3).toDF("member_key"), members_df
        )
