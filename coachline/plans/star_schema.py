"""Star schema of fact tables with conformed route, vehicle and spare part dimensions, for drill-across queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import run_concurrently, materialize, resolve_output_dir
from coachline.operators.joins import LookupTable
from coachline.operators.ranking import ordinal_rank
from coachline.sources.inline import create_small_dataframe
from coachline.sources.schemas import FINANCE, MAINTENANCE, RECORD_TABLES, TRIPS, Table
from coachline.sources.tables import read_table, write_table

UNKNOWN_KEY = 0

_FACT_COUNTS = {
    table: f"{name}_rows"
    for table, name in zip(RECORD_TABLES, ("trip", "maintenance", "finance"))
}


@dataclass(frozen=True)
class Dimension:
    """A dimension that ``tables`` reference by the natural key ``id_column`` and may label with ``label_column``."""

    name: str
    id_column: str
    label_column: str
    tables: tuple[Table, ...]

    @property
    def key_column(self) -> str:
        """The name of the fact tables' foreign key to this dimension."""
        return f"{self.name}_key"


DIMENSIONS = (
    Dimension("route", "route_id", "route_name", (TRIPS, FINANCE)),
    Dimension("vehicle", "fleet_id", "fleet_type", (TRIPS, MAINTENANCE)),
    Dimension("spare_part", "spare_part_id", "spare_part_name", (MAINTENANCE,)),
)


def build_dimension_members(
    dimension: Dimension, records: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per id, with surrogate keys from 1 in id order, plus the unknown member (null id, key 0).

    Each member takes the most frequent label on its latest date with a label, so a renamed route gets its new name.
    """

    def select_member_columns(table: Table) -> DataFrame:
        label = (
            dimension.label_column
            if dimension.label_column in table.types
            else F.lit(None)
        )
        return records[table].select(dimension.id_column, "date", label)

    spark = records[dimension.tables[0]].sparkSession
    unknown = create_small_dataframe(
        spark, [(None, None, None)], "member_id string, date date, label string"
    )
    daily_counts = (
        reduce(DataFrame.union, map(select_member_columns, dimension.tables), unknown)
        .groupBy(*unknown.columns)
        .count()
    )
    label_sort_key = F.expr(
        "IF(member_id IS NULL OR label IS NULL, NULL, struct(-unix_date(date), -count, label))"
    )
    members = daily_counts.groupBy("member_id").agg(
        F.min_by("label", label_sort_key).alias("label"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    ranked = ordinal_rank(members, [F.asc_nulls_first("member_id")], "number")
    return ranked.selectExpr(
        "member_id", "number - 1 AS member_key", "label", "first_date", "last_date"
    )


def check_referential_integrity(
    dimension: Dimension, fact_keys: DataFrame, members: DataFrame
) -> None:
    """Raise unless every ``member_key`` in ``fact_keys`` matches exactly one row of ``members``."""
    unique_keys = members.groupBy("member_key").count().filter("count = 1")
    if violation_count := fact_keys.join(
        unique_keys, "member_key", "left_anti"
    ).count():
        raise RuntimeError(
            f"{violation_count} {dimension.name} keys of the fact tables do not find exactly one member."
        )


def publish_star_schema(records: Mapping[Table, DataFrame], folder: str) -> DataFrame:
    """Write ``fact_<table>`` and ``dim_<dimension>`` tables, overwriting existing ones, and return all members.

    Each member includes the counts of written fact rows that reference it.
    """
    spark = records[TRIPS].sparkSession

    def prepare_dimension(dimension: Dimension) -> tuple[DataFrame, LookupTable]:
        dimension_members = build_dimension_members(dimension, records)
        key_mapping = dimension_members.select("member_id", "member_key").toDF(
            dimension.id_column, dimension.key_column
        )
        return dimension_members, LookupTable(key_mapping, [dimension.id_column])

    members, lookups = zip(
        *run_concurrently(
            spark, [partial(prepare_dimension, dimension) for dimension in DIMENSIONS]
        )
    )

    def write_facts(table: Table) -> DataFrame:
        df, foreign_keys = records[table], []
        for dimension, lookup in zip(DIMENSIONS, lookups, strict=True):
            if table in dimension.tables:
                df = lookup.join(df, "left", [table.id_column])
                foreign_keys.append(dimension.key_column)
        return write_table(
            df.select(*table.columns, *foreign_keys).fillna(UNKNOWN_KEY, foreign_keys),
            folder,
            f"fact_{table.name}",
        )

    facts = dict(
        zip(
            RECORD_TABLES,
            run_concurrently(
                spark, [partial(write_facts, table) for table in RECORD_TABLES]
            ),
        )
    )
    tasks = [
        partial(_write_dimension, *pair, facts, folder)
        for pair in zip(DIMENSIONS, members, strict=True)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, tasks))


def _write_dimension(
    dimension: Dimension,
    members: DataFrame,
    facts: Mapping[Table, DataFrame],
    folder: str,
) -> DataFrame:
    fact_key_dfs = (
        facts[table].select(dimension.key_column, F.lit(table.name))
        for table in dimension.tables
    )
    count_exprs = (
        F.count_if(F.col("source") == table.name).alias(name)
        for table, name in _FACT_COUNTS.items()
    )
    by_member = (
        reduce(DataFrame.union, fact_key_dfs)
        .toDF("member_key", "source")
        .groupBy("member_key")
    )
    fact_counts = materialize(by_member.agg(*count_exprs))
    members_with_counts = members.join(fact_counts, "member_key", "left").fillna(
        0, list(_FACT_COUNTS.values())
    )
    dimension_df = members_with_counts.select(
        F.lit(dimension.name).alias("dimension"),
        *members.columns,
        *_FACT_COUNTS.values(),
    )
    written_df = write_table(dimension_df, folder, f"dim_{dimension.name}")
    check_referential_integrity(dimension, fact_counts, written_df)
    return written_df


@job
def dashboard_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish three fact tables with conformed route, vehicle and spare part dimensions, and return the members."""
    records = {table: read_table(spark, data_dir, table) for table in RECORD_TABLES}
    return publish_star_schema(
        records, resolve_output_dir(spark, out_dir, "star_schema")
    )
