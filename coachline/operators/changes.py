"""Apply a change data capture (CDC) feed in which each row is a full new version of a record.

The feed may contain duplicate and out-of-order rows. A record's current version is the one with the
latest ``changed_at``, with ties broken by the highest ``update_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.execution import run_concurrently, materialize_with_total
from coachline.functions.columns import all_not_null
from coachline.operators.grouping import latest_per_key
from coachline.operators.joins import LookupTable
from coachline.sources.stored import StoredTable, block_by_id

VERSION_COLUMNS = ("changed_at", "update_id")
ADDED, REMOVED = "added", "removed"


def is_valid_update(id_column: str) -> Column:
    """Check that an update has the required non-null id and date."""
    return all_not_null([id_column, "date"])


def with_null_version(records: DataFrame) -> DataFrame:
    """Add null version columns to mark records as never updated."""
    return records.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS update_id",
    )


def get_newer_versions(
    updates_df: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Return each record's latest valid update, unless ``existing_df`` already has that version or a later one."""
    latest_df = latest_per_key(
        updates_df.filter(is_valid_update(id_column)), [id_column], VERSION_COLUMNS
    )
    versions_df = existing_df.filter("update_id IS NOT NULL").select(
        id_column, F.struct(*VERSION_COLUMNS).alias("_known")
    )
    is_newer = F.isnull("_known") | (F.struct(*VERSION_COLUMNS) > F.col("_known"))
    return (
        latest_df.join(versions_df, id_column, "left").filter(is_newer).drop("_known")
    )


def upsert_records(
    records: DataFrame, updates_df: DataFrame, id_column: str
) -> DataFrame:
    """Upsert ``updates_df`` into ``records``, replacing rows with a matching id and inserting the rest."""
    return records.join(updates_df, id_column, "left_anti").unionByName(updates_df)


def diff_by_key(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key was added or removed between two snapshots, labelled in ``change``. Keys are null-safe."""

    def get_unmatched_rows(
        df: DataFrame, other_df: DataFrame, change_type: str
    ) -> DataFrame:
        join_key = F.struct(*keys).alias("_key")
        labelled_df = df.select(join_key, F.lit(change_type).alias("change"), "*")
        return labelled_df.join(other_df.select(join_key), "_key", "left_anti").drop(
            "_key"
        )

    return get_unmatched_rows(after_df, before_df, ADDED).unionByName(
        get_unmatched_rows(before_df, after_df, REMOVED)
    )


class IncrementalSummary:
    """A persisted summary table, maintained incrementally from batches of updates.

    ``summarize`` must process each combination of the ``scope`` columns independently and keep those columns.
    A batch then recomputes only the groups that its records leave or enter. Unlike applying deltas,
    recomputing is idempotent and also supports aggregates such as a maximum or latest record. A row's
    ``revision`` is 0 until its group is first recomputed.

    The first run copies ``records``, which should contain only the columns the summary needs, partitioned by the
    ``block`` of their scope, and stores an id-to-scope index partitioned by id. Each batch then reads the affected
    partitions and all previous corrections. ``records`` itself is not read again and is never modified.
    """

    def __init__(
        self,
        records: DataFrame,
        id_column: str,
        scope: Sequence[str],
        summarize: Callable[[DataFrame], DataFrame],
        folder: str,
        block: Column | None = None,
    ):
        spark = records.sparkSession
        self._id_column = id_column
        self._scope = list(scope)
        self._summarize = summarize
        scopes_df = records.select(id_column, *scope)
        initial_summary_df = summarize(with_null_version(records)).withColumn(
            "revision", F.lit(0)
        )
        self._records = StoredTable(
            spark, f"{folder}/records", records.schema, scope, block
        )
        self._scopes = StoredTable(
            spark,
            f"{folder}/scopes",
            scopes_df.schema,
            [id_column],
            block_by_id(id_column),
        )
        versioned_schema = with_null_version(records).schema
        self._corrections = StoredTable(
            spark,
            f"{folder}/corrections",
            versioned_schema,
            [id_column],
            block_by_id(id_column),
        )
        self.table = StoredTable(
            spark, f"{folder}/summary", initial_summary_df.schema, scope, block
        )
        initial_loads = (
            (self._records, records),
            (self._scopes, scopes_df),
            (self.table, initial_summary_df),
        )
        run_concurrently(
            spark,
            [
                partial(table.replace, df)
                for table, df in initial_loads
                if not table.exists()
            ],
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Apply a batch of updates to the summary. If interrupted, replay the batch, alone or with other updates."""
        id_column = self._id_column
        existing_df = self._corrections.read()
        newer_df, num_updates = materialize_with_total(
            get_newer_versions(
                updates_df.select(existing_df.columns), existing_df, id_column
            )
        )
        if not num_updates:
            return
        scopes_df = self._scopes.read_around(newer_df)
        previous_scopes = [
            df.select(scopes_df.columns).join(newer_df, id_column, "left_semi")
            for df in (scopes_df, existing_df)
        ]
        changed_scopes_df = (
            upsert_records(*previous_scopes, id_column)
            .select(self._scope)
            .union(newer_df.select(self._scope))
        )
        # Rows already at this revision come from a run that was interrupted before committing its corrections.
        revision = self._corrections.version() + 1
        uncommitted_df = (
            self.table.read().filter(F.col("revision") == revision).select(self._scope)
        )
        affected_groups = LookupTable(
            changed_scopes_df.union(uncommitted_df)
            .filter(all_not_null(self._scope))
            .distinct(),
            self._scope,
        )

        # Filter records to the affected groups before joining them to the corrections from all batches.
        corrections_df = upsert_records(existing_df, newer_df, id_column)
        candidates_df = with_null_version(
            self._records.read_around(affected_groups.table)
        )
        original_df, corrected_df = (
            affected_groups.join(df, "left_semi", [id_column])
            for df in (candidates_df, corrections_df)
        )
        current_df = original_df.join(
            corrections_df, id_column, "left_anti"
        ).unionByName(corrected_df)
        self.table.merge(
            self._summarize(current_df).withColumn("revision", F.lit(revision)),
            cleared=affected_groups.table,
        )
        # Commit the corrections last: until they are stored, a replayed batch is still treated as new.
        self._corrections.merge(newer_df)
