"""A merge-on-read Parquet table that supports safe updates on non-transactional storage."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from coachline.execution import materialize_with_total
from coachline.sources import files
from coachline.sources.inline import create_small_dataframe

_FULL = "full"
_CHANGES = "changes"
_COMPACTED = "compacted"
_ALIGNED_SUFFIX = "-aligned"
_WRITE_NAME_PATTERN = re.compile(
    rf"(\d+)-of-(\d+)({_ALIGNED_SUFFIX})?-({_FULL}|{_CHANGES}|{_COMPACTED})"
)
_PART = "stored_part"
_REMOVED = "_removed"
_VERSION = "_version"
_NEWEST = "_newest"
_MIN_PARTS = 16
_ID_BLOCK_BITS = 10


def block_by_day(date_column: str) -> Column:
    """Return a partitioning key that colocates rows with the same date."""
    return F.unix_date(date_column)


def block_by_id(id_column: str) -> Column:
    """Return a partitioning key that colocates adjacent IDs, since they tend to be updated together."""
    return F.shiftright(id_column, _ID_BLOCK_BITS)


class _Write(NamedTuple):
    number: int
    part_count: int
    aligned: bool
    kind: str
    paths: dict[int, str]


class StoredTable:
    """A directory of versioned Parquet writes: a full snapshot followed by deltas.

    Each write goes to a new subdirectory and is committed only once Spark writes its ``_SUCCESS`` marker, so an
    interrupted write leaves the table unchanged. A merge writes only the changed rows.

    Rows are partitioned by the integer expression ``block`` (default: a hash of the keys) modulo the partition count,
    which is derived from the shuffle partition count at the first write. Reads join only partitions with deltas, and
    each partition is compacted independently once it accumulates ``compact_after`` deltas.

    A table created with ``aligned`` matches Spark's shuffle hash partitioning on its keys. Rows just grouped by
    those keys then produce one file per task, even in a stateful stream, where Spark does not rebalance writes.
    The partition layout is fixed by the first write.

    Files are never deleted; `superseded` lists the subdirectories that can be expired. Only one writer at a time
    is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str] = (),
        block: Column | None = None,
        compact_after: int = 16,
        aligned: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._block = F.xxhash64(F.lit(0), *keys) if block is None else block
        self._begins_aligned = aligned
        self._known_writes: dict[str, _Write] = {}

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._writes())

    def version(self) -> int:
        """Return the latest committed version, which increases with each write, or 0 if there is none."""
        return max((write.number for write in self._writes()), default=0)

    def read(self) -> DataFrame:
        """Read the current table state, or return an empty DataFrame if it has never been written."""
        return self._read(self._current_paths().values())

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that the keys in ``rows`` map to. No other files are opened."""
        target_partitions = {
            partition for (partition,) in rows.select(self._part()).distinct().collect()
        }
        return self._read(
            [
                paths
                for partition, paths in self._current_paths().items()
                if partition in target_partitions
            ]
        )

    def read_original(self) -> DataFrame:
        """Read the first committed version of the table."""
        return self._scan(self._writes()[0].paths.values(), self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents with a full snapshot of ``rows``."""
        self._write(rows.select(self.schema.names), _FULL)

    def merge(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Upsert ``rows``, removing all existing rows whose key appears in ``rows`` or ``cleared``.

        Keys must be non-null but need not be unique. The merge is idempotent, and an empty change set
        writes nothing.
        """
        changes_df = rows.select(*self.schema.names, F.lit(False).alias(_REMOVED))
        if cleared is not None:
            tombstones_df = cleared.select(*self.keys, F.lit(True).alias(_REMOVED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df, change_count = materialize_with_total(changes_df)
        if not change_count:
            return
        if not self.exists():
            self.replace(changes_df.filter(f"NOT {_REMOVED}"))
            return
        self._write(changes_df, _CHANGES)
        current_paths = self._current_paths()
        to_compact = [
            current_paths[p]
            for p in self._writes()[-1].paths
            if len(current_paths[p]) > self.compact_after
        ]
        if to_compact:
            self._write(self._read(to_compact), _COMPACTED)

    def superseded(self) -> list[str]:
        """Return partition paths that are no longer referenced. The first write is retained for `read_original`."""
        active_paths = {
            path for paths in self._current_paths().values() for path in paths
        }
        return [
            path
            for write in self._writes()[1:]
            for path in write.paths.values()
            if path not in active_paths
        ]

    def _writes(self) -> list[_Write]:
        """List committed writes, oldest first. They are immutable, so their metadata is cached."""
        names = list(
            filter(
                _WRITE_NAME_PATTERN.fullmatch,
                files.list_directory(self.spark, self.folder),
            )
        )
        for name in names - self._known_writes.keys():
            children = files.list_directory(self.spark, f"{self.folder}/{name}")
            if "_SUCCESS" in children:
                version, partition_count, aligned, write_type = (
                    _WRITE_NAME_PATTERN.fullmatch(name).groups()
                )
                partition_dirs = (
                    child for child in children if child.startswith(f"{_PART}=")
                )
                paths = {
                    int(child.partition("=")[2]): f"{self.folder}/{name}/{child}"
                    for child in partition_dirs
                }
                self._known_writes[name] = _Write(
                    int(version), int(partition_count), bool(aligned), write_type, paths
                )
        return [
            self._known_writes[name] for name in names if name in self._known_writes
        ]

    def _current_paths(self) -> dict[int, list[str | None]]:
        """Map each partition to its latest base snapshot path (or None), followed by its subsequent delta paths."""
        paths = {}
        for write in self._writes():
            if write.kind == _FULL:
                paths = {}
            for partition, path in write.paths.items():
                paths[partition] = (
                    [*paths.get(partition, [None]), path]
                    if write.kind == _CHANGES
                    else [path]
                )
        return paths

    def _read(self, partition_paths: Collection[list[str | None]]) -> DataFrame:
        unchanged_df = self._scan(
            [base for base, *deltas in partition_paths if not deltas], self.schema
        )
        delta_paths = [path for _, *deltas in partition_paths for path in deltas]
        if not delta_paths:
            return unchanged_df
        # All deltas for a key are in the same partition, so their directory paths sort in version order.
        version = F.regexp_replace("_metadata.file_path", "[^/]*$", "")
        delta_df = self._scan(
            delta_paths,
            StructType([*self.schema.fields, StructField(_REMOVED, BooleanType())]),
        )
        base_df = self._scan(
            [base for base, *deltas in partition_paths if base and deltas], self.schema
        )
        retained_df = base_df.join(delta_df.select(self.keys), self.keys, "left_anti")
        if any(len(deltas) > 1 for _, *deltas in partition_paths):
            delta_df = delta_df.withColumn(_VERSION, version)
            latest_versions_df = delta_df.groupBy(*self.keys).agg(
                F.max(_VERSION).alias(_NEWEST)
            )
            delta_df = delta_df.join(latest_versions_df, self.keys).filter(
                f"{_VERSION} = {_NEWEST}"
            )
        return unchanged_df.unionByName(retained_df).unionByName(
            delta_df.filter(f"NOT {_REMOVED}").select(self.schema.names)
        )

    def _scan(self, paths: Collection[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def _is_aligned(self) -> bool:
        if writes := self._writes():
            return writes[-1].aligned
        return self._begins_aligned

    def _part_count(self) -> int:
        if writes := self._writes():
            return writes[-1].part_count
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            shuffle_partitions
            if self._begins_aligned
            else max(shuffle_partitions, _MIN_PARTS)
        )

    def _part(self) -> Column:
        partition_key = F.hash(*self.keys) if self._is_aligned() else self._block
        return F.pmod(F.coalesce(partition_key, F.lit(0)), F.lit(self._part_count()))

    def _write(self, rows: DataFrame, write_type: str) -> None:
        started_writes = filter(
            None,
            map(
                _WRITE_NAME_PATTERN.fullmatch,
                files.list_directory(self.spark, self.folder),
            ),
        )
        next_version = max((int(match[1]) for match in started_writes), default=0) + 1
        # Rebalance to limit the number of files per partition while still splitting large partitions across tasks.
        writer = (
            rows.withColumn(_PART, self._part())
            .hint("rebalance", _PART)
            .write.partitionBy(_PART)
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        layout = f"{self._part_count()}{_ALIGNED_SUFFIX if self._is_aligned() else ''}"
        writer.parquet(f"{self.folder}/{next_version:010d}-of-{layout}-{write_type}")
