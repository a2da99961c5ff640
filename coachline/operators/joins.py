"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
)

from coachline.execution import materialize_with_total
from coachline.functions.columns import constant, quote_identifier
from coachline.operators.grouping import aggregate_by_keys

BROADCAST_BYTES_KEY = "spark.coachline.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType)
_KEY_BUCKETS = 16384
_MIN_ROWS_PER_SALT = 1000
_SALT_COLUMN = "_salt"
_PERIOD_DAYS = 16


class LookupTable:
    """A lookup table with few rows per key, for joining to DataFrames whose keys may be heavily skewed.

    The table is computed once, and its size is estimated while checkpointing. It is broadcast if it fits within
    ``spark.coachline.broadcastBytes`` times ``broadcast_share``; otherwise it is shuffled, with hot keys salted.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], broadcast_share: float = 1.0
    ):
        row_size_sql = " + ".join(
            _estimate_size_sql(quote_identifier(field.name), field.dataType)
            for field in table.schema
        )
        self.table, size_bytes = materialize_with_total(
            table, F.expr(f"{_ROW_OVERHEAD_BYTES}L + {row_size_sql}")
        )
        self.is_empty = size_bytes == 0
        self._keys = list(keys)
        broadcast_threshold = table.sparkSession.conf.get(
            BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
        self._is_small = size_bytes <= int(broadcast_threshold) * broadcast_share

    def join(
        self, df: DataFrame, how: str = "inner", row_id: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``df``, as the left side, to the table. ``how`` is "inner", "left", "left_semi" or "left_anti".

        ``row_id`` names columns that distinguish rows with the same key and are hashed for the salt. It defaults
        to all columns, which prevents column pruning.
        """
        if self._is_small:
            return df.join(F.broadcast(self.table), self._keys, how)
        num_salts = self._salt_count(df)
        # Salt with a hash rather than a random number so that task retries are deterministic.
        salted_df = df.withColumn(
            _SALT_COLUMN, F.pmod(F.hash(*(row_id or df.columns)), num_salts)
        )
        replicated_df = self.table.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self._keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)

    def _salt_count(self, df: DataFrame) -> Column:
        """Return the number of salt values per key: 1 for most keys, growing with the key's share of ``df``.

        Keys are counted in a fixed number of hash buckets to avoid shuffling the keys themselves.
        """
        bucket = F.pmod(F.xxhash64(*self._keys), F.lit(_KEY_BUCKETS)).cast("int")
        bucket_sizes = dict(df.groupBy(bucket).count().collect())
        rows_per_salt = max(
            4 * sum(bucket_sizes.values()) / _KEY_BUCKETS, _MIN_ROWS_PER_SALT
        )
        salt_counts = [
            math.ceil(bucket_sizes.get(i, 1) / rows_per_salt)
            for i in range(_KEY_BUCKETS)
        ]
        return constant(salt_counts, "array<int>")[bucket]


def _estimate_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes: a fixed size plus any variable-length content."""
    if isinstance(data_type, _FIXED_WIDTH_TYPES):
        return "8"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimate_size_sql(
                        f"{expr}.{quote_identifier(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH_TYPES
    ):
        return f"24 + 8L * coalesce(array_size({expr}), 0)"
    return f"16 + coalesce(octet_length(string({expr})), 0)"


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    key: str,
    event_date: str,
    state_date: str,
    keep: Column | None = None,
) -> DataFrame:
    """Join each event to its key's latest state on or before the event date. Unmatched events are dropped.

    ``states_df`` must have at most one row per key and day. A state is valid until the next one and is
    replicated to every date bucket that it overlaps. Events are then joined on key and bucket, so each is
    compared with a few states instead of its key's full history.

    ``keep`` filters states before the join; events whose state is filtered out are dropped too. It may
    reference ``valid_until``, the last day on which a state applies.
    """

    def to_date_bucket(date: Column | str) -> Column:
        return F.floor(F.unix_date(date) / _PERIOD_DAYS)

    event_ranges_df = aggregate_by_keys(
        events_df, [key], _first=F.min(event_date), _last=F.max(event_date)
    )
    next_date = F.lead(state_date).over(Window.partitionBy(key).orderBy(state_date))
    valid_from = F.greatest(state_date, "_first")
    intervals_df = (
        states_df.join(event_ranges_df, key)
        .withColumn("valid_until", F.least(F.date_sub(next_date, 1), "_last"))
        .filter(valid_from <= F.col("valid_until"))
    )
    if keep is not None:
        intervals_df = intervals_df.filter(keep)
    date_buckets = F.explode(
        F.sequence(to_date_bucket(valid_from), to_date_bucket("valid_until"))
    )
    state_lookup = LookupTable(
        intervals_df.withColumn("_period", date_buckets).drop("_first", "_last"),
        [key, "_period"],
    )
    return (
        state_lookup.join(events_df.withColumn("_period", to_date_bucket(event_date)))
        .filter(F.col(event_date).between(F.col(state_date), F.col("valid_until")))
        .drop("_period", "valid_until")
    )
