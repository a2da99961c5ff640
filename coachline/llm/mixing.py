"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of its shuffled documents, repeated for a few epochs. A document's virtual finish time
is its queue's cumulative word count, including the document, divided by the source's weight. All queues are
range-sorted together by that time and truncated at the budget. Every contiguous range of the result therefore has
the sources in proportion, and the share of an exhausted source is redistributed to the others by weight.

Only ids and sizes are shuffled, and no step collects a whole source into one task, however large it is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.execution import materialize
from coachline.functions.aggregates import total
from coachline.functions.columns import constant
from coachline.llm.tables import repeat_rows, row_key, running_total
from coachline.llm.texts import WORD_PATTERN
from coachline.operators.joins import LookupTable

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame that has one row per ``source`` with its ``source_size``."""


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources and the null source get the ``default`` weight."""
    weight_map = constant(
        {source: float(weight) for source, weight in weights.items()},
        "map<string,double>",
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = running_total(
            sources, [F.asc_nulls_last("source")], F.lit(1), "number"
        )
        index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", constant(list(map(float, weights)), "array<double>")[index]
        ).drop("number")

    return assign_weights


class DatasetMixture:
    """A mixture of ``documents`` (``doc_id``, ``source``, ``text``) sized to ``budget_share`` of their word count.

    Documents are sampled whole, at most ``epochs`` times each. A given ``seed`` produces the same mixture for any
    input partitioning, since hashes and ids break all ties. Null is treated as a separate source. Every row is a
    document, even if it is a duplicate or has no id. Texts that are null or have no words, and sources without
    weight, are never sampled. Other columns are ignored, and an empty input gives empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        weighting: Weighting,
        budget_share: float = 1.0,
        epochs: int = 3,
        seed: int = 0,
    ):
        if epochs < 1 or budget_share < 0:
            raise ValueError(
                "A mix needs at least one epoch and a budget that is not negative."
            )
        self._documents = documents
        self._key = row_key("source", "text")
        size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        )
        # Wrap the source in a struct to make the join key null-safe.
        queue = F.struct(F.col("source").cast("string").alias("source"))
        row_id = F.monotonically_increasing_id().alias("row")
        sizes = materialize(
            documents.select(
                row_id, self._key.alias("key"), queue.alias("queue"), size.alias("size")
            )
        )
        sort_keys = ["queue", F.xxhash64("key", F.lit(seed)), "key", "row"]
        queued = materialize(
            running_total(sizes, sort_keys, F.col("size"), "delivered")
        )
        sources, budget = _with_targets(
            materialize(weighting(_aggregate_sources(queued))), budget_share, epochs
        )
        candidates = (
            LookupTable(sources, ["queue"])
            .join(queued, row_id=["row"])
            .select(
                *("row", "key", "source", "size", "source_size", "target", "weight"),
                (F.col("delivered") - F.col("before_source")).alias("delivered"),
                F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"),
            )
        )
        self._turns = _schedule_within_budget(candidates, budget)

    def order(self) -> DataFrame:
        """Return the sampled stream: ``doc_id``, ``source``, ``size``, ``epoch`` and starting word ``position``."""
        sampled = self._turns.filter("served")
        return sampled.select(
            F.col("key.id").alias("doc_id"), "source", "size", "epoch", "position"
        )

    def summary(self) -> DataFrame:
        """Return per row: ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``copies``, ``source``."""
        grouped = self._turns.groupBy(
            "row",
            F.col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            "source",
        )
        counts = grouped.agg(F.count_if("served").alias("copies")).withColumn(
            "taken", F.col("size") * F.col("copies")
        )
        return counts.select(
            "doc_id", "size", "source_size", "target", "taken", "copies", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, each repeated as many times as it was sampled."""
        counts = [
            F.count_if(F.col("epoch") == 0).alias("rows"),
            F.count_if("served").alias("copies"),
        ]
        return repeat_rows(
            self._documents, self._key, self._turns.groupBy("key").agg(*counts)
        )


def _aggregate_sources(queued: DataFrame) -> DataFrame:
    start_offset = F.min(F.col("delivered") - F.col("size"))
    sources = queued.groupBy("queue").agg(
        F.sum("size").alias("source_size"), start_offset.alias("before_source")
    )
    return sources.withColumn("source", F.col("queue.source"))


def _with_targets(
    sources: DataFrame, budget_share: float, epochs: int
) -> tuple[DataFrame, float]:
    """Add each source's ``target``, its weighted share capped at ``epochs`` times its size; also return the budget."""
    capacity = F.col("source_size") * epochs
    weight = F.greatest("weight", F.lit(0.0))
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity < weight * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            F.count_if(is_capped),
            total(F.when(is_capped, capacity)),
            total(F.when(~is_capped, weight)),
        ).first()
        budget = budget_share * total_words
        if num_capped == prev_num_capped or not uncapped_weight:
            return (
                sources.withColumn(
                    "target",
                    F.least(capacity.cast("double"), weight * words_per_weight),
                ),
                budget,
            )
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _schedule_within_budget(candidates: DataFrame, budget: float) -> DataFrame:
    """Sort candidates by virtual finish time, and mark as ``served`` those whose midpoint is within the budget."""
    is_eligible = F.coalesce((F.col("weight") > 0) & (F.col("size") > 0), F.lit(False))
    finish_time = F.when(
        is_eligible,
        (F.col("epoch") * F.col("source_size") + F.col("delivered")) / F.col("weight"),
    )
    num_words = F.when(is_eligible, F.col("size")).otherwise(0)
    schedule = running_total(
        candidates.withColumn("finish", finish_time),
        ["finish", "source", "row"],
        num_words,
        "end",
    )
    position = F.col("end") - num_words
    return schedule.withColumns(
        {
            "position": position,
            "served": is_eligible & (position + num_words / 2 <= budget),
        }
    )
