"""Helpers for checkpointing, caching, partitioning and running Spark actions concurrently."""

from __future__ import annotations

import logging
import re
import sys
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coachline.sources import files

log = logging.getLogger(__name__)
T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.coachline.outputDir"

_LISTENER_WAIT_SECONDS = 30

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="coachline-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/coachline-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the job's path under ``out_dir``, falling back to ``spark.coachline.outputDir`` or `new_scratch_dir`."""
    base_dir = out_dir or spark.conf.get(OUTPUT_DIR_KEY, None) or new_scratch_dir(spark)
    job_dir = f"{base_dir.rstrip('/')}/{name}"
    log.info("Writing to %s", job_dir)
    return job_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_total(
    df: DataFrame, amount: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and sum ``amount`` in the same pass, or count the rows if ``amount`` is omitted."""
    observed_df = df.observe("total", F.sum(F.lit(1) if amount is None else amount))
    checkpointed_df = materialize(observed_df)
    # An Observation would block on a listener event, which Spark drops when a large job overflows its event queue.
    return (
        checkpointed_df,
        observed_df._jdf.queryExecution().observedMetrics().apply("total").get(0) or 0,
    )


def write_with_counts(
    df: DataFrame,
    write: Callable[[DataFrame], object],
    column: str,
    labels: Sequence[str],
) -> dict[str, int]:
    """Write all of ``df`` with ``write``, counting the rows for each of ``labels`` in ``column`` in the same pass."""
    count_exprs = [F.count_if(F.col(column) == label).alias(label) for label in labels]
    observation = Observation()
    write(df.observe(observation, *count_exprs))
    # The counts arrive in a listener event, which a full queue may drop. On timeout, recompute them in a second pass.
    deadline = time.monotonic() + _LISTENER_WAIT_SECONDS
    while not observation._jo.future().isCompleted():
        if time.monotonic() >= deadline:
            return df.agg(*count_exprs).first().asDict()
        time.sleep(0.02)
    return observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_num_partitions(df: DataFrame) -> int:
    """Return the partition count of a scan or checkpoint without reading any data."""
    return df.rdd.getNumPartitions()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint across all cores before expensive per-row work.

    A small file may be a single row group, which only one task can read. Input with more partitions
    than cores is returned unchanged to avoid shuffling large tables.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if get_num_partitions(df) > num_cores else df.repartition(num_cores)


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Apply `ensure_parallelism` to a scan only if one task would read most of it.

    Use this before work that costs little more than a shuffle. Spark splits even gigabytes into just one partition
    per core, so the partition count cannot distinguish such a table from a single row group. Files are assigned to
    tasks by size, so rows are counted only when one file holds most of the bytes and may not be splittable.
    """
    spark = df.sparkSession
    if not 1 < get_num_partitions(df) <= spark.sparkContext.defaultParallelism:
        # A single partition is always skewed, and `ensure_parallelism` is a no-op with more partitions than cores.
        return ensure_parallelism(df)
    file_sizes = [files.size(spark, uri) for uri in df.inputFiles()]
    if file_sizes and 2 * max(file_sizes) <= sum(file_sizes):
        return df
    row_counts_df = df.groupBy(F.spark_partition_id()).count()
    return (
        ensure_parallelism(df)
        if row_counts_df.selectExpr("2 * max(count) > sum(count)").first()[0]
        else df
    )


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], T]], at_once: int | None = None
) -> list[T]:
    """Run independent Spark actions, up to ``at_once`` at a time (default: all), and return their results in order."""
    with ThreadPoolExecutor(max_workers=at_once or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
