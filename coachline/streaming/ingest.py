"""Streaming ingestion of sheet rows. A sheet's header must arrive before its rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import cached, run_concurrently, resolve_output_dir
from coachline.functions.labels import first_match, is_true
from coachline.sources import files
from coachline.sources.inline import create_small_dataframe
from coachline.sources.schemas import RECORD_TABLES, SHEET_HEADERS, SHEET_ROWS
from coachline.sources.sheets import (
    ROW_KEY,
    align_rows,
    is_record_sheet,
    resolve_sheet_layouts,
    select_typed_rows,
)
from coachline.sources.tables import read_table, stream_table
from coachline.sources.violations import BAD_DATE, BAD_ID
from coachline.streaming.running import run_stream

LOADED, IGNORED = "loaded", "ignored"

_RECEIPT_SCHEMA = "sheet_id bigint, sheet_name string, outcome string, rows bigint, first_date date, last_date date"


def ingest_batch(
    headers: DataFrame, rows: DataFrame, folder: str, batch_id: int
) -> None:
    """Write a micro-batch to the three typed tables and ``quarantine``, and record its row counts in ``receipts``.

    Each batch overwrites its own partition of each table, so replaying a batch is idempotent.
    """
    outcome = first_match(
        {
            IGNORED: ~is_true(is_record_sheet()),
            BAD_ID: F.isnull("record_id"),
            BAD_DATE: F.isnull("record_date"),
        },
        LOADED,
    )
    batch_headers_df = headers.join(
        rows.select("sheet_id").distinct(), "sheet_id", "left_semi"
    )
    layouts_df = resolve_sheet_layouts(batch_headers_df).select(
        "sheet_id", "sheet_name", "positions"
    )
    with cached(
        align_rows(rows, layouts_df, "left").withColumn("outcome", outcome)
    ) as classified_df:
        valid_df = classified_df.filter(F.col("outcome") == LOADED)
        tables = {
            table.name: select_typed_rows(valid_df, table, *ROW_KEY)
            for table in RECORD_TABLES
        }
        tables["quarantine"] = classified_df.filter(
            F.col("outcome").isin(BAD_ID, BAD_DATE)
        ).select(*ROW_KEY, "sheet_name", "cells", F.col("outcome").alias("reason"))
        tables["receipts"] = classified_df.groupBy(
            "sheet_id", "sheet_name", "outcome"
        ).agg(
            F.count("row_no").alias("rows"),
            F.min("record_date").alias("first_date"),
            F.max("record_date").alias("last_date"),
        )
        writes = [
            partial(
                df.write.parquet,
                f"{folder}/{name}.parquet/batch={batch_id}",
                mode="overwrite",
            )
            for name, df in tables.items()
        ]
        run_concurrently(rows.sparkSession, writes)


def summarize_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sheet's cumulative row counts by outcome and the date range of its loaded rows."""
    path = f"{folder}/receipts.parquet"
    if files.exists(spark, path):
        receipts_df = spark.read.schema(_RECEIPT_SCHEMA).parquet(path)
    else:
        receipts_df = create_small_dataframe(spark, [], _RECEIPT_SCHEMA)

    def sum_row_counts(*outcomes: str) -> Column:
        return F.sum(
            F.when(F.col("outcome").isin(*outcomes), F.col("rows")).otherwise(0)
        )

    is_loaded = F.col("outcome") == LOADED
    return receipts_df.groupBy("sheet_id", "sheet_name").agg(
        sum_row_counts(LOADED).alias("loaded_rows"),
        sum_row_counts(BAD_ID, BAD_DATE).alias("quarantined_rows"),
        sum_row_counts(IGNORED).alias("ignored_rows"),
        F.min(F.when(is_loaded, F.col("first_date"))).alias("first_date"),
        F.max(F.when(is_loaded, F.col("last_date"))).alias("last_date"),
    )


@job
def stream_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse sheet rows as they arrive, load valid records, and quarantine those with a bad ID or date."""
    folder = resolve_output_dir(spark, out_dir, "live_sheets")

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # Reload the headers for each micro-batch so a long-running stream picks up sheets added after it started.
        ingest_batch(read_table(spark, data_dir, SHEET_HEADERS), rows, folder, batch_id)

    run_stream(
        stream_table(spark, data_dir, SHEET_ROWS).writeStream.foreachBatch(
            process_batch
        ),
        folder,
        every,
    )
    return summarize_ingestion(spark, folder)
