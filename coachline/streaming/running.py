"""Run a streaming query with an available-now or processing-time trigger."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_stream(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None = None
) -> None:
    """Process all available data and return, or run indefinitely if ``trigger_interval`` (e.g. "1 minute") is set.

    The checkpoint is stored in ``folder``, so a later run with the same folder resumes where this one stopped.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
