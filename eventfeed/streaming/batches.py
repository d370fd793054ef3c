"""Per-batch Parquet output and per-batch counts for any stream.

``write_batches`` is the plain sink: every micro-batch goes to its own
folder ``<path>/batch_id=<id>``, replaced when the batch is replayed, with
an optional user function applied first.  ``with_batch_count`` attaches a
row counter that Spark reports in each batch's progress without a second
pass; ``batch_counts`` counts what the sink holds per batch, listing empty
batches from a window log when one is given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventfeed.sources.sinks import read_batches, write_batch


def write_batches(stream: DataFrame, path: str, checkpoint: str,
                  transform: Callable[[DataFrame, int], DataFrame] | None = None,
                  processing_time: str | None = "60 seconds") -> StreamingQuery:
    """Start writing each micro-batch of ``stream`` to its own Parquet folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform is not None else batch
        write_batch(out, path, batch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def with_batch_count(stream: DataFrame, name: str = "batch_events") -> DataFrame:
    """The stream with a row counter reported in each batch's progress
    (``query.lastProgress["observedMetrics"][name]["events"]``)."""
    return stream.observe(name, F.count(F.lit(1)).alias("events"))


def batch_counts(df: DataFrame, windows: DataFrame | None = None) -> DataFrame:
    """Rows per ``batch_id`` of a sink read back with ``read_batches``; with a
    window log, batches that stored only empty windows appear with 0."""
    counts = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("events"))
    if windows is None:
        return counts
    ids = windows.select("batch_id").distinct()
    return ids.join(counts, "batch_id", "left").select(
        "batch_id", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def read_sink(df_schema: str, path: str, spark) -> DataFrame:
    """What ``write_batches`` wrote, with its ``batch_id``."""
    return read_batches(spark, path, df_schema)
