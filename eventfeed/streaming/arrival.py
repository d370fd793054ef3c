"""Streams over the archive's files, in the order in which they arrive.

Spark's file stream takes in each file once, late events included wherever they
arrived.  State lives in the streaming aggregation, and each micro-batch writes
what it changed under its batch id, so a replayed batch replaces its own rows.

- ``run_window_counts``: a count per index and tumbling event-time window.  No
  watermark: a late row still updates its window.
- ``run_dedup``: one copy per (index, event address), the one with the smallest
  ``_serial`` read so far; a smaller one that arrives later replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.functions.values import serial_number
from eventfeed.sources.sinks import is_file, read_batches, write_batch

COUNTS_SCHEMA = "index STRING, window_start TIMESTAMP, window_end TIMESTAMP, events BIGINT"
DEDUP_SCHEMA = "index STRING, _cd STRING, _time TIMESTAMP, vendor_name STRING"


def file_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """The Parquet table at ``path``, a folder or a single file, as a stream of its files."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _drain(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def windowed_counts(events: DataFrame, width_seconds: int, origin: str) -> DataFrame:
    """Counts per index and tumbling window ``[origin + k*width, ...)`` of event time."""
    w = F.window("_time", f"{width_seconds} seconds", startTime=f"{origin_offset(origin, width_seconds)} seconds")
    return events.groupBy("index", w.alias("w")).agg(F.count(F.lit(1)).alias("events")).select(
        "index", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")


def origin_offset(origin: str, width_seconds: int) -> int:
    """The window start offset that aligns epoch-based tumbling windows to ``origin``."""
    t = dt.datetime.fromisoformat(origin).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) % width_seconds


def run_window_counts(spark: SparkSession, archive_path: str, root: str, width_seconds: int = 600,
                      origin: str = "2011-08-08 00:00:00", files_per_batch: int = 1000) -> None:
    """Stream the archive's files and keep per-window counts up to date."""
    events = file_stream(spark, archive_path, files_per_batch).select("index", "_time")
    _run(windowed_counts(events, width_seconds, origin), root)


def _run(changes: DataFrame, root: str) -> None:
    """Write the rows that each micro-batch changes, until all files are read."""
    _drain(changes.writeStream.outputMode("update").foreachBatch(lambda rows, i: write_batch(rows, f"{root}/updates", i))
           .option("checkpointLocation", f"{root}/checkpoint").trigger(processingTime="0 seconds").start())


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest count of every window written by ``run_window_counts``."""
    updates = read_batches(spark, f"{root}/updates", COUNTS_SCHEMA)
    return updates.groupBy("index", "window_start", "window_end").agg(F.max_by("events", "batch_id").alias("events"))


def run_dedup(spark: SparkSession, archive_path: str, root: str, files_per_batch: int = 1000) -> None:
    """Stream the archive's files and keep the smallest-serial copy of each event key."""
    copy = F.struct("_time", "vendor_name")
    _run(file_stream(spark, archive_path, files_per_batch).groupBy("index", "_cd").agg(
        F.min_by(copy, serial_number("_serial")).alias("copy")).select("index", "_cd", "copy.*"), root)


def deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The newest row of every key written by ``run_dedup``."""
    updates = read_batches(spark, f"{root}/updates", DEDUP_SCHEMA)
    newest = updates.groupBy("index", "_cd").agg(F.max_by(F.struct("_time", "vendor_name"), "batch_id").alias("copy"))
    return newest.select("index", "_cd", "copy.*")
