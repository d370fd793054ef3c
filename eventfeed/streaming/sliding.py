"""Sliding counts that are published once.

Each index's events of the last hour are counted every ten minutes.  A window stays open
until events indexed up to ten minutes after its end are in; it is then published and forgotten.  Rows that
are indexed later still go to a side table with their window.  Whether a row is late follows from the row
alone, so neither the batches nor a restart change a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.functions.times import add_seconds, epoch_seconds_text_to_ts, floor_to_window
from eventfeed.sources.sinks import path_exists, read_batches, write_batch
from eventfeed.streaming.arrival import file_stream

WIDTH, STEP, GRACE = 3600, 600, 600
ORIGIN = "2011-08-08 00:00:00"
OPEN_SCHEMA = "index STRING, window_start TIMESTAMP, events BIGINT, clock TIMESTAMP"
LATE_SCHEMA = "index STRING, _cd STRING, _serial STRING, _time TIMESTAMP, window_start TIMESTAMP"


def window_starts(pane: Column) -> Column:
    """The starts of all windows that hold the step beginning at ``pane``."""
    return F.array(*(add_seconds(pane, -k * STEP) for k in range(WIDTH // STEP)))


def is_late(indexed_at: Column, window_start: Column) -> Column:
    return indexed_at > add_seconds(window_start, WIDTH + GRACE)


def run_sliding_counts(spark: SparkSession, archive: str, root: str, files_per_batch: int = 1000) -> None:
    """Count the files at ``archive`` that have landed and were not read by an earlier run in ``root``."""
    if not path_exists(spark, f"{root}/checkpoint/offsets"):
        write_batch(spark.createDataFrame([], OPEN_SCHEMA), f"{root}/open", -1)

    def sink(landed: DataFrame, batch_id: int) -> None:
        spark = landed.sparkSession
        rows = landed.withColumns({"pane": floor_to_window("_time", ORIGIN, STEP), "indexed_at": epoch_seconds_text_to_ts("_indextime")})
        # The earliest window that holds a row is the first to close, so most rows are late for none.
        late = rows.where(is_late(F.col("indexed_at"), add_seconds("pane", STEP - WIDTH))).withColumn(
            "window_start", F.explode(window_starts(F.col("pane")))).where(is_late(F.col("indexed_at"), F.col("window_start")))
        write_batch(late.select("index", "_cd", "_serial", "_time", "window_start"), f"{root}/late", batch_id)
        # Rows of one step that came in the same minutes are counted before they are listed under their windows.
        seen = rows.groupBy("index", "pane", F.ceil(F.unix_seconds("indexed_at") / STEP).alias("after")).count()
        counts = seen.select("index", F.explode(window_starts(F.col("pane"))).alias("window_start"), F.col("count").alias("events"), "after").where(
            F.col("after") * STEP <= F.unix_seconds("window_start") + WIDTH + GRACE)
        before = read_batches(spark, f"{root}/open", OPEN_SCHEMA, only=batch_id - 1)
        clock = before.select("clock").union(rows.select("indexed_at")).agg(F.max("clock")).first()[0]
        totals = before.where("events is not null").select("index", "window_start", "events").union(
            counts.select("index", "window_start", "events")).groupBy("index", "window_start").agg(F.sum("events").alias("events"))
        write_batch(totals.withColumn("closed", F.lit(clock) > add_seconds("window_start", WIDTH + GRACE)), f"{root}/counted", batch_id)
        counted = read_batches(spark, f"{root}/counted", "index STRING, window_start TIMESTAMP, events BIGINT, closed BOOLEAN", only=batch_id)
        write_batch(counted.where("closed").select("index", "window_start", "events"), f"{root}/published", batch_id)
        still_open = counted.where("not closed").select("index", "window_start", "events", F.lit(None).cast("timestamp").alias("clock"))
        write_batch(still_open.union(spark.createDataFrame([(None, None, None, clock)], OPEN_SCHEMA)), f"{root}/open", batch_id)

    stream = file_stream(spark, archive, files_per_batch).select("index", "_cd", "_serial", "_time", "_indextime")
    stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def sliding_counts(spark: SparkSession, root: str, last_batch: int) -> DataFrame:
    """Events and late rows of every window so far, those still open after ``last_batch`` included."""
    none = F.lit(0).cast("bigint")
    published = read_batches(spark, f"{root}/published", OPEN_SCHEMA).select("index", "window_start", "events", none.alias("late"))
    waiting = read_batches(spark, f"{root}/open", OPEN_SCHEMA, only=last_batch).where("events is not null").select(
        "index", "window_start", "events", none)
    late = read_batches(spark, f"{root}/late", LATE_SCHEMA).groupBy("index", "window_start").agg(F.count("*").alias("late")).select(
        "index", "window_start", none, "late")
    return published.union(waiting).union(late).groupBy("index", "window_start").agg(
        F.sum("events").alias("events"), F.sum("late").alias("late")).select(
        "index", "window_start", add_seconds("window_start", WIDTH).alias("window_end"), "events", "late")
