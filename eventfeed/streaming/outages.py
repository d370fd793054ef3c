"""Outages of a polled service: unbroken runs of responses that are of no use.

All responses of a run have the same last usable response before them, and so has the
usable one that ends it.  Grouping by that response therefore yields each run with its end.

A batch starts from the alerts that the one before it left open.  Alerts are written under
their batch id, so a replayed batch raises and closes the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.functions.times import floor_to_window
from eventfeed.operators.running import running_max_before
from eventfeed.sources.sinks import read_batches, write_batch

ALERT_SCHEMA = "feed STRING, response_id BIGINT, failed_at TIMESTAMP, restored_at TIMESTAMP, failures BIGINT"
WINDOW_SCHEMA = "feed STRING, window_start TIMESTAMP, window_end TIMESTAMP, outage BIGINT"


def _runs(responses: DataFrame) -> DataFrame:
    """``responses`` (feed, received_at, response_id, failures, ...) with ``run``, which those of one run
    and the usable response after it share within a feed.  ``failures`` is 0 for a usable response."""
    place = F.struct("received_at", "response_id")
    after = running_max_before(responses, ["feed"], [F.col("received_at"), F.col("response_id")],
                               floor_to_window("received_at", "1970-01-01 00:00:00", 3600),
                               F.when(F.col("failures") == 0, place), "after")
    return after.withColumn("run", F.coalesce(F.col("after.response_id"), F.lit(-1))).drop("after")


def _alerts(runs: DataFrame) -> DataFrame:
    failed = F.col("failures") > 0
    first = F.min(F.when(failed, F.struct("received_at", "response_id")))
    return runs.groupBy("feed", "run").agg(
        first.alias("first"), F.min(F.when(~failed, F.col("received_at"))).alias("restored_at"),
        F.sum("failures").alias("failures")).where("failures > 0").select(
        "feed", "run", F.col("first.response_id").alias("response_id"), F.col("first.received_at").alias("failed_at"),
        "restored_at", "failures")


def watch_batch(decoded: DataFrame, root: str, batch_id: int) -> None:
    """Raise and close the alerts of one batch of responses (``events`` is null where one is of no use).

    Batches must come in the order in which the responses were received.
    """
    spark = decoded.sparkSession
    before = read_batches(spark, f"{root}/alerts", ALERT_SCHEMA, only=[batch_id - 1] if batch_id else [])
    still_open = before.where("restored_at is null").select(
        "feed", F.col("failed_at").alias("received_at"), "response_id", "failures")
    new = decoded.select("feed", "received_at", "response_id", F.col("events").isNull().cast("bigint").alias("failures"),
                         "window_start", "window_end")
    runs = _runs(new.unionByName(still_open, allowMissingColumns=True))
    alerts = _alerts(runs)
    write_batch(alerts.drop("run"), f"{root}/alerts", batch_id)
    outages = alerts.select("feed", "run", F.col("response_id").alias("outage"))
    windows = runs.where("window_start is not null").join(outages, ["feed", "run"], "left").select(
        "feed", "window_start", "window_end", F.when(F.col("failures") > 0, F.col("outage")).alias("outage"))
    write_batch(windows.distinct(), f"{root}/windows", batch_id)


def outages(spark: SparkSession, root: str) -> DataFrame:
    """Every alert as it stands now, with the number of windows that no usable response covers."""
    alerts = read_batches(spark, f"{root}/alerts", ALERT_SCHEMA)
    rest = F.struct("failed_at", "restored_at", "failures")
    newest = alerts.groupBy("feed", "response_id").agg(F.max_by(rest, "batch_id").alias("alert")).select(
        "feed", "response_id", "alert.*")
    windows = read_batches(spark, f"{root}/windows", WINDOW_SCHEMA).drop("batch_id")
    window = ["feed", "window_start", "window_end"]
    lost = windows.where("outage is not null").distinct().join(windows.where("outage is null").select(window), window, "left_anti")
    counts = lost.groupBy(F.col("outage").alias("response_id")).agg(F.count("*").alias("lost_windows"))
    return newest.join(counts, "response_id", "left").select(
        "feed", "response_id", "failed_at", "restored_at", "failures", F.coalesce("lost_windows", F.lit(0)).alias("lost_windows"))
