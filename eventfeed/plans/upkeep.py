"""Upkeep of feeds and archive: planning a catch-up, finishing windows that
downstream code left, expiring old events and merging small batch folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.functions.times import floor_div, seconds_between, ts_lit
from eventfeed.operators import progress as P
from eventfeed.operators.joins import range_join
from eventfeed.operators.windows import FIRST_WINDOW_SECONDS, cap_seconds, query_windows
from eventfeed.plans.windowlog import AS_OF, distinct_windows
from eventfeed.session import new_run_dir, use_utc
from eventfeed.sources.sinks import batch_ids, current_version, path_exists, publish_version, read_batches, remove_own, stored, write_batch

KEEP_DAYS = 7


def catch_up_plan(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """The query windows each feed needs from its resume point to ``as_of``, sized
    by the fetch time per second of event time that its logged windows took."""
    use_utc(spark)
    feeds = tables.feeds(spark, base)
    log = tables.window_log(spark, base).where("window_end > window_start").groupBy("feed").agg(
        F.sum("fetch_ms").alias("fetch_ms"), F.sum(seconds_between("window_start", "window_end")).cast("long").alias("fetched_seconds"))
    points = P.resume_points(feeds, tables.feed_progress(spark, base)).where(F.col("status") != P.CORRUPT)
    starts = points.select("feed", F.col("resume_at").alias("position"), F.lit(FIRST_WINDOW_SECONDS).cast("long").alias("width")).join(
        cap_seconds(feeds), "feed").join(log, "feed", "left").fillna(0, ["fetch_ms", "fetched_seconds"])
    planned = query_windows(starts, ts_lit(as_of)).join(feeds.select("feed", "index"), "feed")
    windows = stored(planned, new_run_dir(spark, "catch_up_plan"))
    keys = ["feed", "window_no"]
    events = tables.indexed_events(spark, base).select("index", "_time").where(F.col("_time") < ts_lit(as_of))
    counts = range_join(events, windows, ["index"], "_time", "window_start", "window_end", 3600).groupBy(*keys).agg(
        F.count("*").alias("events"))
    return windows.join(counts, keys, "left").select(
        *keys, "window_start", "window_end", "fetch_seconds", F.coalesce("events", F.lit(0)).alias("events"))


WINDOWS_SCHEMA = "feed STRING, window_start TIMESTAMP, window_end TIMESTAMP"


def finish_windows(spark: SparkSession, base: str, windows: DataFrame, root: str, run: int = 0) -> DataFrame:
    """Write the archive's events of all ``windows`` (feed, index, bounds, done) not
    done yet to the downstream table at ``root``, and return all windows with their
    event numbers, now done.  The events replace those of an attempt of this ``run`` that failed, and
    windows count as done only once they are written."""
    events = tables.indexed_events(spark, base).select("index", "_cd", "_time", "vendor_name", "Trip_Pickup_DateTime")
    open_windows = windows.where("not done").drop("done")
    write_batch(range_join(events, open_windows, ["index"], "_time", "window_start", "window_end", 3600), f"{root}/events", run)
    keys = ["feed", "window_start", "window_end"]
    written = read_batches(spark, f"{root}/events", WINDOWS_SCHEMA, only=run)
    counts = written.groupBy(*keys).agg(F.count("*").alias("events"))
    return windows.join(counts, keys, "left").select(
        *keys, (~F.col("done")).alias("processed"), F.coalesce("events", F.lit(0)).alias("events"), F.lit(True).alias("done"))


def downstream_completion(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Process the windows that downstream code has not finished, for feeds that leave
    saving progress to it, and then save how far each feed is done without a hole.

    A further run in the same folder processes only windows that no earlier one finished.  A run
    that failed is repeated under its number, so its windows are written once.
    """
    use_utc(spark)
    root, keys = out_dir or new_run_dir(spark, "downstream_completion"), ["feed", "window_start", "window_end"]
    run = max(batch_ids(spark, f"{root}/progress"), default=-1) + 1
    finished_before = read_batches(spark, f"{root}/finished", WINDOWS_SCHEMA, only=list(range(run))).select(
        *keys, F.lit(True).alias("finished"))
    feeds = tables.feeds(spark, base).where("not save_progress").select("feed", "index")
    log = tables.window_log(spark, base).join(feeds, "feed")
    known = distinct_windows(log).drop("fetch_ms").join(feeds, "feed").join(finished_before.distinct(), keys, "left")
    write_batch(known.withColumn("done", F.col("done") | F.coalesce("finished", F.lit(False))).drop("finished"), f"{root}/windows", run)
    windows = read_batches(spark, f"{root}/windows", WINDOWS_SCHEMA + ", index STRING, done BOOLEAN", only=run).drop("batch_id")
    all_done = finish_windows(spark, base, windows, root, run)
    write_batch(all_done, f"{root}/outcome", run)
    finished = read_batches(spark, f"{root}/outcome", WINDOWS_SCHEMA + ", processed BOOLEAN, events BIGINT, done BOOLEAN", only=run)
    write_batch(finished.where("processed").select(keys), f"{root}/finished", run)
    before = P.frontier(windows).select("feed", F.col("frontier").alias("frontier_before"))
    after = P.frontier(finished)
    own = read_batches(spark, f"{root}/progress", "feed STRING, generation BIGINT, value STRING", only=list(range(run))).drop("batch_id")
    saved = tables.feed_progress(spark, base).unionByName(own)
    newest = saved.groupBy("feed").agg(F.max("generation").alias("newest"))
    ahead = P.advancing(after, P.last_good(saved)).join(newest, "feed", "left")
    write_batch(P.as_progress_rows(ahead, F.coalesce("newest", F.lit(-1)) + 1), f"{root}/progress", run)
    work = finished.groupBy("feed").agg(F.count_if("processed").alias("windows"), F.sum("events").alias("events"))
    return (log.select("feed").distinct().join(work, "feed", "left").join(before, "feed", "left").join(after, "feed", "left")
            .select("feed", F.coalesce("windows", F.lit(0)).alias("windows"), F.coalesce("events", F.lit(0)).alias("events"),
                    "frontier_before", F.col("frontier").alias("frontier_after")))


def retention_cutoffs(spark: SparkSession, base: str, as_of: str, keep_days: int) -> DataFrame:
    """(index, cutoff, held) of every index that feeds read: events before the cutoff are
    neither kept by age nor still to be read.  ``held`` marks an index with a feed of corrupt progress."""
    feeds = tables.feeds(spark, base)
    points = P.resume_points(feeds, tables.feed_progress(spark, base)).join(feeds.select("feed", "index"), "feed")
    return points.groupBy("index").agg(
        F.least(age_limit(as_of, keep_days), F.min("resume_at")).alias("cutoff"),
        F.bool_or(F.col("status") == P.CORRUPT).alias("held"))


def age_limit(as_of: str, keep_days: int) -> Column:
    return ts_lit(as_of) - F.expr(f"INTERVAL {keep_days} DAYS")


def archive_retention(spark: SparkSession, base: str, as_of: str = AS_OF, keep_days: int = KEEP_DAYS,
                      out_dir: str | None = None) -> DataFrame:
    """Publish a version of the archive without old events that no feed still has to
    read, and report each index's cutoff and its deleted and kept rows.

    A further run in the same folder starts from the version published last."""
    use_utc(spark)
    root, given = out_dir or new_run_dir(spark, "archive_retention"), tables.indexed_events(spark, base)
    stored_copy = current_version(spark, root)
    events = given if stored_copy is None else spark.read.schema(given.schema).parquet(stored_copy)
    cutoffs = given.select("index").distinct().join(retention_cutoffs(spark, base, as_of, keep_days), "index", "left").select(
        "index", F.when(~F.coalesce("held", F.lit(False)), F.coalesce("cutoff", age_limit(as_of, keep_days))).alias("cutoff"))
    judged = events.join(cutoffs, "index", "left").withColumn("old", F.coalesce(F.col("_time") < F.col("cutoff"), F.lit(False)))
    counts = judged.groupBy("index").agg(F.count_if("old").alias("deleted"), F.count_if(~F.col("old")).alias("kept"))
    report = stored(cutoffs.join(counts, "index", "left").fillna(0, ["deleted", "kept"]), new_run_dir(spark, "retention_report"))
    if stored_copy is None or not report.where("deleted > 0").isEmpty():
        publish_version(judged.where("not old").select(given.columns), root)
    return report


ARCHIVE_RETENTION_SQL = """
, points AS (
  SELECT f."index", coalesce(l.status, 'none') = 'corrupt' AS corrupt,
         CASE WHEN l.status IS NULL THEN f.start_time ELSE greatest(f.start_time, l.progress) END AS resume_at
  FROM feeds f LEFT JOIN last_good l ON l.feed = f.feed),
cutoffs AS (SELECT "index", CASE WHEN NOT bool_or(corrupt)
                                 THEN least(min(resume_at), TIMESTAMPTZ '2011-08-15 00:00:00+00') END AS cutoff
            FROM points GROUP BY "index"),
e AS (SELECT i."index", i._time, CASE WHEN c."index" IS NULL THEN TIMESTAMPTZ '2011-08-15 00:00:00+00' ELSE c.cutoff END AS cutoff
      FROM indexed_events i LEFT JOIN cutoffs c ON c."index" = i."index")
SELECT "index", cutoff, count(*) FILTER (WHERE _time < cutoff) AS deleted,
       count(*) FILTER (WHERE cutoff IS NULL OR _time >= cutoff) AS kept
FROM e GROUP BY ALL
"""


def merge_batches(spark: SparkSession, landed: str, table: str) -> None:
    """Append the batch folders below ``landed`` that ``table`` does not hold yet.

    One Spark write is committed as a whole, and rows carry their batch, so a merge
    that failed, or runs again, adds each batch exactly once.  Rows are rebalanced by
    day, so the number of files follows the size of the data.
    """
    schema = "vendorName STRING, TipPickupDateTime STRING, batch_ms BIGINT"
    rows = spark.read.schema(schema).parquet(landed)
    if path_exists(spark, table):
        rows = rows.join(spark.read.parquet(table).select("batch_ms").distinct(), "batch_ms", "left_anti")
    day = F.to_date(F.timestamp_millis("batch_ms"))
    rows.withColumn("arrival_date", day).hint("rebalance", "arrival_date").write.mode("append").partitionBy(
        "arrival_date").parquet(table)


def batch_output_compaction(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Land the archive as an ingest does, one folder for every minute of arrival, and
    merge the folders into one table partitioned by day.  The landed folders go once
    the table holds their rows."""
    use_utc(spark)
    root = out_dir or new_run_dir(spark, "batch_output_compaction")
    minute = floor_div(F.col("_indextime").cast("long"), 60) * 60_000
    tables.indexed_events(spark, base).select(
        F.col("vendor_name").alias("vendorName"), F.col("Trip_Pickup_DateTime").alias("TipPickupDateTime"),
        minute.alias("batch_ms")).repartition("batch_ms").write.partitionBy("batch_ms").parquet(f"{root}/landed")
    merge_batches(spark, f"{root}/landed", f"{root}/table")
    remove_own(spark, f"{root}/landed")
    return spark.read.parquet(f"{root}/table").select("arrival_date", "batch_ms", "vendorName", "TipPickupDateTime")


BATCH_OUTPUT_COMPACTION_SQL = """
SELECT CAST(to_timestamp(m * 60) AS DATE) AS arrival_date, m * 60000 AS batch_ms,
       vendor_name AS "vendorName", Trip_Pickup_DateTime AS "TipPickupDateTime"
FROM (SELECT *, CAST(_indextime AS BIGINT) // 60 AS m FROM indexed_events)
"""
