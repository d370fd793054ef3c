"""Streaming ingest jobs: each configured feed ingested from its resume
point into per-batch Parquet output, with counts and saved progress; the
same ingest stopped and restarted mid-batch; with a user function per
batch; handed over to a second run; and with progress committed downstream.

Every job runs a bounded stream (up to ``as_of``) in a fresh folder below
the shared work root and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryException

from eventfeed import tables
from eventfeed.functions.times import parse_bound
from eventfeed.operators import progress as P
from eventfeed.operators.windows import cap_seconds
from eventfeed.plans.progress import LAST_GOOD_SQL
from eventfeed.plans.windowlog import AS_OF
from eventfeed.session import new_run_dir, use_utc
from eventfeed.sources.fetchers import archive_fetch
from eventfeed.sources.sinks import batch_ids, read_batches, write_batch
from eventfeed.streaming import arrival
from eventfeed.streaming.landed import run_landed_ingest
from eventfeed.streaming.ingest import (
    BOUNDS_SCHEMA,
    BatchFunction,
    IngestLayout,
    InjectedFailure,
    batch_counts,
    ingested,
    progress_table,
    report_done,
    run_ingest,
    saved_progress,
    stored_windows,
)


def feed_targets(spark: SparkSession, base: str, progress: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Feeds to ingest, with their resume points and newest progress generation, and
    the feeds refused because their saved progress is corrupt."""
    feeds = tables.feeds(spark, base)
    saved = tables.feed_progress(spark, base) if progress is None else progress
    points = P.resume_points(feeds, saved)
    newest = saved.groupBy("feed").agg(F.max("generation").alias("generation"))
    targets = (points.where(F.col("status") != P.CORRUPT).select("feed", "resume_at")
               .join(feeds.select("feed", "index", "search", "save_progress"), "feed").join(cap_seconds(feeds), "feed")
               .join(newest, "feed", "left").withColumn("generation", F.coalesce("generation", F.lit(-1))))
    return targets, points.where(F.col("status") == P.CORRUPT).select("feed", "status")


def ingest_archive(spark: SparkSession, base: str, job: str, as_of: str, out_dir: str | None,
                   progress: DataFrame | None = None, progress_path: str | None = None,
                   transform: BatchFunction | None = None, **options: object) -> IngestLayout:
    """Run, or resume, an ingest of the archive up to ``as_of`` and record the refused feeds."""
    use_utc(spark)
    layout = IngestLayout(out_dir or new_run_dir(spark, job), progress_path)
    targets, refused = feed_targets(spark, base, progress)
    refused.write.mode("overwrite").parquet(layout.refused)
    run_ingest(spark, targets, layout, archive_fetch(spark, tables.table_path(base, tables.INDEXED_EVENTS)), as_of,
               transform=transform, **options)
    return layout


def ingest_landed(spark: SparkSession, base: str, job: str, as_of: str, out_dir: str | None, **options: object) -> IngestLayout:
    """Ingest the archive's files that have landed since the last run in ``out_dir``, and record the refused feeds."""
    use_utc(spark)
    layout = IngestLayout(out_dir or new_run_dir(spark, job))
    targets, refused = feed_targets(spark, base)
    refused.write.mode("overwrite").parquet(layout.refused)
    run_landed_ingest(spark, tables.table_path(base, tables.INDEXED_EVENTS), targets, layout, as_of=as_of, **options)
    return layout


def streaming_ingest(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Ingest every feed whose progress is readable from its resume point up to ``as_of``, file
    by file as the archive grows; feeds with corrupt progress are refused and recorded.
    A further run in the same folder takes in what has landed since, late events included."""
    return ingested(spark, ingest_landed(spark, base, "streaming_ingest", as_of, out_dir))


STREAMING_INGEST_SQL = "WITH " + LAST_GOOD_SQL + """,
rp AS (
  SELECT f.feed, f."index", coalesce(l.status, 'none') AS status,
         CASE WHEN l.status IS NULL THEN f.start_time WHEN l.status = 'corrupt' THEN NULL
              ELSE greatest(f.start_time, l.progress) END AS resume_at
  FROM feeds f LEFT JOIN last_good l ON l.feed = f.feed)
SELECT rp.feed, e._cd, e._time, e.vendor_name AS vendorName, e.Trip_Pickup_DateTime AS TipPickupDateTime
FROM rp JOIN indexed_events e
  ON e."index" = rp."index" AND e._time >= rp.resume_at AND e._time < TIMESTAMPTZ '2011-08-22 00:00:00+00'
WHERE rp.status <> 'corrupt'
"""


def restart_replay(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None,
                   fail_after_batch: int = 0, files_per_batch: int = 1000) -> DataFrame:
    """The ingest stopped after a batch's write and before its commit, restarted from
    the same checkpoint until it ends cleanly, and restarted again.  Returns the sink's rows."""
    return ingested(spark, _run_with_restart(spark, base, "restart_replay", as_of, out_dir, fail_after_batch, files_per_batch))


def _run_with_restart(spark: SparkSession, base: str, job: str, as_of: str, out_dir: str | None,
                      fail_after_batch: int, files_per_batch: int) -> IngestLayout:
    """Run the ingest with one injected stop between a batch's write and its commit, then two restarts."""
    root = out_dir or new_run_dir(spark, job)
    try:
        ingest_landed(spark, base, job, as_of, root, fail_after_write_of=fail_after_batch, files_per_batch=files_per_batch)
    except (StreamingQueryException, InjectedFailure) as failure:
        if "stopped after writing batch" not in str(failure):
            raise
    ingest_landed(spark, base, job, as_of, root, files_per_batch=files_per_batch)
    return ingest_landed(spark, base, job, as_of, root, files_per_batch=files_per_batch)


def ingest_progress_rows(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None,
                         fail_after_batch: int = 0, files_per_batch: int = 1000) -> DataFrame:
    """The progress rows an ingest appends, one per saving feed and micro-batch that
    moves it, across a stop and two restarts: generation (above all earlier ones), bound text and
    its parsed time.  A replayed batch rewrites its own rows, so each feed's
    progress never moves backwards."""
    layout = _run_with_restart(spark, base, "ingest_progress_rows", as_of, out_dir, fail_after_batch, files_per_batch)
    return saved_progress(spark, layout).select("feed", "generation", "value",
                                                parse_bound(F.col("value")).alias("progress"))


# The replay job's result equals the plain ingest's.
RESTART_REPLAY_SQL = STREAMING_INGEST_SQL


def keep_named_vendors(rows: DataFrame, batch_id: int) -> DataFrame:
    """The per-batch function of the hook job: rows whose vendor is present."""
    return rows.where(F.col("vendorName").isNotNull())


def batch_hook_ingest(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The ingest with a user function applied to every micro-batch before its write."""
    return ingested(spark, ingest_landed(spark, base, "batch_hook_ingest", as_of, out_dir, transform=keep_named_vendors))


BATCH_HOOK_INGEST_SQL = "SELECT * FROM (" + STREAMING_INGEST_SQL + ") WHERE vendorName IS NOT NULL"


def progress_handover(spark: SparkSession, base: str, first_as_of: str = "2011-08-21 12:00:00", as_of: str = AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Two ingests with nothing in common but the progress table: the second has its
    own checkpoint and output, and resumes where the first one's saved progress ends."""
    root = out_dir or new_run_dir(spark, "progress_handover")
    given, runs = tables.feed_progress(spark, base), []
    for run, end in ((1, first_as_of), (2, as_of)):
        # Read before the run appends to it, so that a repeated run takes the same progress.
        saved = given.unionByName(progress_table(spark, f"{root}/progress")) if run > 1 else given
        layout = ingest_archive(spark, base, "progress_handover", end, f"{root}/run{run}", saved, f"{root}/progress")
        runs.append(ingested(spark, layout).select(F.lit(run).alias("run"), "*"))
    return runs[0].unionByName(runs[1])


PROGRESS_HANDOVER_SQL = "WITH " + LAST_GOOD_SQL + """,
rp AS (
  SELECT f.feed, f."index", f.save_progress,
         CASE WHEN l.status IS NULL THEN f.start_time ELSE greatest(f.start_time, l.progress) END AS resume_at
  FROM feeds f LEFT JOIN last_good l ON l.feed = f.feed WHERE coalesce(l.status, 'none') <> 'corrupt'),
runs AS (
  SELECT 1 AS run, feed, "index", resume_at AS lo, TIMESTAMPTZ '2011-08-21 12:00:00+00' AS hi FROM rp
  UNION ALL
  SELECT 2, feed, "index", CASE WHEN save_progress THEN greatest(resume_at, TIMESTAMPTZ '2011-08-21 12:00:00+00')
                                ELSE resume_at END, TIMESTAMPTZ '2011-08-22 00:00:00+00' FROM rp)
SELECT r.run, r.feed, e._cd, e._time, e.vendor_name AS vendorName, e.Trip_Pickup_DateTime AS TipPickupDateTime
FROM runs r JOIN indexed_events e ON e."index" = r."index" AND e._time >= r.lo AND e._time < r.hi
"""


def commit_done(spark: SparkSession, layout: IngestLayout, current: DataFrame) -> DataFrame:
    """Append the frontier of each feed's done windows to its progress, where that
    moves it past ``current``, and return the rows.  Windows not reported done hold it back."""
    windows = stored_windows(spark, layout).where(F.col("window_end") > F.col("window_start"))
    distinct = windows.groupBy("feed", "window_start", "window_end").agg(F.bool_or("done").alias("done"))
    saved = current.unionByName(saved_progress(spark, layout))
    newest = saved.groupBy("feed").agg(F.max("generation").alias("newest"))
    ahead = P.advancing(P.frontier(distinct), P.last_good(saved).where(F.col("status") != P.CORRUPT))
    generation = F.coalesce("newest", F.lit(-1)) + 1
    commits = P.as_progress_rows(ahead.join(newest, "feed", "left"), generation)
    write_batch(commits, layout.progress, max(batch_ids(spark, layout.progress), default=-1) + 1)
    return commits


def deferred_commit_ingest(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Ingest without saving progress, every row carrying its window bounds.

    Downstream code then works through the batches; here it totals each one's events
    per vendor.  It reports a batch's windows done after its own write, and
    only then does the feeds' progress move up to the first window not done."""
    use_utc(spark)
    layout = IngestLayout(out_dir or new_run_dir(spark, "deferred_commit_ingest"))
    targets, _ = feed_targets(spark, base)
    run_ingest(spark, targets.withColumn("save_progress", F.lit(False)), layout,
               archive_fetch(spark, tables.table_path(base, tables.INDEXED_EVENTS)), as_of)
    windows = stored_windows(spark, layout)
    for batch_id in batch_ids(spark, layout.windows):
        rows = read_batches(spark, layout.output, BOUNDS_SCHEMA, only=batch_id)
        write_batch(rows.groupBy("vendorName").count(), f"{layout.root}/downstream", batch_id)
        report_done(windows.where(F.col("batch_id") == batch_id), layout, batch_id)
    commit_done(spark, layout, tables.feed_progress(spark, base))
    return ingested(spark, layout, carry_bounds=True)


def export_stream_source(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Each feed read as a stream of consecutive windows from its resume point,
    10 s wide at first and then sized by fetch time up to the feed's cap; rows carry
    the bounds of their window."""
    return ingested(spark, ingest_archive(spark, base, "export_stream_source", as_of, out_dir), carry_bounds=True)


def ingest_window_log(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The window log a streaming ingest writes: per feed and micro-batch, every
    window it fetched from the feed's resume point to ``as_of`` with its event
    count and its batch's fetch time, empty windows included."""
    return stored_windows(spark, ingest_archive(spark, base, "ingest_window_log", as_of, out_dir)).select(
        "feed", "batch_id", "window_start", "window_end", "event_count", "fetch_ms", "done")


def ingest_batch_counts(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Events each micro-batch of a streaming ingest wrote, batches of empty windows
    included.  The count is observed on the batch's own write, so it is the
    number of rows that landed in that batch's folder, and a replayed batch
    replaces its count along with its rows."""
    return batch_counts(spark, ingest_archive(spark, base, "ingest_batch_counts", as_of, out_dir)).select("batch_id", "events")


def stream_window_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Events per index and 10-minute event-time window, counted by a stream that
    reads the archive in arrival order and updates windows as late rows arrive."""
    use_utc(spark)
    root = out_dir or new_run_dir(spark, "stream_window_counts")
    arrival.run_window_counts(spark, tables.table_path(base, tables.INDEXED_EVENTS), root)
    return arrival.current_counts(spark, root)


STREAM_WINDOW_COUNTS_SQL = """
WITH w AS (
  SELECT "index", epoch_us(TIMESTAMPTZ '2011-08-08 00:00:00+00')
           + ((epoch_us(_time) - epoch_us(TIMESTAMPTZ '2011-08-08 00:00:00+00')) // 600000000) * 600000000 AS s
  FROM indexed_events)
SELECT "index", to_timestamp(0) + to_microseconds(s) AS window_start,
       to_timestamp(0) + to_microseconds(s + 600000000) AS window_end, count(*) AS events
FROM w GROUP BY ALL
"""


def stream_dedup_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One row per event key, written once by a stream over the archive in arrival order."""
    use_utc(spark)
    root = out_dir or new_run_dir(spark, "stream_dedup_ingest")
    arrival.run_dedup(spark, tables.table_path(base, tables.INDEXED_EVENTS), root)
    return arrival.deduplicated(spark, root)


STREAM_DEDUP_INGEST_SQL = """
SELECT "index", _cd, _time, vendor_name FROM indexed_events
QUALIFY row_number() OVER (PARTITION BY "index", _cd ORDER BY CAST(_serial AS DECIMAL(38,0))) = 1
"""
