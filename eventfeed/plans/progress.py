"""Jobs over saved progress: parsing, last good value, resume points,
regressions, compaction, orphans, commits, frontiers and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.functions.times import seconds_between, ts_lit
from eventfeed.operators import progress as P
from eventfeed.operators.joins import join_small
from eventfeed.plans.windowlog import AS_OF, distinct_windows
from eventfeed.session import new_run_dir, use_utc
from eventfeed.sources.sinks import append_new_keys, publish_version, read_current, replace_keys, stored

PROGRESS_SCHEMA = "feed STRING, generation BIGINT, value STRING"

# SQL pieces shared by the statements below: strict bound-text parsing and
# the valid, newest-two generations of each feed.
PARSED_SQL = """
parsed AS (
  SELECT feed, generation, value,
         CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(value, '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' END AS t
  FROM feed_progress)"""

LAST_GOOD_SQL = PARSED_SQL + """,
gens AS (
  SELECT feed, generation,
         count(*) = count(value) AND min(value) = max(value) AND bool_and(t IS NOT NULL) AS valid,
         min(value) AS value
  FROM parsed GROUP BY feed, generation),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY generation DESC) AS rk FROM gens),
lg AS (
  SELECT feed,
         CASE WHEN bool_or(rk = 1 AND valid) THEN 'current' WHEN bool_or(rk = 2 AND valid) THEN 'fallback'
              ELSE 'corrupt' END AS status,
         CASE WHEN bool_or(rk = 1 AND valid) THEN max(generation) FILTER (WHERE rk = 1)
              WHEN bool_or(rk = 2 AND valid) THEN max(generation) FILTER (WHERE rk = 2) END AS generation
  FROM ranked WHERE rk <= 2 GROUP BY feed),
last_good AS (
  SELECT lg.feed, lg.status, lg.generation, g.value, strptime(g.value, '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' AS progress
  FROM lg LEFT JOIN gens g ON g.feed = lg.feed AND g.generation = lg.generation)"""


def progress_value_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every saved progress value parsed strictly as bound text."""
    use_utc(spark)
    return P.parsed_values(tables.feed_progress(spark, base))


PROGRESS_VALUE_PARSE_SQL = "WITH " + PARSED_SQL + """
SELECT feed, generation, value, t AS parsed, t IS NOT NULL AS valid FROM parsed
"""


def last_good_progress(spark: SparkSession, base: str) -> DataFrame:
    """Each feed's saved progress: the current copy, else the previous one, else corrupt."""
    use_utc(spark)
    return P.last_good(tables.feed_progress(spark, base))


LAST_GOOD_PROGRESS_SQL = "WITH " + LAST_GOOD_SQL + """
SELECT feed, status, generation, value, progress FROM last_good
"""


def resume_points(spark: SparkSession, base: str) -> DataFrame:
    """Where each configured feed resumes: the later of its start and its last good progress."""
    use_utc(spark)
    return P.resume_points(tables.feeds(spark, base), tables.feed_progress(spark, base))


RESUME_POINTS_SQL = "WITH " + LAST_GOOD_SQL + """
SELECT f.feed, f.start_time, coalesce(l.status, 'none') AS status, l.progress,
       CASE WHEN l.status IS NULL THEN f.start_time WHEN l.status = 'corrupt' THEN NULL
            ELSE greatest(f.start_time, l.progress) END AS resume_at
FROM feeds f LEFT JOIN last_good l ON l.feed = f.feed
"""


def progress_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Valid progress writes that move a feed backwards in time."""
    use_utc(spark)
    return P.regressions(tables.feed_progress(spark, base))


PROGRESS_REGRESSIONS_SQL = "WITH " + PARSED_SQL + """,
v AS (SELECT DISTINCT feed, generation, value, t FROM parsed WHERE t IS NOT NULL),
g AS (SELECT feed, generation, max(t) AS gmax FROM v GROUP BY ALL),
h AS (SELECT feed, generation, max(gmax) OVER (PARTITION BY feed ORDER BY generation
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM g)
SELECT v.feed, v.generation, v.value, strftime(h.high, '%Y-%m-%dT%H:%M:%S') AS high_water
FROM v JOIN h USING (feed, generation) WHERE v.t < h.high
"""


def compacted_progress(spark: SparkSession, base: str) -> DataFrame:
    """The progress table reduced to the two newest generations of each feed."""
    use_utc(spark)
    return P.compacted(tables.feed_progress(spark, base))


def progress_table_compaction(spark: SparkSession, base: str, table_root: str | None = None) -> DataFrame:
    """Compact the progress table and publish the result as the table's next
    version in one atomic step; returns the published rows."""
    root = table_root or new_run_dir(spark, "progress_table")
    publish_version(compacted_progress(spark, base), root)
    return read_current(spark, root, PROGRESS_SCHEMA)


PROGRESS_TABLE_COMPACTION_SQL = """
WITH g AS (SELECT DISTINCT feed, generation FROM feed_progress),
top AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY feed ORDER BY generation DESC) <= 2)
SELECT DISTINCT p.feed, p.generation, p.value FROM feed_progress p JOIN top USING (feed, generation)
"""


def orphan_progress(spark: SparkSession, base: str) -> DataFrame:
    """Progress kept for feeds that are no longer configured."""
    use_utc(spark)
    progress = tables.feed_progress(spark, base)
    orphans = progress.join(tables.feeds(spark, base).select("feed"), "feed", "left_anti")
    return orphans.groupBy("feed").agg(F.count(F.lit(1)).alias("writes"),
                                       F.max("generation").alias("last_generation"))


ORPHAN_PROGRESS_SQL = """
SELECT feed, count(*) AS writes, max(generation) AS last_generation
FROM feed_progress WHERE feed NOT IN (SELECT feed FROM feeds) GROUP BY feed
"""


def progress_commit_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The progress writes an auto-committing ingest makes, one per feed and batch,
    in a progress table keyed by (feed, generation): a replayed batch rewrites its row."""
    use_utc(spark)
    return replace_keys(P.commit_rows(tables.window_log(spark, base), tables.feeds(spark, base)),
                        out_dir or new_run_dir(spark, "progress_commits"), ["feed", "generation"], PROGRESS_SCHEMA)


PROGRESS_COMMIT_ROWS_SQL = """
SELECT w.feed, w.batch_id AS generation, strftime(max(w.window_end), '%Y-%m-%dT%H:%M:%S') AS value
FROM window_log w JOIN feeds f ON f.feed = w.feed AND f.save_progress
GROUP BY w.feed, w.batch_id
"""


def commit_frontier(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per feed, the point up to which every fetched window is done downstream.  It is
    also appended to a progress table for feeds whose saved progress it moves forward."""
    use_utc(spark)
    frontiers = stored(frontier_points(spark, base), new_run_dir(spark, "frontiers"))
    append_new_keys(frontier_commits(spark, base, frontiers), out_dir or new_run_dir(spark, "frontier_commits"),
                    ["feed", "generation"], PROGRESS_SCHEMA)
    return frontiers


def frontier_points(spark: SparkSession, base: str) -> DataFrame:
    """(feed, frontier, windows_done) of every feed in the window log."""
    log = tables.window_log(spark, base)
    all_feeds = log.select("feed").distinct()
    walked = P.frontier(distinct_windows(log))
    return (all_feeds.join(walked, "feed", "left")
            .select("feed", "frontier", F.coalesce("windows_done", F.lit(0)).cast("bigint").alias("windows_done")))


COMMIT_FRONTIER_SQL = """
WITH w AS (SELECT feed, window_start, window_end, bool_or(done) AS done
           FROM window_log WHERE window_end > window_start GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY window_start, window_end) AS rn,
             max(window_end) OVER (PARTITION BY feed ORDER BY window_start, window_end
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM w),
b AS (SELECT feed, min(rn) AS brk FROM r WHERE NOT done OR (reach IS NOT NULL AND window_start > reach) GROUP BY feed),
f AS (SELECT r.feed, max(window_end) AS frontier, count(*) AS windows_done
      FROM r LEFT JOIN b USING (feed) WHERE b.brk IS NULL OR r.rn < b.brk GROUP BY r.feed)
SELECT a.feed, f.frontier, coalesce(f.windows_done, 0) AS windows_done
FROM (SELECT DISTINCT feed FROM window_log) a LEFT JOIN f USING (feed)
"""


def frontier_commits(spark: SparkSession, base: str, frontiers: DataFrame) -> DataFrame:
    """Progress rows, each above its feed's newest generation, for feeds whose frontier
    moves past their saved progress."""
    saved = tables.feed_progress(spark, base)
    current = P.last_good(saved).where(F.col("status") != P.CORRUPT)
    newest = saved.groupBy("feed").agg(F.max("generation").alias("newest"))
    ahead = P.advancing(frontiers, current).join(newest, "feed", "left")
    return P.as_progress_rows(ahead, F.coalesce("newest", F.lit(-1)) + 1)


def pending_backlog(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per feed, archived events waiting at or after its resume point."""
    use_utc(spark)
    points = P.resume_points(tables.feeds(spark, base), tables.feed_progress(spark, base))
    feeds_index = tables.feeds(spark, base).select("feed", "index")
    targets = points.join(feeds_index, "feed").where(F.col("status") != P.CORRUPT).select("feed", "index", "resume_at")
    events = tables.indexed_events(spark, base).select("index", "_cd", "_time").where(F.col("_time") < ts_lit(as_of))
    waiting = join_small(events, targets, "index").where(F.col("_time") >= F.col("resume_at"))
    per_event = waiting.groupBy("feed", "_cd").agg(F.count(F.lit(1)).alias("n"))
    per_feed = per_event.groupBy("feed").agg(F.sum("n").alias("pending"), F.count(F.lit(1)).alias("distinct_pending"))
    out = points.join(per_feed, "feed", "left")
    ok = F.col("status") != P.CORRUPT
    return out.select("feed", "status", F.when(ok, F.col("resume_at")).alias("resume_at"),
                      F.when(ok, F.coalesce("pending", F.lit(0))).cast("bigint").alias("pending"),
                      F.when(ok, F.coalesce("distinct_pending", F.lit(0))).cast("bigint").alias("distinct_pending"))


PENDING_BACKLOG_SQL = "WITH " + LAST_GOOD_SQL + """,
rp AS (
  SELECT f.feed, f."index", coalesce(l.status, 'none') AS status,
         CASE WHEN l.status IS NULL THEN f.start_time WHEN l.status = 'corrupt' THEN NULL
              ELSE greatest(f.start_time, l.progress) END AS resume_at
  FROM feeds f LEFT JOIN last_good l ON l.feed = f.feed)
SELECT rp.feed, rp.status, rp.resume_at,
       CASE WHEN rp.status <> 'corrupt' THEN count(e._cd) END AS pending,
       CASE WHEN rp.status <> 'corrupt' THEN count(DISTINCT e._cd) END AS distinct_pending
FROM rp LEFT JOIN indexed_events e
  ON e."index" = rp."index" AND e._time >= rp.resume_at AND e._time < TIMESTAMPTZ '2011-08-22 00:00:00+00'
GROUP BY rp.feed, rp.status, rp.resume_at
"""


def progress_ahead_of_log(spark: SparkSession, base: str) -> DataFrame:
    """Feeds whose saved progress lies beyond the last window the log shows stored."""
    use_utc(spark)
    good = P.last_good(tables.feed_progress(spark, base)).where(F.col("status") != P.CORRUPT)
    log = tables.window_log(spark, base)
    last_end = log.where(F.col("window_end") > F.col("window_start")).groupBy("feed").agg(
        F.max("window_end").alias("last_end"))
    joined = good.join(last_end, "feed").where(F.col("progress") > F.col("last_end"))
    return joined.select("feed", "progress", "last_end",
                         seconds_between("last_end", "progress").alias("ahead_seconds"))


PROGRESS_AHEAD_OF_LOG_SQL = "WITH " + LAST_GOOD_SQL + """,
le AS (SELECT feed, max(window_end) AS last_end FROM window_log WHERE window_end > window_start GROUP BY feed)
SELECT l.feed, l.progress, le.last_end,
       CAST(trunc((epoch_us(l.progress) - epoch_us(le.last_end)) / 1000000) AS BIGINT) AS ahead_seconds
FROM last_good l JOIN le USING (feed)
WHERE l.status <> 'corrupt' AND l.progress > le.last_end
"""
