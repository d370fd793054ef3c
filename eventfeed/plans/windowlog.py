"""Jobs over the window log: fetch throughput, per-batch totals, replays,
lag, next window sizes, the sizing-rule audit, coverage gaps, and window
logs rebuilt from the archive.

``as_of`` stands for "now"; it is a parameter so that reports are
reproducible.  All per-feed scans are bucketed by day (see
``eventfeed.operators.running``) so a feed with many windows is not
handled by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    epoch_ms,
    floor_div,
    format_bound,
    seconds_between,
    ts_lit,
)
from eventfeed.operators.joins import join_small
from eventfeed.operators.running import previous_row
from eventfeed.operators.windows import (
    DEFAULT_MAX_WINDOW_SECONDS,
    FIRST_WINDOW_SECONDS,
    IDLE_LAG_SECONDS,
    cap_seconds,
    coverage_gaps,
    day_bucket,
    gap_rows,
    lag_tier,
    last_window,
    next_window_seconds,
    time_windows,
    window_stats,
)
from eventfeed.session import use_utc

AS_OF = "2011-08-22 00:00:00"


def fetch_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: windows fetched, events and fetch time, empty windows, slowest
    fetch and events per second of fetching."""
    use_utc(spark)
    log = tables.window_log(spark, base)
    stats = log.groupBy("feed").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("event_count").alias("events"),
        F.sum(F.when(F.col("event_count") == 0, 1).otherwise(0)).cast("bigint").alias("empty_windows"),
        F.sum("fetch_ms").alias("fetch_ms"), F.max("fetch_ms").alias("max_fetch_ms"))
    rate = F.when(F.col("fetch_ms") != 0, F.col("events") * F.lit(1000.0) / F.col("fetch_ms"))
    return stats.select("feed", "windows", "events", "empty_windows", "fetch_ms", "max_fetch_ms",
                        rate.cast("double").alias("events_per_second"))


FETCH_THROUGHPUT_SQL = """
SELECT feed, count(*) AS windows, sum(event_count) AS events,
       sum(CASE WHEN event_count = 0 THEN 1 ELSE 0 END) AS empty_windows,
       sum(fetch_ms) AS fetch_ms, max(fetch_ms) AS max_fetch_ms,
       CASE WHEN sum(fetch_ms) <> 0 THEN sum(event_count) * 1000.0 / sum(fetch_ms) END AS events_per_second
FROM window_log GROUP BY feed
"""


def batch_event_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and micro-batch: windows, events, fetch time and the span stored."""
    use_utc(spark)
    log = tables.window_log(spark, base)
    return log.groupBy("feed", "batch_id").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("event_count").alias("events"),
        F.sum("fetch_ms").alias("fetch_ms"), F.min("window_start").alias("first_start"),
        F.max("window_end").alias("last_end"))


BATCH_EVENT_TOTALS_SQL = """
SELECT feed, batch_id, count(*) AS windows, sum(event_count) AS events, sum(fetch_ms) AS fetch_ms,
       min(window_start) AS first_start, max(window_end) AS last_end
FROM window_log GROUP BY feed, batch_id
"""


def replayed_windows(spark: SparkSession, base: str) -> DataFrame:
    """Windows fetched and stored more than once, and how the copies differ."""
    use_utc(spark)
    log = tables.window_log(spark, base)
    keys = ["feed", "window_start", "window_end"]
    per_batch = log.groupBy(*keys, "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_count").alias("lo"), F.max("event_count").alias("hi"),
        F.bool_or("done").alias("any_done"))
    out = per_batch.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.min("lo").alias("min_count"), F.max("hi").alias("max_count"), F.bool_or("any_done").alias("any_done"))
    return out.where(F.col("copies") >= 2)


REPLAYED_WINDOWS_SQL = """
SELECT feed, window_start, window_end, count(*) AS copies, count(DISTINCT batch_id) AS batches,
       min(event_count) AS min_count, max(event_count) AS max_count, bool_or(done) AS any_done
FROM window_log GROUP BY feed, window_start, window_end HAVING count(*) >= 2
"""


def window_time_arithmetic(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """The poll loop's time arithmetic for every logged window."""
    use_utc(spark)
    log = tables.window_log(spark, base)
    now = ts_lit(as_of)
    width = seconds_between("window_start", "window_end")
    return log.select(
        "feed", "batch_id", "window_start", width.alias("width_seconds"),
        seconds_between(F.col("window_end"), now).alias("behind_seconds"),
        epoch_ms("window_end").alias("end_epoch_ms"),
        F.least(add_seconds("window_end", width), now).alias("next_end"),
        format_bound("window_start").alias("bound_start"))


WINDOW_TIME_ARITHMETIC_SQL = """
WITH w AS (
  SELECT *, trunc((epoch_us(window_end) - epoch_us(window_start)) / 1000000) AS ws,
         trunc((epoch_us(TIMESTAMPTZ '2011-08-22 00:00:00+00') - epoch_us(window_end)) / 1000000) AS bs
  FROM window_log)
SELECT feed, batch_id, window_start, CAST(ws AS BIGINT) AS width_seconds, CAST(bs AS BIGINT) AS behind_seconds,
       epoch_ms(window_end) AS end_epoch_ms,
       least(window_end + to_seconds(CAST(ws AS BIGINT)), TIMESTAMPTZ '2011-08-22 00:00:00+00') AS next_end,
       strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS bound_start
FROM w
"""


def feed_lag_report(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """How far each feed's last fetched window lags behind now, its lag tier and
    whether the poll loop would idle."""
    use_utc(spark)
    last = last_window(tables.window_log(spark, base))
    lag = seconds_between(F.col("window_end"), ts_lit(as_of))
    return last.select(
        "feed", F.col("window_end").alias("last_end"), F.col("event_count").alias("last_count"),
        lag.alias("lag_seconds"), lag_tier(lag).alias("lag_tier"),
        ((F.col("event_count") == 0) & (lag < IDLE_LAG_SECONDS)).alias("idle"))


LAST_WINDOW_SQL = """
last AS (
  SELECT * FROM window_log
  QUALIFY row_number() OVER (PARTITION BY feed ORDER BY window_end DESC, batch_id DESC, window_start DESC,
                                                     event_count DESC, fetch_ms DESC) = 1)
"""

FEED_LAG_REPORT_SQL = """
WITH """ + LAST_WINDOW_SQL + """,
l AS (SELECT *, CAST(trunc((epoch_us(TIMESTAMPTZ '2011-08-22 00:00:00+00') - epoch_us(window_end)) / 1000000) AS BIGINT) AS lag
      FROM last)
SELECT feed, window_end AS last_end, event_count AS last_count, lag AS lag_seconds,
       CASE WHEN lag > 3600 THEN 3600 WHEN lag > 1800 THEN 900 WHEN lag > 900 THEN 600
            WHEN lag > 300 THEN 300 ELSE lag END AS lag_tier,
       event_count = 0 AND lag < 10 AS idle
FROM l
"""


def next_window_sizes(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Size each feed's next query window from its last window's width and fetch time."""
    use_utc(spark)
    last = last_window(tables.window_log(spark, base))
    with_cap = join_small(last, cap_seconds(tables.feeds(spark, base)), "feed", "left")
    width = seconds_between("window_start", "window_end")
    cap = F.coalesce(F.col("cap"), F.lit(DEFAULT_MAX_WINDOW_SECONDS))
    nxt = next_window_seconds(width, F.col("fetch_ms"), cap)
    return with_cap.select(
        "feed", width.alias("width_seconds"), "fetch_ms", nxt.alias("next_seconds"),
        F.col("window_end").alias("next_start"),
        F.least(add_seconds("window_end", nxt), ts_lit(as_of)).alias("next_end"))


NEXT_WINDOW_SIZES_SQL = """
WITH """ + LAST_WINDOW_SQL + """,
s AS (
  SELECT last.feed, CAST(trunc((epoch_us(window_end) - epoch_us(window_start)) / 1000000) AS BIGINT) AS w,
         fetch_ms, window_end, coalesce(f.max_window_seconds, 3600) AS cap
  FROM last LEFT JOIN feeds f ON f.feed = last.feed),
n AS (SELECT *, least(cap, greatest(1, 2 * w - fetch_ms // 1000)) AS nx FROM s)
SELECT feed, w AS width_seconds, fetch_ms, nx AS next_seconds, window_end AS next_start,
       least(window_end + to_seconds(nx), TIMESTAMPTZ '2011-08-22 00:00:00+00') AS next_end
FROM n
"""


def distinct_windows(log: DataFrame) -> DataFrame:
    """Positive-width windows, one row per (feed, bounds); fetch time from the copy
    with the smallest batch_id, then the smallest fetch time."""
    positive = log.where(F.col("window_end") > F.col("window_start"))
    return positive.groupBy("feed", "window_start", "window_end").agg(
        F.min(F.struct("batch_id", "fetch_ms")).alias("__first"), F.bool_or("done").alias("done")
    ).select("feed", "window_start", "window_end", F.col("__first.fetch_ms").alias("fetch_ms"), "done")


def window_chain_audit(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Logged windows that break the chain: a start away from the previous end, or
    a width other than the sizing rule gives (10 s for the first window)."""
    use_utc(spark)
    windows = distinct_windows(tables.window_log(spark, base)).withColumn(
        "width", seconds_between("window_start", "window_end"))
    chained = previous_row(windows, ["feed"], ["window_start", "window_end"], day_bucket("window_start"),
                           ["window_end", "width", "fetch_ms"])
    with_cap = join_small(chained, cap_seconds(tables.feeds(spark, base)), "feed", "left")
    cap = F.coalesce(F.col("cap"), F.lit(DEFAULT_MAX_WINDOW_SECONDS))
    rule = F.least(next_window_seconds(F.col("prev_width"), F.col("prev_fetch_ms"), cap),
                   seconds_between(F.col("window_start"), ts_lit(as_of)))
    first = F.col("prev_window_end").isNull()
    bad_start = ~first & (F.col("window_start") != F.col("prev_window_end"))
    expected = F.when(first, F.lit(FIRST_WINDOW_SECONDS).cast("bigint")).when(bad_start, F.lit(None)).otherwise(rule)
    issue = F.when(bad_start, F.lit("start")).when(F.col("width") != expected, F.lit("width"))
    return (with_cap.select("feed", "window_start", F.col("width").alias("width_seconds"),
                            expected.cast("bigint").alias("expected_seconds"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


WINDOW_CHAIN_AUDIT_SQL = """
WITH d AS (
  SELECT feed, window_start, window_end, min({'b': batch_id, 'f': fetch_ms}).f AS fetch_ms,
         CAST(trunc((epoch_us(window_end) - epoch_us(window_start)) / 1000000) AS BIGINT) AS width
  FROM window_log WHERE window_end > window_start GROUP BY ALL),
p AS (
  SELECT d.*, lag(window_end) OVER w AS prev_end, lag(width) OVER w AS prev_width, lag(fetch_ms) OVER w AS prev_fetch,
         coalesce(f.max_window_seconds, 3600) AS cap
  FROM d LEFT JOIN feeds f ON f.feed = d.feed
  WINDOW w AS (PARTITION BY d.feed ORDER BY window_start, window_end)),
e AS (
  SELECT *, CASE WHEN prev_end IS NULL THEN 10
                 WHEN window_start <> prev_end THEN NULL
                 ELSE least(least(cap, greatest(1, 2 * prev_width - prev_fetch // 1000)),
                            CAST(trunc((epoch_us(TIMESTAMPTZ '2011-08-22 00:00:00+00') - epoch_us(window_start)) / 1000000) AS BIGINT))
            END AS expected_seconds,
         CASE WHEN prev_end IS NOT NULL AND window_start <> prev_end THEN 'start' END AS start_issue
  FROM p)
SELECT feed, window_start, width AS width_seconds, CAST(expected_seconds AS BIGINT) AS expected_seconds,
       coalesce(start_issue, CASE WHEN width <> expected_seconds THEN 'width' END) AS issue
FROM e WHERE start_issue IS NOT NULL OR width <> expected_seconds
"""


def window_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of each feed's time line, between its first and last window,
    that no logged window covers."""
    use_utc(spark)
    log = tables.window_log(spark, base)
    windows = log.where(F.col("window_end") > F.col("window_start")).select(
        "feed", F.col("window_start").alias("start"), F.col("window_end").alias("end")).distinct()
    return gap_rows(coverage_gaps(windows, ["feed"]), ["feed"])


WINDOW_GAP_REPORT_SQL = """
WITH w AS (SELECT DISTINCT feed, window_start, window_end FROM window_log WHERE window_end > window_start),
r AS (SELECT *, max(window_end) OVER (PARTITION BY feed ORDER BY window_start, window_end
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM w)
SELECT feed, reach AS gap_start, window_start AS gap_end,
       CAST(trunc((epoch_us(window_start) - epoch_us(reach)) / 1000000) AS BIGINT) AS gap_seconds
FROM r WHERE window_start > reach
"""


def slice_windows(spark: SparkSession, base: str, width_seconds: int = 3600, as_of: str = AS_OF) -> DataFrame:
    """Each feed's range from its start to now cut into adjoining windows, the last clipped."""
    use_utc(spark)
    feeds = tables.feeds(spark, base).select("feed", "start_time")
    windows = time_windows(feeds, "start_time", as_of, width_seconds, keep=["feed"])
    return windows.select("feed", "window_no", "window_start", "window_end")


SLICE_WINDOWS_SQL = """
WITH k AS (
  SELECT feed, start_time, unnest(range(0, CAST(ceil((epoch_us(TIMESTAMPTZ '2011-08-22 00:00:00+00') - epoch_us(start_time)) / 3600000000.0) AS BIGINT))) AS window_no
  FROM feeds WHERE start_time < TIMESTAMPTZ '2011-08-22 00:00:00+00')
SELECT feed, window_no, start_time + to_seconds(window_no * 3600) AS window_start,
       least(start_time + to_seconds((window_no + 1) * 3600), TIMESTAMPTZ '2011-08-22 00:00:00+00') AS window_end
FROM k
"""


def window_log_build(spark: SparkSession, base: str, width_seconds: int = 600, as_of: str = AS_OF) -> DataFrame:
    """A window log rebuilt from the archive: each feed's fixed windows from its
    start to now with their event counts, empty windows included."""
    use_utc(spark)
    feeds = tables.feeds(spark, base).select("feed", "index", "start_time")
    windows = time_windows(feeds, "start_time", as_of, width_seconds, keep=["feed"])
    events = tables.indexed_events(spark, base).select("index", "_time").where(F.col("_time") < ts_lit(as_of))
    tagged = join_small(events, feeds, "index").where(F.col("_time") >= F.col("start_time"))
    window_no = floor_div(F.unix_micros("_time") - F.unix_micros("start_time"), width_seconds * MICROS_PER_SECOND)
    counts = tagged.groupBy("feed", window_no.alias("window_no")).agg(F.count(F.lit(1)).alias("event_count"))
    return window_stats(windows, counts, ["feed", "window_no"]).select(
        "feed", "window_start", "window_end", "event_count")


WINDOW_LOG_BUILD_SQL = """
WITH k AS (
  SELECT feed, "index", start_time,
         unnest(range(0, CAST(ceil((epoch_us(TIMESTAMPTZ '2011-08-22 00:00:00+00') - epoch_us(start_time)) / 600000000.0) AS BIGINT))) AS k
  FROM feeds WHERE start_time < TIMESTAMPTZ '2011-08-22 00:00:00+00'),
w AS (SELECT feed, "index", start_time + to_seconds(k * 600) AS window_start,
             least(start_time + to_seconds((k + 1) * 600), TIMESTAMPTZ '2011-08-22 00:00:00+00') AS window_end FROM k)
SELECT w.feed, w.window_start, w.window_end,
       (SELECT count(*) FROM indexed_events e
        WHERE e."index" = w."index" AND e._time >= w.window_start AND e._time < w.window_end) AS event_count
FROM w
"""
