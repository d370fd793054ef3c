"""Saved progress: reading it back, choosing resume points, auditing and
compacting it, and deriving new commits.

Progress is an append-only table ``(feed, generation, value)``: each write
adds a generation holding the end of the last stored window as bound text.
A reader trusts only the newest generation and, failing that, the one
before it (a current and a backup copy).  A generation is *valid* when all
its rows carry one value that is exact bound text for a real date-time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfeed.functions.times import floor_div, format_bound, parse_bound
from eventfeed.operators.running import running_max_before

CURRENT, FALLBACK, CORRUPT, NONE = "current", "fallback", "corrupt", "none"


def generations(progress: DataFrame) -> DataFrame:
    """One row per (feed, generation): whether it is valid and its value."""
    parsed = progress.withColumn("__parsed", parse_bound("value"))
    g = parsed.groupBy("feed", "generation").agg(
        F.count(F.lit(1)).alias("__rows"), F.count("value").alias("__filled"),
        F.min("value").alias("__lo"), F.max("value").alias("__hi"),
        F.bool_and(F.col("__parsed").isNotNull()).alias("__parses"))
    valid = (F.col("__rows") == F.col("__filled")) & (F.col("__lo") == F.col("__hi")) & F.col("__parses")
    return g.select("feed", "generation", F.coalesce(valid, F.lit(False)).alias("valid"),
                    F.when(valid, F.col("__lo")).alias("value"))


def newest_two(gens: DataFrame) -> DataFrame:
    """The two greatest generations of each feed, ranked 1 (newest) and 2.

    ``row_number() <= 2`` lets Spark keep at most two rows per feed in each
    task before the shuffle.
    """
    w = Window.partitionBy("feed").orderBy(F.col("generation").desc())
    return gens.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2)


def last_good(progress: DataFrame) -> DataFrame:
    """Per feed: status (current, fallback or corrupt), and the generation, value
    and parsed time used (all null when corrupt)."""
    top = newest_two(generations(progress))
    per_feed = top.groupBy("feed").agg(
        F.max(F.when(F.col("rank") == 1, F.struct("valid", "generation", "value"))).alias("g1"),
        F.max(F.when(F.col("rank") == 2, F.struct("valid", "generation", "value"))).alias("g2"))
    status = (F.when(F.col("g1.valid"), F.lit(CURRENT))
              .when(F.coalesce(F.col("g2.valid"), F.lit(False)), F.lit(FALLBACK))
              .otherwise(F.lit(CORRUPT)))
    chosen = F.when(F.col("g1.valid"), F.col("g1")).when(F.coalesce(F.col("g2.valid"), F.lit(False)), F.col("g2"))
    return per_feed.select("feed", status.alias("status"), chosen.alias("__c")).select(
        "feed", "status", F.col("__c.generation").alias("generation"), F.col("__c.value").alias("value"),
        parse_bound(F.col("__c.value")).alias("progress"))


def resume_points(feeds: DataFrame, progress: DataFrame) -> DataFrame:
    """Per configured feed: where ingest resumes, the later of its configured
    start and its last good progress.  ``resume_at`` is null when the saved
    progress is corrupt; such a feed must not be ingested."""
    good = last_good(progress).select("feed", "status", "progress")
    joined = feeds.select("feed", "start_time").join(good, "feed", "left")
    status = F.coalesce(F.col("status"), F.lit(NONE))
    resume = (F.when(status == CORRUPT, F.lit(None))
              .when(status == NONE, F.col("start_time"))
              .otherwise(F.greatest(F.col("start_time"), F.col("progress"))))
    return joined.select("feed", "start_time", status.alias("status"), "progress", resume.alias("resume_at"))


def parsed_values(progress: DataFrame) -> DataFrame:
    """Every progress row with its strictly parsed value and a validity flag."""
    parsed = parse_bound("value")
    return progress.select("feed", "generation", "value", parsed.alias("parsed"), parsed.isNotNull().alias("valid"))


def regressions(progress: DataFrame, bucket_generations: int = 4096) -> DataFrame:
    """Valid writes whose time is earlier than the greatest valid time written at a
    lower generation of the same feed (the high water)."""
    valid = progress.select("feed", "generation", "value", parse_bound("value").alias("t")).where(
        F.col("t").isNotNull()).distinct()
    per_gen = valid.groupBy("feed", "generation").agg(F.max("t").alias("gen_max"))
    bucket = floor_div(F.col("generation"), bucket_generations)
    scanned = running_max_before(per_gen, ["feed"], [F.col("generation")], bucket, F.col("gen_max"), "high")
    joined = valid.join(scanned.select("feed", "generation", "high"), ["feed", "generation"])
    return joined.where(F.col("t") < F.col("high")).select(
        "feed", "generation", "value", format_bound("high").alias("high_water"))


def compacted(progress: DataFrame) -> DataFrame:
    """Distinct rows of the two newest generations of each feed, values as stored."""
    top = newest_two(progress.select("feed", "generation").distinct()).select("feed", "generation")
    return progress.select("feed", "generation", "value").distinct().join(top, ["feed", "generation"], "left_semi")


def commit_rows(window_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Progress writes of an auto-committing ingest: after each micro-batch, the end
    of the last window it stored, for feeds that save their own progress."""
    saving = feeds.where(F.col("save_progress")).select("feed")
    stored = window_log.join(saving, "feed", "left_semi")
    return stored.groupBy("feed", F.col("batch_id").alias("generation")).agg(
        format_bound(F.max("window_end")).alias("value"))


def frontier(windows: DataFrame) -> DataFrame:
    """Per feed, how far every window is done without a hole.

    ``windows``: ``feed, window_start, window_end, done`` with one row per
    distinct positive-width window.  Walking windows by start, the frontier
    is the first window's end if it is done, then grows to the later of
    itself and each next window's end while that window is done and starts
    at or before it.  Returns ``feed, frontier, windows_done`` for feeds with
    at least one window.
    """
    order = [F.col("window_start"), F.col("window_end")]
    bucket = floor_div(F.unix_micros("window_start"), 86_400 * 1_000_000)
    scanned = running_max_before(windows, ["feed"], order, bucket, F.col("window_end"), "__reach")
    breaks = scanned.where(~F.col("done") | (F.col("__reach").isNotNull() & (F.col("window_start") > F.col("__reach"))))
    first_break = breaks.groupBy("feed").agg(F.min(F.struct("window_start", "window_end")).alias("__brk"))
    before = windows.join(first_break, "feed", "left").where(
        F.col("__brk").isNull() | (F.struct("window_start", "window_end") < F.col("__brk")))
    walked = before.groupBy("feed").agg(F.max("window_end").alias("frontier"),
                                        F.count(F.lit(1)).alias("windows_done"))
    return (windows.select("feed").distinct().join(walked, "feed", "left")
            .select("feed", "frontier", F.coalesce("windows_done", F.lit(0)).cast("bigint").alias("windows_done")))


def advancing(frontiers: DataFrame, current: DataFrame) -> DataFrame:
    """Frontiers later than the feed's current good progress (or with none saved):
    the only ones worth committing."""
    cur = current.select("feed", F.col("progress").alias("__current"))
    return (frontiers.where(F.col("frontier").isNotNull()).join(cur, "feed", "left")
            .where(F.col("__current").isNull() | (F.col("frontier") > F.col("__current"))).drop("__current"))


def as_progress_rows(frontiers: DataFrame, generation: Column | int) -> DataFrame:
    """Frontiers as progress rows at a given generation."""
    gen = generation if isinstance(generation, Column) else F.lit(generation)
    return frontiers.select("feed", gen.cast("bigint").alias("generation"), format_bound("frontier").alias("value"))
