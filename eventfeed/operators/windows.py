"""Query windows: cutting ranges into windows, counting events per window,
sizing the next window, lag tiers and coverage gaps.

The poll loop of an export feed asks for consecutive half-open windows
``[start, end)``.  Here that loop is restated as table work over a window
log (one row per fetched window) or over configured ranges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfeed.functions.times import MICROS_PER_SECOND, floor_div, seconds_between, ts_lit
from eventfeed.operators.running import running_max_before

# The first query window after every start, in seconds.
FIRST_WINDOW_SECONDS = 10
# Default cap on a query window when a feed sets none, in seconds.
DEFAULT_MAX_WINDOW_SECONDS = 3600
# Lag tiers: (lag above, tier), checked in this order; a lag at or below 300 is its own tier.
LAG_TIERS = ((3600, 3600), (1800, 900), (900, 600), (300, 300))
# An empty window this close to now makes the poll loop idle, in seconds.
IDLE_LAG_SECONDS = 10

DAY_MICROS = 86_400 * MICROS_PER_SECOND


def _ts(value: Column | str | dt.datetime) -> Column:
    if isinstance(value, Column):
        return value
    return ts_lit(value)


def time_windows(ranges: DataFrame, start: Column | str, end: Column | str | dt.datetime,
                 width_seconds: int, keep: list[str] | None = None) -> DataFrame:
    """Cut each row's ``[start, end)`` into adjoining windows of ``width_seconds``.

    ``start`` is a column (or its name); ``end`` a column or a time literal.

    Window ``k`` is ``[start + k*width, least(start + (k+1)*width, end))``
    for every k whose start is before ``end``; a range that is empty or
    reversed has no windows.  Adds ``window_no``, ``window_start``,
    ``window_end``.  Windows are generated per range row, so the work is
    spread over the rows' partitions.
    """
    s = F.unix_micros(F.col(start) if isinstance(start, str) else start)
    e = F.unix_micros(_ts(end))
    w = width_seconds * MICROS_PER_SECOND
    count = floor_div(e - s + F.lit(w - 1), w)
    ks = F.when(e > s, F.sequence(F.lit(0).cast("bigint"), count - 1)).otherwise(F.array().cast("array<bigint>"))
    exploded = ranges.select(*(keep or ranges.columns), F.explode(ks).alias("window_no"),
                             s.alias("__s"), e.alias("__e"))
    ws = F.col("__s") + F.col("window_no") * F.lit(w)
    return (exploded.withColumn("window_start", F.timestamp_micros(ws))
            .withColumn("window_end", F.timestamp_micros(F.least(ws + F.lit(w), F.col("__e"))))
            .drop("__s", "__e"))


def window_stats(windows: DataFrame, counts: DataFrame, keys: list[str], count_col: str = "event_count") -> DataFrame:
    """Attach per-window event counts to a window list, zero for empty windows."""
    return (windows.join(counts, on=keys, how="left")
            .withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint")))


def next_window_seconds(width_seconds: Column, fetch_ms: Column, cap: Column | int = DEFAULT_MAX_WINDOW_SECONDS) -> Column:
    """The sizing rule: ``min(cap, max(1, 2*width - floor(fetch_ms / 1000)))``.

    Fast fetches double the window; a fetch slower than the window shrinks it.
    """
    cap_col = cap if isinstance(cap, Column) else F.lit(cap)
    grown = F.lit(2) * width_seconds.cast("bigint") - floor_div(fetch_ms.cast("bigint"), 1000)
    return F.least(cap_col.cast("bigint"), F.greatest(F.lit(1).cast("bigint"), grown)).cast("bigint")


def query_windows(feeds: DataFrame, stop: Column, span_seconds: int | None = None) -> DataFrame:
    """The consecutive windows each feed queries next, from its position to ``stop``.

    ``feeds`` has ``feed``, ``position`` (timestamp), ``width`` (seconds of the next
    window), ``cap``, and ``fetch_ms`` and ``fetched_seconds``: the time that fetches
    took so far, and the event time they covered.  A window of w seconds is taken
    to need ``f = floor(w * fetch_ms / (1000 * fetched_seconds))`` seconds, and the
    next is ``max(1, min(cap, 2 * w - f))`` wide.  The last window ends at ``stop``.
    With ``span_seconds``, a feed gets only the windows that start within that many
    seconds of its position.

    Returns ``feed, window_no, window_start, window_end, fetch_seconds, next_width``.
    """
    schema = "feed string, window_no long, start long, end long, fetch_seconds long, next_width long"

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for feed, at, last, width, cap, ms, seconds in batch.itertuples(index=False):
                rows, limit = [], last if span_seconds is None else min(last, at + span_seconds * MICROS_PER_SECOND)
                number = 0
                while at < limit:
                    fetch = width * ms // (1000 * seconds) if seconds else 0
                    end = min(at + width * MICROS_PER_SECOND, last)
                    width = max(1, min(cap, 2 * width - fetch))
                    rows.append((feed, number, at, end, fetch, width))
                    at, number = end, number + 1
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=["feed", "window_no", "start", "end", "fetch_seconds", "next_width"])
                        rows = []
                yield pd.DataFrame(rows, columns=["feed", "window_no", "start", "end", "fetch_seconds", "next_width"])

    planned = feeds.select("feed", F.unix_micros("position"), F.unix_micros(stop), "width", "cap", "fetch_ms",
                           "fetched_seconds").mapInPandas(plan, schema)
    return planned.select("feed", "window_no", F.timestamp_micros("start").alias("window_start"),
                          F.timestamp_micros("end").alias("window_end"), "fetch_seconds", "next_width")


def lag_tier(lag_seconds: Column) -> Column:
    """The lag tier the poll loop computes (and then ignores) for a lag in seconds."""
    out = None
    for above, tier in LAG_TIERS:
        out = (F.when(lag_seconds > above, F.lit(tier)) if out is None
               else out.when(lag_seconds > above, F.lit(tier)))
    return out.otherwise(lag_seconds).cast("bigint")


def last_window(window_log: DataFrame, key: str = "feed") -> DataFrame:
    """Each feed's last logged window: greatest window_end, then batch_id,
    window_start, event_count and fetch_ms.  A partial aggregation."""
    order = F.struct("window_end", "batch_id", "window_start", "event_count", "fetch_ms")
    return window_log.groupBy(key).agg(F.max(order).alias("__last")).select(
        key, *[F.col(f"__last.{c}").alias(c) for c in ("window_end", "batch_id", "window_start", "event_count", "fetch_ms")])


def cap_seconds(feeds: DataFrame) -> DataFrame:
    """Per configured feed, its window cap (the default when it sets none)."""
    return feeds.select("feed", F.coalesce(F.col("max_window_seconds"),
                                           F.lit(DEFAULT_MAX_WINDOW_SECONDS)).cast("bigint").alias("cap"))


def day_bucket(c: Column | str) -> Column:
    """The UTC day (as epoch-day number) of a timestamp; buckets running scans."""
    col = F.col(c) if isinstance(c, str) else c
    return floor_div(F.unix_micros(col), DAY_MICROS)


def coverage_gaps(intervals: DataFrame, keys: list[str], start: str = "start", end: str = "end") -> DataFrame:
    """Holes between the merged intervals of each key.

    Intervals that touch or overlap merge.  A hole starts where everything
    before it (in start order) has ended and stops at the next start.
    A zero-width row only marks a position, which makes it usable as a
    range sentinel: ``[lo, lo)`` opens the range and ``[hi, hi)`` closes
    it.  Returns ``keys..., gap_start, gap_end``.
    """
    ordered = intervals.select(*keys, F.col(start).alias("__start"), F.col(end).alias("__end"))
    covered_end = F.greatest(F.col("__start"), F.col("__end"))
    scanned = running_max_before(
        ordered.withColumn("__cover", covered_end), keys,
        [F.col("__start"), F.col("__end")], day_bucket("__start"), F.col("__cover"), "__reach")
    # The first interval of a key has no reach yet: nothing before it to leave a hole.
    holes = scanned.where(F.col("__reach").isNotNull() & (F.col("__start") > F.col("__reach")))
    return holes.select(*keys, F.col("__reach").alias("gap_start"), F.col("__start").alias("gap_end"))


def gap_rows(gaps: DataFrame, keys: list[str]) -> DataFrame:
    """Add whole seconds to each gap."""
    return gaps.select(*keys, "gap_start", "gap_end",
                       seconds_between("gap_start", "gap_end").alias("gap_seconds"))
