"""Finding the window that holds each of many events, whatever the windows' widths.

Where windows are narrow, comparing each event with all windows of its hour costs too much, and
where they overlap, the last one to begin need not be the one wanted.  A sweep over the windows of
an hour first finds the stretches in which one window comes first; each event then takes the stretch that began last.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MICROS = 3_600_000_000
_STRETCHES = "feed STRING, bucket BIGINT, at BIGINT, rank BIGINT, start BIGINT, end BIGINT"
_BATCH_ROWS = 10_000


def _stretches(feed: str, bucket: int, windows: list[tuple]) -> list[tuple]:
    """Where the first window by (rank, start, end) changes within one bucket, for its ``windows``
    (start, end, rank) by start; the window is None where there is none."""
    low = bucket * BUCKET_MICROS
    times = sorted({max(low, t) for start, end, _ in windows for t in (start, end) if t < low + BUCKET_MICROS})
    rows, open_windows, at = [], [], 0
    for time in times:
        while at < len(windows) and windows[at][0] <= time:
            start, end, rank = windows[at]
            heappush(open_windows, (rank, start, end))
            at += 1
        while open_windows and open_windows[0][2] <= time:
            heappop(open_windows)
        rows.append((feed, bucket, time, *(open_windows[0] if open_windows else (None, None, None))))
    return rows


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches of every bucket in a partition (feed, bucket, start, end, rank) sorted by its
    columns.  One call serves all buckets, as most hold few windows.  Windows that were logged again stand
    side by side and are left out; one that remains between two batches of rows changes nothing."""
    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["feed", "bucket", "at", "rank", "start", "end"])
        return out.astype({c: "Int64" for c in ("rank", "start", "end")})

    windows = (row for batch in batches for row in batch.drop_duplicates().itertuples(index=False, name=None))
    rows: list[tuple] = []
    for (feed, bucket), found in groupby(windows, key=itemgetter(0, 1)):
        rows += _stretches(feed, bucket, [w[2:] for w in found])
        if len(rows) >= _BATCH_ROWS:
            yield frame(rows)
            rows = []
    yield frame(rows)


def first_window(events: DataFrame, windows: DataFrame, rank: str) -> DataFrame:
    """``events`` (feed, _time, ...) with ``rank``, ``window_start`` and ``window_end`` of the feed's window that
    holds each: of several the one with the least ``rank``, then start, then end; null where none does."""
    start, end = F.unix_micros("window_start"), F.unix_micros("window_end")
    buckets = F.sequence(F.floor(start / BUCKET_MICROS), F.floor((end - 1) / BUCKET_MICROS))
    stretches = windows.where("window_end > window_start").select(
        "feed", F.explode(buckets).alias("bucket"), start.alias("start"), end.alias("end"), F.col(rank).alias("rank")).repartition(
        "feed", "bucket").sortWithinPartitions("feed", "bucket", "start", "end", "rank").mapInPandas(_sweep, _STRETCHES)
    found = F.struct("rank", "start", "end").alias("__found")
    # A row is a stretch where __found is set and an event where it is null.  Within a struct, an event's
    # feed and time would be shuffled twice.
    placed = events.withColumn("__bucket", F.floor(F.unix_micros("_time") / BUCKET_MICROS))
    both = placed.unionByName(stretches.select(
        "feed", F.col("bucket").alias("__bucket"), F.timestamp_micros("at").alias("_time"), found), allowMissingColumns=True)
    order = Window.partitionBy("feed", "__bucket").orderBy("_time", F.col("__found").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("__last", F.last("__found", ignorenulls=True).over(order)).where("__found is null").select(
        "*", F.col("__last.rank").alias(rank), F.timestamp_micros("__last.start").alias("window_start"),
        F.timestamp_micros("__last.end").alias("window_end")).drop("__bucket", "__found", "__last")
