"""Joins against small configuration tables.

Feeds, resume points and similar tables are tiny next to the event
archive.  Broadcasting them avoids shuffling the archive, but only when
their size is actually checked: ``join_small`` counts the rows first and
falls back to an ordinary shuffle join (which adaptive execution may still
turn into a broadcast, or split when a key is skewed) above the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a side may hold to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to a side expected to be small, broadcasting it when its row
    count is within ``max_rows``."""
    side = F.broadcast(small) if small_enough(small, max_rows) else small
    return big.join(side, on=on, how=how)


def range_join(points: DataFrame, intervals: DataFrame, keys: list[str], at: str, start: str, end: str,
               bucket_seconds: int = 600) -> DataFrame:
    """Pair each point with every interval of the same keys holding it,
    ``start <= at < end``, without a cross join.

    Time is cut into buckets of ``bucket_seconds``; each interval is listed
    under every bucket it overlaps and each point under its own bucket, so
    an equi-join on (keys, bucket) followed by the exact range test finds
    every pair exactly once.  Pick the bucket near the typical interval
    width: wider buckets compare more candidates, narrower ones copy long
    intervals more often.
    """
    width = bucket_seconds * 1_000_000
    s, e = F.unix_micros(F.col(start)), F.unix_micros(F.col(end))
    first = s - F.pmod(s, F.lit(width))
    last = (e - 1) - F.pmod(e - 1, F.lit(width))
    buckets = F.when(e > s, F.sequence(first, last, F.lit(width))).otherwise(F.array().cast("array<bigint>"))
    listed = intervals.withColumn("__bucket", F.explode(buckets))
    t = F.unix_micros(F.col(at))
    placed = points.withColumn("__bucket", t - F.pmod(t, F.lit(width)))
    joined = placed.join(listed, on=[*keys, "__bucket"], how="inner")
    return joined.where((F.col(at) >= F.col(start)) & (F.col(at) < F.col(end))).drop("__bucket")
