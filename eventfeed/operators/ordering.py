"""Sorting, limits, per-window order and event numbering.

- ``sort_events``: the search's ``sort +_time`` with explicit tie-breakers.
- ``head``: ``head N``; planned by Spark as a top-k (``TakeOrderedAndProject``),
  so no full sort happens.
- ``order_per_window``: a search re-run for each query window applies its
  sort and limit inside that window only.  ``row_number() <= n`` lets Spark
  insert a partial per-group limit before the shuffle.
- ``number_events``: numbers events from 0 in order, continuing across
  slices, using per-bucket offsets so no key lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfeed.functions.times import floor_to_window
from eventfeed.functions.values import serial_number
from eventfeed.operators.running import number_rows


def event_order() -> list[Column]:
    """Archive event order: time, then event address, then export position as a number."""
    return [F.col("_time").asc_nulls_last(), F.col("_cd").asc_nulls_last(), serial_number("_serial").asc_nulls_last()]


def sort_events(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort ascending with nulls last; defaults to the archive event order."""
    order = [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys] or event_order()
    return df.orderBy(*order)


def head(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` events in ``order`` (a top-k, not a full sort)."""
    return df.orderBy(*(order or event_order())).limit(n)


def order_per_window(df: DataFrame, keys: list[str], order: list[Column] | None = None,
                     limit: int | None = None, rank: str = "rank") -> DataFrame:
    """Rank events from 1 within each group of ``keys`` (for example index and
    query window) and keep the first ``limit`` of each group."""
    w = Window.partitionBy(*keys).orderBy(*(order or event_order()))
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= limit) if limit is not None else ranked


def number_events(df: DataFrame, keys: list[str], order: list[Column] | None = None,
                  bucket: Column | None = None, out: str = "event_no") -> DataFrame:
    """Number events of each key from 0 in ``order``, continuing across buckets.

    ``bucket`` must not decrease along the order; by default it is the UTC minute
    of ``_time``, which suits the archive event order.
    """
    if bucket is None:
        bucket = floor_to_window("_time", "1970-01-01 00:00:00", 60)
    return number_rows(df, keys, order or event_order(), bucket, out)
