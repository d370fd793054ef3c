"""The service as a polled stream and as a table read by time, against plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.operators import progress as P
from eventfeed.plans import service
from eventfeed.sources.responses import read_responses
from eventfeed.sources.sinks import read_batches
from eventfeed.streaming.windowstate import STATE_SCHEMA
from tests.independent_decoder import body_events

UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def polled(feeds, responses):
    """(feed, start, end, event number, vendor) of each feed's answers."""
    out = []
    for feed in feeds:
        at = feed.start_time
        while True:
            found = [r for r in responses if r.feed == feed.feed and r.window_start == at and r.window_end > at and body_events(r.body) is not None]
            if not found:
                break
            answer = min(found, key=lambda r: (r.received_at, r.response_id))
            out += [(feed.feed, at, answer.window_end, n, e.get("vendor_name")) for n, e in enumerate(body_events(answer.body))]
            at = answer.window_end
    return sorted(out, key=str)


def rows(df):
    return sorted((tuple(r) for r in df.select("feed", "window_start", "window_end", "event_no", "vendorName").collect()), key=str)


def test_polling(spark, base, scratch):
    responses = tables.read_table(spark, base, "service_responses")
    want = polled(tables.feeds(spark, base).collect(), responses.collect())
    assert want and rows(service.service_polling_source(spark, base, f"{scratch}/one")) == want
    # The same over several batches, with a clean stop after each.
    tables.feeds(spark, base).write.parquet(f"{scratch}/in/feeds.parquet")
    parts = responses.withColumn("part", F.ntile(3).over(Window.orderBy("received_at", "response_id")))
    for part in (1, 2, 3):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/in/service_responses.parquet")
        got = service.service_polling_source(spark, f"{scratch}/in", f"{scratch}/more")
    assert rows(got) == want
    # The reached time is that of a walk over all windows.
    feeds = tables.feeds(spark, base).select("feed", "start_time")
    windows = read_batches(spark, f"{scratch}/more/responses", service.RESPONSE_SCHEMA).where("window_end > window_start").groupBy(
        "feed", "window_start", "window_end").agg(F.bool_or(F.col("events").isNotNull()).alias("done"))
    begin = feeds.select("feed", (F.col("start_time") - F.expr("INTERVAL 1 SECOND")).alias("window_start"), F.col("start_time").alias("window_end"),
                         F.lit(True).alias("done"))
    walked = {r.feed: r.frontier for r in P.frontier(windows.unionByName(begin)).collect()}
    state = read_batches(spark, f"{scratch}/more/state", STATE_SCHEMA, only=2).where("role = 'at'")
    assert {r.feed: r.t for r in state.select("feed", F.timestamp_micros("start").alias("t")).collect()} == walked


def test_range(spark, base):
    low, high = dt.datetime(2011, 8, 10, 11, 59), dt.datetime(2011, 8, 11, 20)
    first = {}
    for r in tables.read_table(spark, base, "service_responses").orderBy("response_id").collect():
        if body_events(r.body) is not None:
            first.setdefault((r.feed, r.window_start, r.window_end), r)
    want = set()
    for r in first.values():
        for n, event in enumerate(body_events(r.body)):
            try:
                at = dt.datetime.strptime(event.get("_time", ""), "%Y-%m-%d %H:%M:%S.%f %z").astimezone(UTC).replace(tzinfo=None)
            except ValueError:
                continue
            if low <= at < high and r.window_start <= at < r.window_end:
                want.add((r.response_id, n, r.feed, at, len(event)))
    got = service.service_range_source(spark, base)
    assert {(r.response_id, r.event_no, r.feed, r._time, len(r.fields)) for r in got.collect()} == want and want
    middle = "2011-08-11 03:00:30"
    parts = [service.service_range_source(spark, base, latest=middle), service.service_range_source(spark, base, earliest=middle)]
    assert sum(p.count() for p in parts) == len(want)


def test_a_time_filter_cuts_the_slices(spark, sf001):
    path = tables.table_path(sf001, "service_responses")
    everything = read_responses(spark, path)
    assert everything.rdd.getNumPartitions() > 50
    part = read_responses(spark, path).where("window_start < timestamp'2011-08-10 12:00:00' and window_end > timestamp'2011-08-10 06:00:00'")
    assert part.rdd.getNumPartitions() == 6
    plain = spark.read.parquet(path)
    assert everything.count() == plain.count()
    assert sorted(r.response_id for r in part.collect()) == sorted(r.response_id for r in plain.where(
        "window_start < timestamp'2011-08-10 12:00:00' and window_end > timestamp'2011-08-10 06:00:00'").collect())
