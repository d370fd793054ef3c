"""Generated cases: window grids tile any range, fixed windows agree with
integer arithmetic, and bound text round-trips."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventfeed.functions.times import floor_to_window, format_bound, parse_bound
from eventfeed.operators.windows import query_windows

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 3000), st.integers(1, 50), st.integers(1, 500),
                          st.integers(0, 10**6), st.integers(0, 1000)), min_size=1, max_size=5))
def test_query_windows_follow_the_sizing_rule(spark, feeds):
    micro = dt.timedelta(microseconds=1)
    rows = [(str(i), EPOCH + start * micro, EPOCH + start * micro + dt.timedelta(seconds=span), width, cap, ms, seconds)
            for i, (start, span, width, cap, ms, seconds) in enumerate(feeds)]
    table = spark.createDataFrame(rows, "feed string, position timestamp, stop timestamp, width long, cap long, "
                                        "fetch_ms long, fetched_seconds long")
    want = []
    for feed, at, stop, width, cap, ms, seconds in rows:
        number = 0
        while at < stop:
            fetch = width * ms // (1000 * seconds) if seconds else 0
            end = min(at + dt.timedelta(seconds=width), stop)
            width = max(1, min(cap, 2 * width - fetch))
            want.append((feed, number, at, end, fetch, width))
            at, number = end, number + 1
    got = [tuple(r) for r in query_windows(table, F.col("stop")).orderBy("feed", "window_no").collect()]
    assert [(g[0], g[1], g[2].replace(tzinfo=dt.timezone.utc), g[3].replace(tzinfo=dt.timezone.utc), *g[4:]) for g in got] == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(-10**12, 4 * 10**15), min_size=1, max_size=40), st.sampled_from([1, 10, 600, 3600]))
def test_fixed_windows_match_integer_arithmetic(spark, micros, width):
    origin_us = 1_312_761_600 * 1_000_000
    df = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("t"))
    got = [r[0] for r in df.select(F.unix_micros(floor_to_window("t", "2011-08-08 00:00:00", width))).collect()]
    w = width * 1_000_000
    assert got == [origin_us + ((m - origin_us) // w) * w for m in micros]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2999, 12, 31)),
                min_size=1, max_size=30))
def test_bound_text_round_trips(spark, times):
    rows = [(t.replace(tzinfo=dt.timezone.utc),) for t in times]
    df = spark.createDataFrame(rows, "t timestamp").select("t", format_bound("t").alias("b"))
    back = df.select("t", "b", parse_bound("b").alias("p")).collect()
    for r in back:
        assert r["p"] == r["t"].replace(microsecond=0)
        assert r["b"] == r["t"].strftime("%Y-%m-%dT%H:%M:%S")
