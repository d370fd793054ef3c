"""Lineage, sliding counts, rolling exports and filled gaps against SQL, over regular and odd tables."""

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.operators import asof
from eventfeed.operators.asof import first_window
from eventfeed.operators.joins import range_join
from eventfeed.plans import tracing
from eventfeed.sources.sinks import batch_ids, read_batches
from eventfeed.streaming.sliding import LATE_SCHEMA, run_sliding_counts, sliding_counts
from tests.compare import assert_same, shuffled_columns


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_event_batch_lineage(spark, base):
    assert assert_same(tracing.event_batch_lineage(spark, base), base, tracing.EVENT_BATCH_LINEAGE_SQL) > 0


def test_windows_of_any_width(spark):
    rng, at = random.Random(7), dt.datetime(2011, 8, 8, tzinfo=dt.timezone.utc)

    def time(seconds):
        return at + dt.timedelta(seconds=seconds)

    windows = [(f"f{i % 2}", time(s), time(s + rng.choice([0, 1, 1, 5, 60, 3600, 9000])), rng.randrange(50)) for i in range(2000) for s in [rng.randrange(20000)]]
    events = [(f"f{i % 3}", i, time(rng.randrange(80000) / 4)) for i in range(1500)]
    events = spark.createDataFrame(events, "feed string, n int, _time timestamp")
    windows = spark.createDataFrame(windows, "feed string, window_start timestamp, window_end timestamp, batch_id long")
    best = range_join(events, windows, ["feed"], "_time", "window_start", "window_end").groupBy("n").agg(
        F.min(F.struct("batch_id", "window_start", "window_end")).alias("w")).select("n", "w.*")
    want = {r.n: tuple(r)[1:] for r in best.collect()}
    got = first_window(events, windows, "batch_id").collect()
    assert len(got) == 1500 and {r.n: tuple(r)[3:] for r in got if r.batch_id is not None} == want


def test_each_column_of_an_event_is_shuffled_once(spark):
    at = [dt.datetime(2011, 8, 8, 0, m, tzinfo=dt.timezone.utc) for m in range(3)]
    events = spark.createDataFrame([("f", 1, at[0]), ("f", 1, at[0]), ("f", 2, at[2]), ("f", 3, None), (None, 4, at[0])],
                                   "feed string, n int, _time timestamp")
    windows = spark.createDataFrame([("f", at[0], at[1], 5)] * 3, "feed string, window_start timestamp, window_end timestamp, batch_id long")
    got = first_window(events, windows, "batch_id")
    assert got.columns == ["feed", "n", "_time", "batch_id", "window_start", "window_end"]
    assert sorted((r.n, r.batch_id or 0) for r in got.collect()) == [(1, 5), (1, 5), (2, 0), (3, 0), (4, 0)]
    carried = next(c for c in shuffled_columns(got) if "n" in c)
    assert [c for c in carried if not c.startswith("_w")] == ["feed", "n", "_time", "__bucket", "__found"]


def test_one_call_sweeps_the_windows_of_many_hours():
    # An hour's windows may go on in the next batch of rows.
    hour = asof.BUCKET_MICROS
    rows = [("f", b, b * hour + s, b * hour + s + 20, r) for b in range(3000) for s, r in ((0, 2), (10, 1))]
    windows = pd.DataFrame(rows, columns=["feed", "bucket", "start", "end", "rank"])
    got = pd.concat(asof._sweep(iter([windows[:3], windows[3:]])))
    assert len(got) == 4 * 3000
    for _, found in got.groupby("bucket"):
        assert (found["at"] % hour).tolist() == [0, 10, 20, 30]
        assert found["rank"].fillna(-1).tolist() == [2, 1, 1, -1]


def test_windows_logged_again_need_no_shuffle_of_their_own(spark):
    at = [dt.datetime(2011, 8, 8, 0, m, tzinfo=dt.timezone.utc) for m in range(4)]
    events = spark.createDataFrame([("f", t) for t in at], "feed string, _time timestamp")
    # More copies than one batch of rows holds.
    copies = spark.range(25_000).select(F.lit("f").alias("feed"), F.lit(at[1]).alias("window_start"),
                                        F.lit(at[3]).alias("window_end"), (F.col("id") % 2).alias("batch_id"))
    got = first_window(events, copies, "batch_id")
    assert [r.batch_id for r in got.orderBy("_time").collect()] == [None, 0, 0, None]
    assert len(shuffled_columns(got)) == 2


def test_sliding_hour_counts(spark, base, scratch):
    got = tracing.sliding_hour_counts(spark, base, out_dir=scratch)
    assert_same(got, base, tracing.SLIDING_HOUR_COUNTS_SQL)
    rows = tables.indexed_events(spark, base).count()
    assert got.agg(F.sum(F.col("events") + F.col("late"))).first()[0] == 6 * rows
    assert read_batches(spark, f"{scratch}/late", LATE_SCHEMA).count() == got.agg(F.sum("late")).first()[0] > 0


def test_sliding_counts_are_published_once(spark, sf001, scratch):
    events = tables.indexed_events(spark, sf001)
    for part in range(3):  # each file lands after a clean stop
        low, high = events.selectExpr("approx_percentile(cast(_indextime as long), array(0.3, 0.7), 10000)").first()[0]
        of = F.when(F.col("_indextime").cast("long") <= low, 0).when(F.col("_indextime").cast("long") <= high, 1).otherwise(2)
        events.where(of == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_sliding_counts(spark, f"{scratch}/in", f"{scratch}/run")
    assert batch_ids(spark, f"{scratch}/run/open") == [-1, 0, 1, 2]
    assert_same(sliding_counts(spark, f"{scratch}/run", 2), sf001, tracing.SLIDING_HOUR_COUNTS_SQL)
    published = read_batches(spark, f"{scratch}/run/published", "index string, window_start timestamp")
    assert published.where("batch_id = 0").count() and published.count() == published.select("index", "window_start").distinct().count()


def test_rolling_hour_export(spark, base, scratch):
    for _ in range(2):
        assert_same(tracing.rolling_hour_export(spark, base, out_dir=scratch), base, tracing.ROLLING_HOUR_EXPORT_SQL)
    assert spark.read.parquet(f"{scratch}/missed").where("first_run is not null").count() == 0
