"""Outage alerts against a plain walk over each feed's responses."""

import os
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.plans import service
from eventfeed.sources.sinks import read_batches
from eventfeed.streaming.outages import ALERT_SCHEMA
from tests.independent_decoder import body_events


def walked(responses):
    usable = {r.response_id for r in responses if body_events(r.body) is not None}
    covered = {(r.feed, r.window_start, r.window_end) for r in responses if r.response_id in usable}
    out = set()
    for feed, rows in groupby(sorted(responses, key=lambda r: (r.feed, r.received_at, r.response_id)), lambda r: r.feed):
        runs = [(good, list(run)) for good, run in groupby(rows, lambda r: r.response_id in usable)]
        for n, (good, run) in enumerate(runs):
            if not good:
                lost = {(feed, r.window_start, r.window_end) for r in run} - covered
                restored = runs[n + 1][1][0].received_at if n + 1 < len(runs) else None
                out.add((feed, run[0].response_id, run[0].received_at, restored, len(run), len(lost)))
    return out


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_outages(spark, name, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], name)
    responses = tables.read_table(spark, base, "service_responses")
    want = walked(responses.collect())
    assert want and {tuple(r) for r in service.feed_outage_alerts(spark, base).collect()} == want
    # The same from files that land one after another, with a stop after each.
    order = Window.orderBy("received_at", "response_id")
    parts = responses.withColumn("part", F.ntile(3).over(order)).persist()
    for part in (1, 2, 3):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/in/service_responses.parquet")
        got = service.feed_outage_alerts(spark, f"{scratch}/in", f"{scratch}/run")
        assert {tuple(r) for r in got.collect()} == walked(parts.where(F.col("part") <= part).collect())
    assert {tuple(r) for r in got.collect()} == want
    # Each alert is raised in the batch that brings its first failure.
    raised = read_batches(spark, f"{scratch}/run/alerts", ALERT_SCHEMA).groupBy("response_id").agg(F.min("batch_id").alias("batch"))
    late = raised.join(parts, "response_id").where(F.col("batch") != F.col("part") - 1)
    assert late.count() == 0
    parts.unpersist()
