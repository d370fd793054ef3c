"""Service responses, catch-up plans, downstream completion, retention,
compaction and cleaned fields, against SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.operators import progress as P
from eventfeed.operators.windows import cap_seconds
from eventfeed.plans import service, summary, upkeep
from eventfeed.plans.progress import LAST_GOOD_SQL
from eventfeed.sources.sinks import batch_ids, read_batches
from tests.independent_decoder import body_events
from tests.compare import assert_same, canon

AS_OF = dt.datetime(2011, 8, 22)


@pytest.fixture(params=["regular", "odd"])
def base(request, sf001, odd):
    return sf001 if request.param == "regular" else odd


def test_service_response_ingest(spark, base, scratch):
    responses = tables.read_table(spark, base, "service_responses")
    want = Counter()
    for r in responses.collect():
        for n, event in enumerate(body_events(r["body"]) or []):
            want[r["response_id"], n, r["feed"], event.get("vendor_name"), event.get("Trip_Pickup_DateTime")] += 1
    got = service.service_response_ingest(spark, base, out_dir=f"{scratch}/one")
    key = ["response_id", "event_no", "feed", "vendorName", "TipPickupDateTime"]
    assert Counter(tuple(r) for r in got.select(*key).collect()) == want and want
    # Several micro-batches give the same records and the same last progress.
    responses.repartitionByRange(3, "received_at").write.parquet(f"{scratch}/in.parquet")
    query = service.start_service_ingest(spark, f"{scratch}/in.parquet", tables.feeds(spark, base), f"{scratch}/more",
                                         every="0 seconds", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    assert len(batch_ids(spark, f"{scratch}/more/output")) == 3
    again = read_batches(spark, f"{scratch}/more/output", service.RECORD_SCHEMA)
    assert Counter(tuple(r) for r in again.select(*key).collect()) == want
    last = [{r["feed"]: r["v"] for r in read_batches(spark, f"{scratch}/{run}/progress", service.PROGRESS_SCHEMA)
             .groupBy("feed").agg(F.max("value").alias("v")).collect()} for run in ("one", "more")]
    assert last[0] == last[1] and last[0]


def test_catch_up_plan(spark, base):
    feeds = tables.feeds(spark, base)
    points = {r["feed"]: r["resume_at"] for r in P.resume_points(feeds, tables.feed_progress(spark, base))
              .where("status <> 'corrupt'").collect()}
    caps = {r["feed"]: r["cap"] for r in cap_seconds(feeds).collect()}
    fetched = defaultdict(lambda: [0, 0])
    for r in tables.window_log(spark, base).where("window_end > window_start").collect():
        fetched[r["feed"]][0] += r["fetch_ms"]
        fetched[r["feed"]][1] += int((r["window_end"] - r["window_start"]).total_seconds())
    times = defaultdict(list)
    for r in tables.indexed_events(spark, base).select("index", "_time").collect():
        times[r["index"]].append(r["_time"])
    index = {r["feed"]: r["index"] for r in feeds.collect()}
    rows = defaultdict(list)
    for r in upkeep.catch_up_plan(spark, base).orderBy("feed", "window_no").collect():
        rows[r["feed"]].append(tuple(r)[1:])
    for feed, at in points.items():
        want, width, (ms, seconds) = [], 10, fetched[feed]
        while at < AS_OF:
            fetch = width * ms // (1000 * seconds) if seconds else 0
            end = min(at + dt.timedelta(seconds=width), AS_OF)
            want.append((len(want), at, end, fetch))
            at, width = end, max(1, min(caps[feed], 2 * width - fetch))
        assert [r[:4] for r in rows[feed]] == want
        assert sum(r[4] for r in rows[feed]) == sum(points[feed] <= t < AS_OF for t in times[index[feed]])


def test_downstream_completion(spark, base, scratch):
    rows = upkeep.downstream_completion(spark, base, out_dir=scratch).collect()
    covered = tables.window_log(spark, base).join(tables.feeds(spark, base).where("not save_progress"), "feed")
    assert {r["feed"] for r in rows} == {r["feed"] for r in covered.select("feed").distinct().collect()} and rows
    pending = covered.where("window_end > window_start").groupBy("feed", "index", "window_start", "window_end").agg(
        F.bool_or("done").alias("done")).where("not done").collect()
    times = defaultdict(list)
    for r in tables.indexed_events(spark, base).select("index", "_time").collect():
        times[r["index"]].append(r["_time"])
    want = defaultdict(lambda: [0, 0])
    for w in pending:
        want[w["feed"]][0] += 1
        want[w["feed"]][1] += sum(w["window_start"] <= t < w["window_end"] for t in times[w["index"]])
    for r in rows:
        assert [r["windows"], r["events"]] == want[r["feed"]]
        assert r["frontier_before"] is None or r["frontier_before"] <= r["frontier_after"]
    written = read_batches(spark, f"{scratch}/events", upkeep.WINDOWS_SCHEMA).count()
    again = upkeep.downstream_completion(spark, base, out_dir=scratch).collect()
    assert all((r["windows"], r["events"]) == (0, 0) and r["frontier_before"] == r["frontier_after"] for r in again)
    assert {(r["feed"], r["frontier_after"]) for r in again} == {(r["feed"], r["frontier_after"]) for r in rows}
    assert read_batches(spark, f"{scratch}/events", upkeep.WINDOWS_SCHEMA).count() == written
    assert read_batches(spark, f"{scratch}/progress", "feed string", only=[1]).count() == 0


def test_a_failed_completion_is_repeated_once(spark, sf001, scratch, monkeypatch):
    want = sorted(map(tuple, upkeep.downstream_completion(spark, sf001, out_dir=f"{scratch}/whole").collect()))

    def fail(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:  # after the events are written, before the windows count as done
        broken.setattr(upkeep.P, "frontier", fail)
        with pytest.raises(RuntimeError):
            upkeep.downstream_completion(spark, sf001, out_dir=f"{scratch}/half")
    assert sorted(map(tuple, upkeep.downstream_completion(spark, sf001, out_dir=f"{scratch}/half").collect())) == want
    assert batch_ids(spark, f"{scratch}/half/events") == [0]


def test_archive_retention(spark, base, scratch):
    got = upkeep.archive_retention(spark, base, out_dir=scratch)
    assert_same(got, base, "WITH " + LAST_GOOD_SQL + upkeep.ARCHIVE_RETENTION_SQL)
    assert spark.read.parquet(f"{scratch}/version=0").count() == got.agg(F.sum("kept")).first()[0]
    again = upkeep.archive_retention(spark, base, out_dir=scratch)
    assert {(r["index"], r["cutoff"], r["kept"]) for r in again.collect()} == {(r["index"], r["cutoff"], r["kept"]) for r in got.collect()}
    assert again.where("deleted > 0").count() == 0


def test_batch_output_compaction(spark, base, scratch):
    assert_same(upkeep.batch_output_compaction(spark, base, out_dir=scratch), base, upkeep.BATCH_OUTPUT_COMPACTION_SQL)


def test_merging_again_adds_only_new_batches(spark, scratch):
    rows = spark.createDataFrame([("a", "t", 60_000), ("b", None, 120_000)], "vendorName string, TipPickupDateTime string, batch_ms long")
    rows.where("batch_ms = 60000").write.partitionBy("batch_ms").parquet(f"{scratch}/landed")
    for _ in range(2):
        upkeep.merge_batches(spark, f"{scratch}/landed", f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").count() == 1
    rows.where("batch_ms = 120000").write.mode("append").partitionBy("batch_ms").parquet(f"{scratch}/landed")
    upkeep.merge_batches(spark, f"{scratch}/landed", f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").count() == 2


def test_vendor_daily_summary(spark, base):
    assert_same(summary.vendor_daily_summary(spark, base), base, summary.VENDOR_DAILY_SUMMARY_SQL)


def pairs(raw):
    """The fields of a line, read character by character."""
    found, at = {}, 0
    while at < len(raw):
        name = re.match(r"[A-Za-z0-9_]+=", raw[at:]) if at == 0 or raw[at - 1] in " \t\r\n" else None
        if not name:
            at += 1
            continue
        start = at + name.end()
        close = raw.find('"', start + 1) if raw[start:start + 1] == '"' else -1
        end = close + 1 if close > 0 else next((i for i in range(start, len(raw)) if raw[i] in " \t\r\n"), len(raw))
        found.setdefault(name[0][:-1], raw[start + 1: close] if close > 0 else raw[start:end])
        at = end
    return found


def test_raw_field_extraction(spark, base):
    lines = ['x a=1 b="c d=2" a=3 e= f', 'a="b"c=1 d=2', 'a="open b=1', "é=1 b==2", "", '=1 a="" b="\n"']
    made_up = spark.createDataFrame(list(enumerate(lines)), "i int, _raw string")
    made_up = summary.with_line_fields(made_up).select("i", F.col("fields").alias("f"))
    assert {r["i"]: r["f"] for r in made_up.collect()} == {i: pairs(line) for i, line in enumerate(lines)}
    events = tables.indexed_events(spark, base)
    want = Counter((r["_cd"], canon(pairs(r["_raw"]))) for r in events.select("_cd", "_raw").collect())
    assert Counter((r["_cd"], canon(r["fields"])) for r in summary.raw_field_extraction(spark, base).collect()) == want
