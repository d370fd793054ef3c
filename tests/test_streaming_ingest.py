"""Streaming ingest: the sink equals the batch answer, a replayed batch keeps
its id and overwrites its own output, saved progress never moves back and tells
the next ingest where to resume, and windows follow the sizing rule."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.operators.progress import resume_points
from eventfeed.plans import ingest as I
from eventfeed.sources.fetchers import archive_fetch, service_fetch
from eventfeed.sources.sinks import batch_ids, path_exists, read_batches
from eventfeed.streaming import arrival
from eventfeed.streaming.ingest import (
    BOUNDS_SCHEMA,
    IngestLayout,
    batch_counts,
    ingested,
    progress_table,
    report_done,
    run_ingest,
    saved_progress,
    start_ingest,
    stored_windows,
)
from eventfeed.streaming.landed import run_landed_ingest, start_landed_ingest
from tests.compare import assert_same

AS_OF_TEXT = "2011-08-22T00:00:00"


def test_streaming_ingest_matches_sql(spark, sf001, odd, scratch):
    for n, base in enumerate((sf001, odd)):
        assert_same(I.streaming_ingest(spark, base, out_dir=f"{scratch}/{n}"), base, I.STREAMING_INGEST_SQL)
        layout = IngestLayout(f"{scratch}/{n}")
        counts = batch_counts(spark, layout).collect()
        assert sorted(r["batch_id"] for r in counts) == batch_ids(spark, layout.output)
        assert sum(r["events"] for r in counts) == ingested(spark, layout).count()
        refused = {r["feed"] for r in spark.read.parquet(layout.refused).collect()}
        points = resume_points(tables.feeds(spark, base), tables.feed_progress(spark, base))
        assert refused == {r["feed"] for r in points.where("status = 'corrupt'").collect()}


def landed_base(spark, source, root, files=4, progress=True):
    """A copy of the tables in which the archive lies in several files, in the order of arrival."""
    for name in ("feeds", "feed_progress"):
        spark.read.parquet(f"{source}/{name}.parquet").where(F.lit(progress or name == "feeds")).write.parquet(f"{root}/{name}.parquet")
    events = tables.indexed_events(spark, source).withColumn("_part", F.ntile(files).over(Window.orderBy(F.col("_indextime").cast("long"))))
    for part in range(1, files + 1):
        events.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{root}/indexed_events.parquet")
    return root


def test_restart_replay_is_exactly_once(spark, sf001, scratch):
    base = landed_base(spark, sf001, f"{scratch}/base")
    root = f"{scratch}/run"
    got = I.restart_replay(spark, base, out_dir=root, fail_after_batch=1, files_per_batch=1)
    layout = IngestLayout(root)
    assert path_exists(spark, f"{root}/.failed-once")  # the stop did happen
    assert_same(got, sf001, I.RESTART_REPLAY_SQL)
    ids = batch_ids(spark, layout.output)
    assert ids == [0, 1, 2, 3]
    values = saved_progress(spark, layout).orderBy("feed", "generation").collect()
    for _, rows in itertools.groupby(values, lambda r: r["feed"]):
        texts = [r["value"] for r in rows]
        assert texts == sorted(texts) and texts[-1] == AS_OF_TEXT


def test_progress_grows_with_the_archive(spark, sf001, scratch):
    # Without saved progress the feeds begin at their start, so several batches move them.
    base = landed_base(spark, sf001, f"{scratch}/base", progress=False)
    rows = I.ingest_progress_rows(spark, base, out_dir=f"{scratch}/run", fail_after_batch=2, files_per_batch=1).orderBy("feed", "generation").collect()
    for _, values in itertools.groupby(rows, lambda r: r["feed"]):
        times = [r["progress"] for r in values]
        assert len(times) > 1 and times == sorted(set(times)) and times[-1] == dt.datetime(2011, 8, 22)


def test_late_rows_arrive_once_across_restarts(spark, sf001, scratch):
    base = landed_base(spark, sf001, f"{scratch}/base", 1)
    root, path = f"{scratch}/run", f"{base}/indexed_events.parquet"
    before = I.streaming_ingest(spark, base, out_dir=root).count()
    # A file with old event times lands after all windows of that time were read.
    late = spark.read.parquet(path).where("_time < '2011-08-20'").withColumn("_cd", F.concat(F.lit("late:"), "_cd")).cache()
    readers = I.feed_targets(spark, base)[0].select("index", "resume_at")
    want = late.join(readers, "index").where("_time >= resume_at").count()
    late.coalesce(1).write.mode("append").parquet(path)
    for _ in range(2):
        after = I.streaming_ingest(spark, base, out_dir=root)
        arrived = after.where("_cd like 'late:%'")
        assert want and arrived.count() == want and after.count() == before + want


def feeds_by_task(spark, tasks=8):
    """Made-up feeds, each the output of a task whose number is its ``generation``."""
    def rows(batches):
        for batch in batches:
            yield pd.DataFrame({"feed": batch["id"].map("f{}".format), "index": "none", "search": "", "resume_at": pd.Timestamp("2011-08-21", tz="UTC"),
                                "cap": 3600, "save_progress": True, "generation": TaskContext.get().partitionId()})
    return spark.range(0, tasks, 1, tasks).mapInPandas(
        rows, "feed string, index string, search string, resume_at timestamp, cap long, save_progress boolean, generation long")


def test_no_task_computes_all_positions(spark, sf001, scratch):
    run_landed_ingest(spark, f"{sf001}/indexed_events.parquet", feeds_by_task(spark), IngestLayout(scratch))
    start = spark.read.parquet(f"{scratch}/state/batch_id=-1")
    assert sorted(r.generation for r in start.collect()) == list(range(8))
    assert len(start.inputFiles()) == 1


def test_no_task_computes_all_start_states(spark, sf001, scratch):
    run_ingest(spark, feeds_by_task(spark), IngestLayout(scratch), archive_fetch(spark, f"{sf001}/indexed_events.parquet"), "2011-08-22 00:00:00")
    start = spark.read.parquet(f"{scratch}/state/batch_id=-1")
    assert sorted(r.generation for r in start.collect()) == list(range(8))
    assert all(len(spark.read.parquet(f"{scratch}/{part}").inputFiles()) == 1 for part in ("state/batch_id=-1", "state/batch_id=0", "windows", "progress"))


def test_ingest_follows_files_until_stopped(spark, sf001, scratch):
    base = landed_base(spark, sf001, f"{scratch}/base", 2)
    layout = IngestLayout(f"{scratch}/run")
    query = start_landed_ingest(spark, f"{base}/indexed_events.parquet", I.feed_targets(spark, base)[0], layout, every="0 seconds", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    assert batch_ids(spark, layout.output) == [0, 1]
    assert sum(r["events"] for r in batch_counts(spark, layout).collect()) == ingested(spark, layout).count() > 0


def test_batch_hook(spark, sf001, scratch):
    seen: list[int] = []

    def hook(rows, batch_id):
        seen.append(batch_id)
        return I.keep_named_vendors(rows, batch_id)

    layout = I.ingest_landed(spark, sf001, "hook", I.AS_OF, scratch, transform=hook)
    assert seen == batch_ids(spark, layout.output)
    got = ingested(spark, layout)
    assert_same(got, sf001, I.BATCH_HOOK_INGEST_SQL)
    assert sum(r["events"] for r in batch_counts(spark, layout).collect()) == got.count()


def test_new_checkpoint_with_old_output_is_refused(spark, sf001, scratch):
    targets, _ = I.feed_targets(spark, sf001)
    spark.createDataFrame([], BOUNDS_SCHEMA).write.parquet(f"{IngestLayout(scratch).output}/batch_id=0")
    with pytest.raises(ValueError):
        run_ingest(spark, targets, IngestLayout(scratch), archive_fetch(spark, "unused"), I.AS_OF)
    with pytest.raises(ValueError):
        run_landed_ingest(spark, "unused", targets, IngestLayout(scratch))


def test_no_feed_to_ingest(spark, sf001, scratch):
    targets, _ = I.feed_targets(spark, sf001)
    fetch = archive_fetch(spark, tables.table_path(sf001, tables.INDEXED_EVENTS))
    run_ingest(spark, targets.limit(0), IngestLayout(scratch), fetch, I.AS_OF)
    assert ingested(spark, IngestLayout(scratch)).count() == 0


def test_progress_handover(spark, sf001, odd, scratch):
    for n, base in enumerate((sf001, odd)):
        root = f"{scratch}/{n}"
        assert_same(I.progress_handover(spark, base, out_dir=root), base, I.PROGRESS_HANDOVER_SQL)
        saved = progress_table(spark, f"{root}/progress")
        rows = saved.count()
        given = tables.feed_progress(spark, base).groupBy("feed").agg(F.max("generation").alias("old"))
        assert saved.join(given, "feed").where("generation <= old").count() == 0
        I.progress_handover(spark, base, out_dir=root)
        assert progress_table(spark, f"{root}/progress").count() == rows


def test_deferred_commit_waits_for_downstream(spark, sf001, scratch):
    got = I.deferred_commit_ingest(spark, sf001, out_dir=f"{scratch}/all")
    assert got.where((F.col("_time") < F.col("window_start")) | (F.col("_time") >= F.col("window_end"))).count() == 0
    assert_same(got.drop("window_start", "window_end"), sf001, I.STREAMING_INGEST_SQL)
    assert {r["value"] for r in saved_progress(spark, IngestLayout(f"{scratch}/all")).collect()} == {AS_OF_TEXT}

    # One window of each feed is never reported: progress stops where it starts.
    layout = IngestLayout(f"{scratch}/held")
    targets, _ = I.feed_targets(spark, sf001)
    fetch = archive_fetch(spark, tables.table_path(sf001, tables.INDEXED_EVENTS))
    run_ingest(spark, targets.withColumn("save_progress", F.lit(False)), layout, fetch, "2011-08-20 00:00:00")
    windows = stored_windows(spark, layout)
    assert windows.where("done").count() == 0
    held = windows.where("batch_id = 0").groupBy("feed").agg(F.sort_array(F.collect_set("window_start"))[5].alias("held"))
    report_done(windows.join(held, "feed").where("window_start <> held"), layout, 0)
    I.commit_done(spark, layout, spark.createDataFrame([], "feed string, generation long, value string"))
    stops = {r["feed"]: r["held"].strftime("%Y-%m-%dT%H:%M:%S") for r in held.where("held is not null").collect()}
    assert stops and {r["feed"]: r["value"] for r in saved_progress(spark, layout).collect()} == stops


def test_windows_follow_the_sizing_rule(spark, sf001, scratch):
    log = I.ingest_window_log(spark, sf001, out_dir=scratch).orderBy("feed", "window_start").collect()
    targets = {r["feed"]: r for r in I.feed_targets(spark, sf001)[0].collect()}
    assert log
    for feed, rows in itertools.groupby(log, lambda r: r["feed"]):
        rows = list(rows)
        assert rows[0]["window_start"] == targets[feed]["resume_at"]
        assert all(a["window_end"] == b["window_start"] for a, b in zip(rows, rows[1:]))
        widths = [(r["window_end"] - r["window_start"]).total_seconds() for r in rows]
        assert widths[0] <= 10 and max(widths) <= targets[feed]["cap"]


def test_stream_window_counts(spark, sf001, odd, scratch):
    for n, base in enumerate((sf001, odd)):
        assert_same(I.stream_window_counts(spark, base, out_dir=f"{scratch}/{n}"), base, I.STREAM_WINDOW_COUNTS_SQL)


def test_arrival_streams_over_several_files(spark, sf001, scratch):
    table = f"{scratch}/events.parquet"
    tables.indexed_events(spark, sf001).repartition(4).write.parquet(table)
    arrival.run_window_counts(spark, table, f"{scratch}/counts", files_per_batch=1)
    assert len(batch_ids(spark, f"{scratch}/counts/updates")) == 4
    assert_same(arrival.current_counts(spark, f"{scratch}/counts"), sf001, I.STREAM_WINDOW_COUNTS_SQL)
    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        arrival.run_dedup(spark, table, f"{scratch}/dedup", files_per_batch=2)
        assert_same(arrival.deduplicated(spark, f"{scratch}/dedup"), sf001, I.STREAM_DEDUP_INGEST_SQL)


def test_stream_dedup(spark, odd, scratch):
    assert_same(I.stream_dedup_ingest(spark, odd, out_dir=scratch), odd, I.STREAM_DEDUP_INGEST_SQL)


def test_batch_counts_and_progress_rows(spark, sf001, scratch):
    # Running past the end of the archive makes the last batches empty.
    counts = I.ingest_batch_counts(spark, sf001, as_of="2011-09-10 00:00:00", out_dir=scratch).collect()
    assert 0 in {r["events"] for r in counts}
    written = read_batches(spark, IngestLayout(scratch).output, "feed STRING").groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["events"] for r in counts if r["events"]} == {r["batch_id"]: r["count"] for r in written}


def answer(url, params, headers):
    """A stand-in for the remote service, made up for the test: one event at the start of each window."""
    assert url == "https://export.invalid/search" and params["search"].startswith("search ")
    at = params["earliest_time"][:23].replace("T", " ")
    return 200, json.dumps({"preview": False, "results": [{"_time": f"{at} +00:00", "_cd": at, "vendor_name": "Ünal"}]})


def test_remote_service_ingest(spark, scratch):
    start, end = dt.datetime(2011, 8, 10, tzinfo=dt.timezone.utc), "2011-08-10 01:00:00"
    feeds = spark.createDataFrame([("a", "main", "search index=main", start, 600, True, 4)],
                                  "feed string, index string, search string, resume_at timestamp, cap long, "
                                  "save_progress boolean, generation long")
    layout = IngestLayout(scratch)
    query, sink = start_ingest(spark, feeds, layout, service_fetch("https://export.invalid/search", transport=answer),
                               as_of=end, span_seconds=900, every="0 seconds")
    assert sink.caught_up.wait(120)
    query.stop()
    windows = {r["window_start"] for r in stored_windows(spark, layout).collect()}
    rows = ingested(spark, layout).collect()
    assert len(rows) == len(windows) and {r["_time"] for r in rows} == windows and {r["vendorName"] for r in rows} == {"Ünal"}
    newest = saved_progress(spark, layout).orderBy(F.desc("generation")).first()
    assert newest["value"] == "2011-08-10T01:00:00" and newest["generation"] > 4
