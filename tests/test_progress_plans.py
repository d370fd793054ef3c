"""Progress jobs against SQL statements, the resume cases worked out from the
store's read rules, and a step-by-step walk for the commit frontier."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventfeed.operators import progress as OP
from eventfeed.plans import progress as P
from eventfeed.sources.sinks import replace_keys
from tests.compare import assert_same, sql_rows

CASES = [
    (P.progress_value_parse, P.PROGRESS_VALUE_PARSE_SQL),
    (P.last_good_progress, P.LAST_GOOD_PROGRESS_SQL),
    (P.resume_points, P.RESUME_POINTS_SQL),
    (P.progress_regressions, P.PROGRESS_REGRESSIONS_SQL),
    (P.progress_table_compaction, P.PROGRESS_TABLE_COMPACTION_SQL),
    (P.orphan_progress, P.ORPHAN_PROGRESS_SQL),
    (P.progress_commit_rows, P.PROGRESS_COMMIT_ROWS_SQL),
    (P.commit_frontier, P.COMMIT_FRONTIER_SQL),
    (P.pending_backlog, P.PENDING_BACKLOG_SQL),
    (P.progress_ahead_of_log, P.PROGRESS_AHEAD_OF_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql)


def test_bad_bound_text_is_rejected(spark):
    values = ["2011-08-10T11:59:10", "2011-02-30T10:00:00", "2011-08-10T11:59:10.000", "2011-08-10T11:59:10Z",
              " 2011-08-10T11:59:10", "2011-08-10 11:59:10", "2011-08-10T11:59", "junk", "", None]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], P.PROGRESS_SCHEMA)
    got = [r["valid"] for r in OP.parsed_values(df).orderBy("generation").collect()]
    assert got == [True] + [False] * (len(values) - 1)


def test_resume_cases(spark):
    start = dt.datetime(2011, 8, 10, 11, 59, tzinfo=dt.timezone.utc)
    # (feed, previous value, newest value) -> (status, resume time as HH:MM:SS or None)
    cases = {
        "no_rows": (None, None, "none", "11:59:00"),
        "current": ("2011-08-10T11:59:10", "2011-08-10T11:59:30", "current", "11:59:30"),
        "older": (None, "2011-08-10T11:00:00", "current", "11:59:00"),
        "fallback": ("2011-08-10T11:59:10", "junk", "fallback", "11:59:10"),
        "both_bad": ("junk", None, "corrupt", None),
        "single_bad": (None, "junk", "corrupt", None),
    }
    feeds = spark.createDataFrame([(f, start) for f in cases], "feed string, start_time timestamp")
    rows = []
    for feed, (prev, new, _, _) in cases.items():
        if feed == "no_rows":
            continue
        if prev is not None or feed == "both_bad":
            rows.append((feed, 1, prev))
        rows.append((feed, 2, new))
    progress = spark.createDataFrame(rows, P.PROGRESS_SCHEMA)
    got = {r["feed"]: r for r in OP.resume_points(feeds, progress).collect()}
    for feed, (_, _, status, resume) in cases.items():
        assert got[feed]["status"] == status, feed
        at = got[feed]["resume_at"]
        assert (at.strftime("%H:%M:%S") if at else None) == resume, feed


def _walk(windows):
    windows = sorted(windows)
    frontier, done_count = None, 0
    for i, (start, end, done) in enumerate(windows):
        if not done or (i > 0 and start > frontier):
            break
        frontier = end if frontier is None else max(frontier, end)
        done_count += 1
    return frontier, done_count


def test_frontier_matches_walk(spark, sf001, odd):
    for base in (sf001, odd):
        _, rows = sql_rows(base, """
            SELECT feed, window_start, window_end, bool_or(done) FROM window_log
            WHERE window_end > window_start GROUP BY ALL""")
        per_feed: dict[str, list] = {}
        for feed, s, e, d in rows:
            per_feed.setdefault(feed, []).append((s.replace(tzinfo=None), e.replace(tzinfo=None), d))
        got = {r["feed"]: (r["frontier"], r["windows_done"]) for r in P.commit_frontier(spark, base).collect()}
        for feed, windows in per_feed.items():
            frontier, n = _walk(windows)
            assert got[feed][1] == n, feed
            assert (got[feed][0] == frontier) if frontier else got[feed][0] is None, feed


def test_frontier_example(spark):
    def t(s):
        return dt.datetime(2011, 8, 10, 0, 0, s, tzinfo=dt.timezone.utc)
    rows = [("a", t(0), t(10), True), ("a", t(10), t(20), True), ("a", t(20), t(30), False), ("a", t(30), t(40), True),
            ("b", t(0), t(10), True), ("b", t(10), t(20), True), ("b", t(30), t(40), True),
            ("c", t(0), t(10), False), ("c", t(10), t(20), True)]
    df = spark.createDataFrame(rows, "feed string, window_start timestamp, window_end timestamp, done boolean")
    got = {r["feed"]: (r["frontier"], r["windows_done"]) for r in OP.frontier(df).collect()}
    assert got["a"] == (t(20).replace(tzinfo=None), 2)
    assert got["b"] == (t(20).replace(tzinfo=None), 2)
    assert got["c"] == (None, 0)


def test_frontier_commit_only_moves_forward(spark, sf001):
    commits = P.frontier_commits(spark, sf001, P.frontier_points(spark, sf001))
    current = OP.last_good(spark.read.parquet(f"{sf001}/feed_progress.parquet"))
    joined = commits.join(current.select("feed", "progress"), "feed", "left").withColumn(
        "t", F.to_timestamp("value", "yyyy-MM-dd'T'HH:mm:ss"))
    assert joined.where(F.col("progress").isNotNull() & (F.col("t") <= F.col("progress"))).count() == 0


def test_a_replayed_batch_rewrites_its_progress(spark, scratch):
    schema = "feed string, generation long, value string"
    replace_keys(spark.createDataFrame([("a", 1, "x"), ("a", 2, "y")], schema), scratch, ["feed", "generation"], schema)
    got = replace_keys(spark.createDataFrame([("a", 2, "z"), ("b", 1, "x")], schema), scratch, ["feed", "generation"], schema)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, "x"), ("a", 2, "z"), ("b", 1, "x")]
