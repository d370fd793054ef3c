"""Window-log jobs checked against their SQL statements, plus the sizing and
lag vectors worked out by hand from the poll loop's rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventfeed.operators.windows import lag_tier, next_window_seconds
from eventfeed.plans import windowlog as W
from tests.compare import assert_same

CASES = [
    (W.fetch_throughput, W.FETCH_THROUGHPUT_SQL),
    (W.batch_event_totals, W.BATCH_EVENT_TOTALS_SQL),
    (W.replayed_windows, W.REPLAYED_WINDOWS_SQL),
    (W.window_time_arithmetic, W.WINDOW_TIME_ARITHMETIC_SQL),
    (W.feed_lag_report, W.FEED_LAG_REPORT_SQL),
    (W.next_window_sizes, W.NEXT_WINDOW_SIZES_SQL),
    (W.window_chain_audit, W.WINDOW_CHAIN_AUDIT_SQL),
    (W.window_gap_report, W.WINDOW_GAP_REPORT_SQL),
    (W.slice_windows, W.SLICE_WINDOWS_SQL),
    (W.window_log_build, W.WINDOW_LOG_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql)


def test_sizing_rule_vectors(spark):
    rows = [(10, 999, 20), (10, 3000, 17), (10, 10000, 10), (10, 15000, 5), (10, 25000, 1), (2560, 0, 3600)]
    df = spark.createDataFrame(rows, "w long, f long, expected long")
    got = df.select(next_window_seconds(F.col("w"), F.col("f"), 3600).alias("n"), "expected").collect()
    assert [r["n"] for r in got] == [r["expected"] for r in got]


def test_lag_tier_vectors(spark):
    cases = {-5: -5, 300: 300, 301: 300, 900: 300, 901: 600, 1800: 600, 1801: 900, 3600: 900, 3601: 3600}
    df = spark.createDataFrame([(k,) for k in cases], "lag long")
    got = {r["lag"]: r["tier"] for r in df.select("lag", lag_tier(F.col("lag")).alias("tier")).collect()}
    assert got == cases


def test_slices_tile_the_range(spark, sf001):
    windows = W.slice_windows(spark, sf001).collect()
    by_feed: dict[str, list] = {}
    for r in windows:
        by_feed.setdefault(r["feed"], []).append(r)
    for rows in by_feed.values():
        rows.sort(key=lambda r: r["window_no"])
        assert [r["window_no"] for r in rows] == list(range(len(rows)))
        for a, b in zip(rows, rows[1:]):
            assert a["window_end"] == b["window_start"]
        assert all(r["window_end"] > r["window_start"] for r in rows)
