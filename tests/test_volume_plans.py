"""Volume and repeat statistics: exact ones against SQL, approximate ones
against exact values computed by brute force."""

from __future__ import annotations

import bisect

import pytest

from eventfeed.plans import volume as V
from tests.compare import assert_same, sql_rows

CASES = [
    (V.hourly_index_volume, V.HOURLY_INDEX_VOLUME_SQL),
    (V.arrival_batch_counts, V.ARRIVAL_BATCH_COUNTS_SQL),
    (V.duplicate_event_report, V.DUPLICATE_EVENT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql)


def test_arrival_counts_sum_to_rows(spark, sf001):
    total = V.arrival_batch_counts(spark, sf001).agg({"events": "sum"}).first()[0]
    _, rows = sql_rows(sf001, "SELECT count(*) FROM indexed_events")
    assert total == rows[0][0]


def test_delay_quantiles_within_rank_tolerance(spark, sf001, odd):
    for base in (sf001, odd):
        got = {r["index"]: r for r in V.index_delay_quantiles(spark, base).collect()}
        _, rows = sql_rows(base, """
            SELECT "index", CAST(_indextime AS DOUBLE) - epoch_us(_time) / 1e6 AS d FROM indexed_events""")
        delays: dict[str, list[float]] = {}
        for index, d in rows:
            delays.setdefault(index, []).append(d)
        assert set(got) == set(delays)
        for index, values in delays.items():
            values.sort()
            n = len(values)
            row = got[index]
            assert row["events"] == n
            assert row["max_delay"] == pytest.approx(values[-1])
            for q, name in zip(V.DELAY_QUANTILES, ("p50", "p90", "p99", "p999")):
                v = row[name]
                at_most = bisect.bisect_right(values, v + 1e-9)
                below = bisect.bisect_left(values, v - 1e-9)
                assert at_most >= (q - 0.01) * n, (index, name)
                assert below <= (q + 0.01) * n, (index, name)
                assert any(abs(x - v) < 1e-6 for x in values[max(0, below - 1):at_most + 1])


def test_approx_distinct_within_tolerance(spark, sf001, odd):
    for base in (sf001, odd):
        got = {(r["index"], r["hour_start"].replace(tzinfo=None)): r for r in
               V.approx_distinct_events_per_hour(spark, base).collect()}
        _, rows = sql_rows(base, """
            SELECT "index", CAST(date_trunc('hour', _time) AS TIMESTAMP), count(*), count(DISTINCT _cd)
            FROM indexed_events GROUP BY ALL""")
        assert len(got) == len(rows)
        within2 = 0
        for index, hour, n, exact in rows:
            row = got[(index, hour)]
            assert row["rows"] == n
            assert row["approx_distinct"] <= n
            err = abs(row["approx_distinct"] - exact) / exact
            assert err <= 0.05
            within2 += err <= 0.02
        assert within2 >= 0.95 * len(rows)
