"""Archive jobs checked against their SQL statements on two data sets: a
regular scale and a small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from eventfeed.plans import archive as A
from tests.compare import assert_same, canon, sql_rows

CASES = [
    (A.search_filter, A.SEARCH_FILTER_SQL),
    (A.search_projection, A.SEARCH_PROJECTION_SQL),
    (A.events_in_time_order, A.EVENTS_IN_TIME_ORDER_SQL),
    (A.first_events, A.FIRST_EVENTS_SQL),
    (A.wildcard_field_drop, A.WILDCARD_FIELD_DROP_SQL),
    (A.typed_projection, A.TYPED_PROJECTION_SQL),
    (A.time_text_rendering, A.TIME_TEXT_RENDERING_SQL),
    (A.event_numbering, A.EVENT_NUMBERING_SQL),
    (A.first_events_per_window, A.FIRST_EVENTS_PER_WINDOW_SQL),
    (A.event_dedup, A.EVENT_DEDUP_SQL),
    (A.clock_skew_events, A.CLOCK_SKEW_EVENTS_SQL),
    (A.assign_event_windows, A.ASSIGN_EVENT_WINDOWS_SQL),
    (A.one_off_export, A.ONE_OFF_EXPORT_SQL),
    (A.partitioned_event_archive, A.PARTITIONED_EVENT_ARCHIVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("job,sql", [(A.events_in_time_order, A.EVENTS_IN_TIME_ORDER_SQL),
                                     (A.first_events, A.FIRST_EVENTS_SQL)],
                         ids=["events_in_time_order", "first_events"])
def test_sorted_jobs_keep_their_order(spark, sf001, odd, job, sql):
    # Ties in the full order are identical rows after projection, so the
    # sequences must match exactly, not only as multisets.
    for base in (sf001, odd):
        got = [tuple(canon(v) for v in r) for r in job(spark, base).collect()]
        _, rows = sql_rows(base, sql)
        assert got == [tuple(canon(v) for v in r) for r in rows]
