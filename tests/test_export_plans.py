"""Exports: results match SQL, and a range is the union of its parts."""

from __future__ import annotations

from collections import Counter

from eventfeed.plans import export as E
from tests.compare import assert_same, canon


def rows(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def test_export_scan_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(E.export_scan(spark, base), base, E.EXPORT_SCAN_SQL)


def test_export_range_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(E.export_range(spark, base), base, E.EXPORT_RANGE_SQL)


def test_range_is_union_of_its_parts(spark, sf001):
    cut = "2011-08-11 17:03:21"
    parts = rows(E.export_range(spark, sf001, latest=cut)) + rows(E.export_range(spark, sf001, earliest=cut))
    assert rows(E.export_range(spark, sf001)) == parts
