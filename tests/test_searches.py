"""Searches given as text: what compiles, and what they find against plain Python."""

import datetime as dt
import re

import pytest

from eventfeed import tables
from eventfeed.operators.searchtext import Refused, commands, compile_search, compiled, run_searches
from eventfeed.plans.searches import configured_search_export
from eventfeed.sources.sinks import stored
from tests.compare import shuffled_columns, sql_rows

COLUMNS = ["_cd", "index", "_time", "_serial", "host", "note"]


def test_commands_are_separated_outside_quotes():
    assert commands('search a="x | y" | head 5') == ['search a="x | y"', "head 5"]
    assert commands("") == [""]
    with pytest.raises(Refused, match='search a="x'):
        commands('head 1 | search a="x | y')


def test_fields_and_limits():
    steps, kept = compile_search('search index=a host="b c" | fields ho*,  unknown | head 9 | head 3 | search note=x | fields - _c*, _t*', COLUMNS)
    assert kept == ["_serial", "host"]
    assert steps == [{"equals": [{"field": "index", "value": "a"}, {"field": "host", "value": "b c"}], "head": 3},
                     {"equals": [{"field": "", "value": "x"}], "head": None}]


@pytest.mark.parametrize("text, fault", [
    ("stats count", "stats count"), ("search index=a | sort -_time", "sort -_time"), ("search index=a |", ""), ("search a OR b", "search a OR b"),
    ("head", "head"), ("head -1", "head -1"), ("fields", "fields"), ('search a="b"c', 'search a="b"c'), (None, ""), ("fields -", "fields -")])
def test_other_commands_are_refused(text, fault):
    with pytest.raises(Refused, match=f"^{re.escape(fault)}$"):
        compile_search(text, COLUMNS)


def test_results(spark, scratch):
    at = dt.datetime(2011, 8, 8, 1, tzinfo=dt.timezone.utc)
    rows = [(f"{i % 7}:1", "ab"[i % 2], at + dt.timedelta(seconds=i // 5, milliseconds=5), str(i), None if i % 3 else f"h{i % 4}", "n | 1") for i in range(60)]
    rows += rows[:1]
    events = spark.createDataFrame(rows, "_cd string, index string, _time timestamp, _serial string, host string, note string")
    texts = {"all": "search", "a": "search index=a | fields - _*", "limit": 'search note="n | 1" | head 20 | search index=b host=h3 | head 2',
             "null": "search host=null", "none": "search index=a | bogus", "time": 'search _time="2011-08-08 01:00:00.005 +00:00" | fields _time | fields - _cd, _serial'}
    searches = stored(compiled(spark.createDataFrame(list(texts.items()), "feed string, search string"), events.columns), f"{scratch}/searches")
    got = {}
    for r in run_searches(events, searches).orderBy("feed", "event_no").collect():
        got.setdefault(r.feed, []).append(r.fields)
        assert r.event_no == len(got[r.feed]) - 1
    order = sorted(rows, key=lambda r: (r[2], r[0], int(r[3])))
    texts_of = [{k: v for k, v in {"_cd": r[0], "index": r[1], "_time": f"{r[2]:%Y-%m-%d %H:%M:%S}.005 +00:00", "_serial": r[3], "host": r[4], "note": r[5]}.items()
                 if v is not None} for r in order]
    assert got["all"] == texts_of
    assert got["a"] == [{k: v for k, v in t.items() if k[0] != "_"} for t in texts_of if t["index"] == "a"]
    assert got.get("limit", []) == [t for t in texts_of[:20] if t["index"] == "b" and t.get("host") == "h3"][:2]
    assert [t["_time"] for t in got["time"]] == ["2011-08-08 01:00:00.005 +00:00"] * 6 and all(len(t) == 1 for t in got["time"])
    assert set(got) <= {"all", "a", "limit", "time"}


def test_configured_searches(spark, sf001, odd):
    for base in (sf001, odd):
        found = configured_search_export(spark, base)
        _, want = sql_rows(base, """
            SELECT f.feed, count(*), count(DISTINCT e._cd) FROM feeds f JOIN indexed_events e ON contains(f.search || ' ', 'index=' || e."index" || ' ')
              AND (NOT contains(f.search, 'sourcetype=') OR contains(f.search || ' ', 'sourcetype=' || e.sourcetype || ' ')) GROUP BY 1""")
        assert sorted((r.feed, r["count"]) for r in found.groupBy("feed").count().collect()) == sorted((f, n) for f, n, _ in want)
        assert found.select("feed", "event_no").distinct().count() == sum(n for _, n, _ in want)


def test_the_scan_reads_only_the_searched_indexes(spark, sf001, scratch):
    events = tables.indexed_events(spark, sf001)
    searches = stored(compiled(spark.createDataFrame([("f", "search index=main | fields host | fields - _*")], "feed string, search string"),
                               events.columns), f"{scratch}/searches")
    plan = run_searches(events, searches)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(index,main)" in plan and "_raw" not in plan


def test_numbering_shuffles_only_what_the_searches_leave(spark, scratch):
    columns = "_cd string, index string, _time timestamp, _serial string, host string"
    at = dt.datetime(2011, 8, 8, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([("1:2", "a", at, "0", None), ("1:1", "a", at, "1", "h"), ("1:1", "b", at, "2", "h")], columns)
    texts = [("host", "search index=a | fields host | fields - _*"), ("two", "search host=h | fields index | fields - _* | head 1")]
    searches = stored(compiled(spark.createDataFrame(texts, "feed string, search string"), events.columns), f"{scratch}/searches")
    found = run_searches(events, searches)
    assert sorted(map(tuple, found.collect())) == [("host", 0, {"host": "h"}), ("host", 1, {}), ("two", 0, {"index": "a"})]
    carried = {c for shuffle in shuffled_columns(found) for c in shuffle}
    assert "fields" in carried and not carried & {"values", "steps", "kept"}
