"""Inferred column types against plain Python."""

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET

import pytest

from eventfeed.plans import schemas


def multi_valued(mode, body):
    """Per event, the names of the fields with an array or several values."""
    if mode == "json":
        return [{k for k, v in event.items() if isinstance(v, list)} for event in json.loads(body)["results"]]
    return [{f.get("name") for f in result.findall("field") if len(f.findall("v")) > 1}
            for result in ET.fromstring(body.strip()).findall("result")]


def kind_of(values):
    def whole(v):
        return re.fullmatch("[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63

    def time(v):
        if not re.fullmatch(r"[0-9-]{10} [0-9:]{8}(\.[0-9]{3})?( [+-][0-9]{2}:[0-9]{2})?", v):
            return False
        try:
            return dt.datetime.fromisoformat(v.replace(" +", "+").replace(" -", "-"))
        except ValueError:
            return False

    values = [v for v in values if v != ""]
    for kind, fits in (("BIGINT", whole), ("DOUBLE", lambda v: re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v)),
                       ("TIMESTAMP", time)):
        if values and all(map(fits, values)):
            return kind
    return "STRING"


def test_each_type(spark, scratch):
    # Values made up for the test: one field for each case.
    events = [{"n": "1", "N": "x", "big": "9223372036854775808", "f": "1e3", "t": "2011-08-08 10:00:00.123 +02:00", "day": "2011-02-30 00:00:00",
               "tag": ["a", "b"], "text": '["a","b"]', "space": " 2", "line": "2\n", "none": ""},
              {"n": "", "f": "-2", "t": "2011-08-08 10:00:00", "tag": "c"}, {"n": "+5", "tag": ""}]
    spark.createDataFrame([(1, "json", json.dumps({"results": events}))], "payload_id long, output_mode string, payload string").write.parquet(
        f"{scratch}/export_payloads.parquet")
    got = {r.field: r.type for r in schemas.event_schema_inference(spark, scratch, f"{scratch}/typed").collect()}
    assert got == {"n": "BIGINT", "N": "STRING", "big": "DOUBLE", "f": "DOUBLE", "t": "TIMESTAMP", "day": "STRING", "tag": "ARRAY<STRING>",
                   "text": "STRING", "space": "STRING", "line": "STRING", "none": "STRING"}
    rows = spark.read.parquet(f"{scratch}/typed/events").orderBy("seq").collect()
    assert [r["n_2"] for r in rows] == [1, None, 5] and [r["tag"] for r in rows] == [["a", "b"], ["c"], None]
    assert rows[0]["t"] == dt.datetime(2011, 8, 8, 8, 0, 0, 123000) and rows[0]["text"] == '["a","b"]' and rows[0]["none"] == ""
