"""Which export responses decode, and to what: single and multiple values, odd
names, further members, large bodies, and text beside the document."""

from __future__ import annotations

import json

import pytest

from eventfeed.operators.decode import decode_by_mode

LARGE = json.dumps({"results": [{"text": "x" * 1000, "n": str(i)} for i in range(20_000)]})

JSON_CASES = [
    ('{"results":[{"tag":"a"},{"tag":["a","b"]}]}', [{"tag": "a"}, {"tag": '["a","b"]'}]),
    ('{"results":[{"tag::host":"a, b","none":[]}]}', [{"tag::host": "a, b", "none": "[]"}]),
    ('{"preview":false,"results":[{"é":"ü"}],"messages":{"n":1}}', [{"é": "ü"}]),
    (' \n{"results":[{}]}\n', [{}]),
    ('{"results":[]}', []),
    (LARGE, json.loads(LARGE)["results"]),
    *[(body, None) for body in (
        '{"results":[]} {"results":[]}', '{"results":[]}, {"results":[]}', '{"results":[]} x', '{"results":[{"a":1}]}',
        '{"results":[{"a":null}]}', '{"results":[{"a":{"b":"c"}}]}', '{"results":[{"a":["b",null]}]}',
        '{"results":[{"a":["b",1]}]}', '{"results":[{"a":"b"', '{"results":{}}', '{"results":null}', '{"x":1}', "[]", "")],
]
FIELD = '<result><field name="k"><v>{}</v></field></result>'
XML_CASES = [
    (f"<results>{FIELD.format('a &amp; b ')}</results>", [{"k": "a & b "}]),
    ('<results><result><field name="k"><v>1</v><v></v></field></result></results>', [{"k": '["1",""]'}]),
    ('<?xml version="1.0"?>\n<results preview="0"><result/></results>', [{}]),
    ("<results/>", []),
    *[(body, None) for body in (
        "<results></results><results></results>", "<results></results>text", "text<results></results>",
        "<results></results><other/>", "<results></results><b></b><results></results>", "<results><result>", "<x></x>",
        "<results><result><field><v>a</v></field></result></results>",
        '<results><result><field name="k"></field></result></results>')],
]


@pytest.mark.parametrize("mode, cases", [("json", JSON_CASES), ("xml", XML_CASES)])
def test_bodies(spark, mode, cases):
    rows = [(i, mode, body) for i, (body, _) in enumerate(cases)] + [(-1, mode, None)]
    decoded = decode_by_mode(spark.createDataFrame(rows, "id int, output_mode string, payload string"))
    got = {r["id"]: (r["decoded"], r["events"]) for r in decoded.collect()}
    assert got.pop(-1) == (None, None)
    for i, (body, events) in enumerate(cases):
        assert got[i] == (events is not None, events), body[:100]
