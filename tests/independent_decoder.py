"""An independent, single-machine decoder for export responses, used only
to check the Spark decoders on small test tables."""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET

_EDGE_SPACE = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")


def _render(values: list[str]) -> str:
    if len(values) == 1:
        return values[0]
    return json.dumps(values, ensure_ascii=False, separators=(",", ":"))


def decode_json(body: str) -> list[dict[str, str]] | None:
    text = _EDGE_SPACE.sub("", body)
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
        return None
    events = []
    for item in doc["results"]:
        if not isinstance(item, dict):
            return None
        event = {}
        for key, value in item.items():
            if isinstance(value, str):
                event[key] = value
            elif isinstance(value, list) and all(isinstance(v, str) for v in value):
                event[key] = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
            else:
                return None
        events.append(event)
    return events


def decode_xml(body: str) -> list[dict[str, str]] | None:
    text = _EDGE_SPACE.sub("", body)
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    if root.tag != "results":
        return None
    events = []
    for result in root.findall("result"):
        values: dict[str, list[str]] = {}
        for f in result.findall("field"):
            name = f.get("name")
            vs = [v.text or "" for v in f.findall("v")]
            if name is None or not vs:
                return None
            values.setdefault(name, []).extend(vs)
        events.append({k: _render(v) for k, v in values.items()})
    return events


def decode(mode: str, body: str | None) -> list[dict[str, str]] | None:
    if body is None:
        return None
    if mode.lower() == "json":
        return decode_json(body)
    if mode.lower() == "xml":
        return decode_xml(body)
    return None


def body_events(body):
    events = []
    for line in filter(None, (part.strip() for part in (body or "x").split("\n"))):
        try:
            results = json.loads(line)["results"]
        except (ValueError, KeyError, TypeError):
            return None
        for event in results:
            if not all(isinstance(v, str) or isinstance(v, list) and all(isinstance(x, str) for x in v) for v in event.values()):
                return None
            events.append({k: v if isinstance(v, str) else json.dumps(v, ensure_ascii=False, separators=(",", ":"))
                           for k, v in event.items()})
    return events
