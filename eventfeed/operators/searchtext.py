"""Searches given as text, run over the event archive.

A search is a chain of commands separated by ``|``::

    search index=main vendor_name="Metro Hail" | fields vendor_name, _time | fields - _* | sort +_time | head 100

- ``search`` keeps events whose fields equal all the given values exactly;
- ``fields a, b`` keeps these fields and all internal ones (``_...``), ``fields - a, b`` drops
  them; ``*`` stands for any characters;
- ``sort +_time`` states the order that events have anyway: time, address, position;
- ``head n`` keeps the first n.

``compiled`` turns the texts of a table into steps, so that one plan runs any number of
searches: it joins events and searches where the first fields match, and applies the steps as data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfeed.functions.times import format_event_time
from eventfeed.operators.fields import pattern_regex
from eventfeed.operators.joins import join_small, small_enough
from eventfeed.operators.ordering import number_events

VALUE = r'("[^"]*"|[^\s"|]+)'
TERM = re.compile(rf'([^\s"=|]+)={VALUE}(?!\S)')
COMMAND = re.compile(r'(?:[^"|]|"[^"]*")*')
#: Values of the key field that are looked for by the scan itself.
PUSHED_VALUES = 1000
#: A filter compares fields with values and is followed by a limit, if any.
STEP = "struct<equals: array<struct<field: string, value: string>>, head: bigint>"
COMPILED = f"feed string, steps array<{STEP}>, kept array<string>, refused string"


class Refused(ValueError):
    """A command that cannot run; its text is the message."""


def commands(text: str) -> list[str]:
    """The commands of a search; a ``|`` within quotes does not separate."""
    out, at = [], 0
    while True:
        found = COMMAND.match(text, at)
        if found.end() < len(text) and text[found.end()] != "|":
            raise Refused(text[at:].strip())  # a quote without its end
        out.append(found[0].strip())
        if found.end() == len(text):
            return out
        at = found.end() + 1


def _equalities(command: str, terms: str) -> list[tuple[str, str]]:
    found = [(m[1], m[2].strip('"')) for m in TERM.finditer(terms)]
    if TERM.sub("", terms).strip():
        raise Refused(command)
    return found


def compile_search(text: str | None, columns: list[str]) -> tuple[list[dict], list[str]]:
    """The steps of a search over ``columns``, and the fields left at its end."""
    steps, kept = [{"equals": [], "head": None}], list(columns)
    for command in commands(text or ""):
        name, _, rest = command.partition(" ")
        rest = rest.strip()
        if name == "search":
            if steps[-1]["head"] is not None:
                steps.append({"equals": [], "head": None})
            # A field that is unknown, or dropped by now, matches nothing.
            steps[-1]["equals"] += [{"field": f if f in kept else "", "value": v} for f, v in _equalities(command, rest)]
        elif name == "fields" and rest.lstrip("- "):
            patterns = [pattern_regex(p.strip()) for p in rest.lstrip("-").split(",")]
            listed = {c for c in kept if any(re.fullmatch(p, c) for p in patterns)}
            kept = [c for c in kept if (c not in listed if rest.startswith("-") else c in listed or c.startswith("_"))]
        elif name == "head" and re.fullmatch("[0-9]{1,18}", rest):
            steps[-1]["head"] = min(int(rest), steps[-1]["head"] if steps[-1]["head"] is not None else int(rest))
        elif not re.fullmatch(r"sort\s+\+\s*_time", command):
            raise Refused(command)
    return steps, kept


def compiled(searches: DataFrame, columns: list[str]) -> DataFrame:
    """(feed, steps, kept, refused) of every row of ``searches`` (feed, search); ``refused`` is
    the command at fault of a search that cannot run, which has no steps."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for feed, text in zip(batch["feed"], batch["search"]):
                try:
                    rows.append((feed, *compile_search(text, columns), None))
                except Refused as fault:
                    rows.append((feed, None, None, str(fault)))
            yield pd.DataFrame(rows, columns=["feed", "steps", "kept", "refused"])

    return searches.select("feed", "search").mapInPandas(run, COMPILED)


def _matches(step: Column) -> Column:
    """Whether the event's ``values`` equal those of a step; null never does."""
    return F.coalesce(F.forall(step["equals"], lambda e: F.coalesce(
        F.try_element_at("values", e["field"]) == e["value"], F.lit(False))), F.lit(True))


def run_searches(events: DataFrame, searches: DataFrame, key: str = "index") -> DataFrame:
    """(feed, event_no, fields) of all ``searches``, a stored result of ``compiled``, over ``events``.

    Searches that name a value of the field ``key`` only meet events with it, and where all do,
    the scan reads no others.  Searches without one meet every event, as their results ask for.
    """
    wanted = F.filter(F.element_at("steps", 1)["equals"], lambda e: e["field"] == key)
    ready = searches.where("refused is null").select(
        "feed", "steps", "kept", F.try_element_at(wanted, F.lit(1))["value"].alias("key"))
    used = ready.select(F.explode(F.array_union("kept", F.flatten(F.transform("steps", lambda s: F.transform(
        s["equals"], lambda e: e["field"])))))).distinct()
    names = {r[0] for r in used.collect()}  # at most the table's columns
    columns = [c for c in events.columns if c in names]
    texts = [format_event_time("_time") if c == "_time" else F.col(f"`{c}`").cast("string") for c in columns]
    values = F.map_filter(F.map_from_arrays(F.array(*map(F.lit, columns)).cast("array<string>"),
                                            F.array(*texts).cast("array<string>")), lambda _, v: v.isNotNull())
    order = [c for c in ("_time", "_cd", "_serial") if c in events.columns]
    keyed, free = ready.where("key is not null"), ready.where("key is null").drop("key")
    keys = keyed.select("key").distinct()
    rows = events
    if free.isEmpty() and small_enough(keys, PUSHED_VALUES):
        rows = events.where(F.col(key).isin([r[0] for r in keys.collect()]))
    rows = rows.select(F.col(key).alias("key"), *order, values.alias("values"))
    met = join_small(rows, keyed, "key").drop("key")
    if not free.isEmpty():
        met = met.unionByName(rows.drop("key").join(F.broadcast(free) if small_enough(free) else free, F.lit(True)))
    most = ready.agg(F.max(F.size("steps"))).first()[0] or 1
    for i in range(1, most + 1):
        step = F.try_element_at("steps", F.lit(i))
        limited = i < most or not ready.where(step["head"].isNotNull()).isEmpty()
        met = met.where(_matches(step)).withColumn("head", step["head"])
        if i == most:
            # Numbering shuffles its rows: no field that the search drops, nor the search itself, goes along.
            fields = F.map_filter("values", lambda k, _: F.array_contains("kept", k))
            met = met.select("feed", *order, "head", fields.alias("fields"))
        met = number_events(met, ["feed"])
        if limited:
            met = met.where(F.coalesce(F.col("event_no") < F.col("head"), F.lit(True)))
        met = met if i == most else met.drop("event_no")
    return met.select("feed", "event_no", "fields")
