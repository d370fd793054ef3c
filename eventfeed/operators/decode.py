"""Decoding export responses into events, as column expressions.

An export response holds one result set of events.  Two envelopes are
understood:

- JSON: ``{"results": [{field: value, ...}, ...]}`` where a value is a
  string or an array of strings; other top-level members are ignored;
- XML: ``<results><result><field name="k"><v>value</v>...</field>...
  </result>...</results>`` with one ``<v>`` per value.

Each decoder yields an ``array<map<string,string>>`` per response (one map
per event, in response order) and a validity flag.  A single-valued field
keeps its text exactly; a multi-valued field becomes compact JSON text such
as ``["x","y"]``, the same in both envelopes.  Bodies are trimmed of
surrounding white space first.  A body that is not a complete document in
its envelope (a cut-off response, most often) is reported invalid and
yields no events.

``flatten_results`` then turns responses into one row per event with its
0-based position ``seq``, keeping repeated events; ``concat_results`` joins
event frames end to end (UNION ALL by name).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENTS = "events"
VALID = "decoded"

# Text that closes the array in which JSON bodies are parsed.
_END = "eventfeed_end"
_JSON_SETS = f"array<struct<results: array<map<string, variant>>, {_END}: string>>"
_TEXT_VALUES = ("STRING", "ARRAY<STRING>", "ARRAY<VOID>")


def trimmed(c: Column) -> Column:
    """The body without surrounding white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_json_sets(documents: Column) -> Column:
    """The ``results`` of each of an array of trimmed JSON texts; null unless
    every text is exactly one JSON document.

    The parser stops after the first complete value and ignores the rest, so
    the texts are parsed inside one array, followed by a closing object: text
    after a document breaks the array or adds elements.
    """
    body = F.concat(F.lit("["), F.concat_ws(",", documents), F.lit(f',{{"{_END}":"1"}}]'))
    sets = F.from_json(body, _JSON_SETS)
    whole = (F.size(sets) == F.size(documents) + 1) & (F.element_at(sets, -1)[_END] == "1")
    return F.when(whole, F.transform(F.slice(sets, 1, F.size(documents)), lambda s: s["results"]))


def json_results_valid(results: Column) -> Column:
    """Whether ``results`` is an array of objects whose members are strings or
    arrays of strings.  Every value is checked by itself, so a field may hold one
    value in one event and several in the next."""
    def text(value: Column) -> Column:
        return F.schema_of_variant(value).isin(*_TEXT_VALUES) & F.coalesce(
            F.forall(F.try_variant_get(value, "$", "array<string>"), lambda v: v.isNotNull()), F.lit(True))

    return F.coalesce(F.forall(results, lambda event: F.coalesce(F.forall(F.map_values(event), text), F.lit(False))),
                      F.lit(False))


def json_events(results: Column) -> Column:
    """The events of valid ``results``: a string as it is, an array as compact JSON text."""
    return F.transform(results, lambda event: F.transform_values(
        event, lambda _, value: F.try_variant_get(value, "$", "string")))


XML_SCHEMA = "result array<struct<field: array<struct<_name: string, v: array<string>>>>>"
_FIELD_TYPE = "struct<_name: string, v: array<string>>"
_RESULT_TYPE = f"struct<field: array<{_FIELD_TYPE}>>"
# A text that never occurs in a body, so that empty <v></v> stays an empty string.
_NO_NULL_TEXT = "\u0000\u0001no-null\u0001\u0000"


def parse_xml_body(body: Column) -> Column:
    """A trimmed XML body parsed into result/field/v structs.

    The body is parsed inside an outer element, where a second root element or
    text beside the root becomes visible.  Spark's XML reader reports a malformed
    document through the ``_corrupt`` field.
    """
    content = F.regexp_replace(body, r"^<\?xml[^>]*\?>\s*", "")
    return F.from_xml(
        F.concat(F.lit("<body>"), content, F.lit("</body>")),
        f"results array<struct<{XML_SCHEMA.replace(' ', ': ', 1)}>>, _text string, _corrupt string", {
            "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "ignoreSurroundingSpaces": "false",
            "nullValue": _NO_NULL_TEXT, "attributePrefix": "_", "valueTag": "_text"})


def _results(doc: Column) -> Column:
    return F.coalesce(doc["results"][0]["result"], F.array().cast(f"array<{_RESULT_TYPE}>"))


def _fields(result: Column) -> Column:
    return F.coalesce(result["field"], F.array().cast(f"array<{_FIELD_TYPE}>"))


def xml_valid(body: Column, doc: Column) -> Column:
    """Whether a parsed XML body is a complete response in the XML envelope: one
    ``results`` element and nothing beside it, well-formed, every field named and valued."""
    fields_ok = F.forall(_results(doc), lambda r: F.forall(
        _fields(r), lambda f: f["_name"].isNotNull() & (F.size(F.coalesce(f["v"], F.array().cast("array<string>"))) > 0)))
    root_ok = body.rlike(r"(?s)^(<\?xml[^>]*\?>\s*)?<results(\s[^>]*)?(/>$|>.*</results\s*>$)")
    alone = (F.size(doc["results"]) == 1) & (F.trim(F.coalesce(doc["_text"], F.lit(""))) == "")
    return F.coalesce(root_ok & doc["_corrupt"].isNull() & alone & fields_ok, F.lit(False))


def xml_events(doc: Column) -> Column:
    """The events of a parsed XML body."""
    return F.transform(_results(doc), lambda r: _fields_to_map(_fields(r)))


def _names(fields: Column) -> Column:
    return F.array_compact(F.array_distinct(F.transform(fields, lambda f: f["_name"])))


def _values_of(fields: Column, name: Column) -> Column:
    return F.flatten(F.transform(F.filter(fields, lambda f: f["_name"] == name), lambda f: f["v"]))


def _fields_to_map(fields: Column) -> Column:
    """``<field name><v>..</v></field>`` entries as a map; a repeated field name
    merges its values, several values become JSON text."""
    def render(vs: Column) -> Column:
        return F.when(F.size(vs) == 1, vs[0]).otherwise(F.to_json(vs))

    return F.map_from_arrays(_names(fields), F.transform(_names(fields), lambda n: render(_values_of(fields, n))))


def json_lists(results: Column) -> Column:
    """For each event, the names of the fields that hold an array."""
    return F.transform(results, lambda event: F.map_keys(F.map_filter(
        event, lambda _, value: F.schema_of_variant(value).startswith("ARRAY"))))


def xml_lists(doc: Column) -> Column:
    """For each event, the names of the fields that hold several values."""
    return F.transform(_results(doc), lambda r: F.filter(
        _names(_fields(r)), lambda n: F.size(_values_of(_fields(r), n)) > 1))


def decode_json(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``events`` and ``decoded`` for a column of JSON response bodies."""
    return decode_by_mode(df.withColumn("__mode", F.lit("json")), column, "__mode").drop("__mode")


def decode_xml(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``events`` and ``decoded`` for a column of XML response bodies."""
    return decode_by_mode(df.withColumn("__mode", F.lit("xml")), column, "__mode").drop("__mode")


def decode_by_mode(df: DataFrame, column: str = "payload", mode_column: str = "output_mode",
                   lists: bool = False) -> DataFrame:
    """Decode each body by its output mode (``json`` or ``xml``).

    ``decoded`` is null for a null body, else whether the body decoded;
    ``events`` is null unless it did.  Each body is parsed once, by the
    parser of its own mode.  With ``lists``, a column of that name tells for each event which
    fields are multi-valued, as their JSON text alone could also be a single value.
    """
    mode = F.lower(F.col(mode_column))
    staged = (df.withColumn("__body", trimmed(F.col(column)))
              .withColumn("__jdoc", F.when(mode == "json", parse_json_sets(F.array("__body"))[0]))
              .withColumn("__xdoc", F.when(mode == "xml", parse_xml_body(F.col("__body")))))
    body, jdoc, xdoc = F.col("__body"), F.col("__jdoc"), F.col("__xdoc")
    valid = (F.when(F.col(column).isNull(), F.lit(None))
             .when(mode == "json", json_results_valid(jdoc))
             .when(mode == "xml", xml_valid(body, xdoc))
             .otherwise(F.lit(False)))
    events = F.when(mode == "json", json_events(jdoc)).when(mode == "xml", xml_events(xdoc))
    # The pair comes out of a generator: later filters on ``decoded`` or
    # ``events`` cannot be pushed below it, so each body is parsed exactly
    # once, after any repartitioning of the input.
    pair = F.struct(valid.alias(VALID), events.alias("__events"), *(
        [F.when(mode == "json", json_lists(jdoc)).when(mode == "xml", xml_lists(xdoc)).alias("lists")] if lists else []))
    out = staged.select(*df.columns, F.inline_outer(F.array(pair)))
    return out.withColumn(EVENTS, F.when(F.col(VALID), F.col("__events"))).drop("__events")


def flatten_results(df: DataFrame, events: str = EVENTS, seq: str = "seq", fields: str = "fields") -> DataFrame:
    """One row per event with its 0-based position in the result set; repeats kept,
    empty or undecodable result sets give no rows."""
    rest = [c for c in df.columns if c not in (events, VALID)]
    # posexplode_outer plus a filter on the generated position: a plain
    # posexplode lets the optimizer infer ``size(events) > 0`` and push that
    # filter, with the whole decoding expression, below earlier shuffles.
    exploded = df.select(*rest, F.posexplode_outer(events).alias(seq, fields))
    return exploded.where(F.col(seq).isNotNull()).withColumn(seq, F.col(seq).cast("bigint"))


def concat_results(*frames: DataFrame) -> DataFrame:
    """Event frames end to end, keeping duplicates; missing columns read as null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
