"""Column types for the text fields that exported events carry, and the events as a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.operators.decode import EVENTS, VALID, decode_by_mode
from eventfeed.session import new_run_dir, use_utc
from eventfeed.sources.sinks import stored
from eventfeed.tables import spread

LIST = "ARRAY<STRING>"
_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?( [+-]\d{2}:\d{2})?\z"


def _typed(value: Column) -> dict[str, Column]:
    """``value`` as each type that a text can have, the strictest first; null where it does not fit."""
    def fitting(pattern: str, text: Column, kind: str) -> Column:
        return F.when(value.rlike(pattern), text.try_cast(kind))

    return {"BIGINT": fitting(r"^[+-]?[0-9]+\z", value, "bigint"),
            "DOUBLE": fitting(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z", value, "double"),
            "TIMESTAMP": fitting(_TIME, F.regexp_replace(value, " ([+-])", "$1"), "timestamp"),
            "STRING": value}


def listed_events(spark: SparkSession, base: str) -> DataFrame:
    """All decoded events as (payload_id, seq, fields, lists); ``lists`` names the multi-valued fields."""
    use_utc(spark)
    decoded = decode_by_mode(spread(tables.export_payloads(spark, base)), lists=True).where(F.col(VALID))
    return decoded.select("payload_id", F.posexplode(F.arrays_zip(EVENTS, "lists")).alias("seq", "event")).select(
        "payload_id", F.col("seq").cast("bigint").alias("seq"), F.col(f"event.{EVENTS}").alias("fields"), "event.lists")


def inferred_types(events: DataFrame) -> DataFrame:
    """(field, type, events, empty) for every field name of ``events`` (fields, lists).

    A field that is multi-valued in any event is a list of texts.  Others have the strictest
    type that all their values fit; empty values fit any.
    """
    values = events.select("lists", F.explode("fields").alias("field", "value")).select(
        "field", "value", F.array_contains("lists", F.col("field")).alias("listed"))
    filled = F.when(F.col("value") != "", F.col("value"))
    fits = {kind: F.bool_and(F.when(filled.isNotNull(), typed.isNotNull())) for kind, typed in _typed(filled).items()}
    found = values.groupBy("field").agg(
        F.count("*").alias("events"), F.count_if(F.col("value") == "").alias("empty"), F.bool_or("listed").alias("listed"),
        *(fit.alias(kind) for kind, fit in fits.items()))
    kind = F.when(F.col("listed"), LIST)
    for name in fits:
        kind = kind.when(F.col(name), name)
    return found.select("field", kind.otherwise("STRING").alias("type"), "events", "empty")


def typed_table(events: DataFrame, types: dict[str, str]) -> DataFrame:
    """``events`` with one column for each field of ``types``; empty text is null in columns that are not text.

    A name that differs from an earlier one by case alone gets a number, as in ``tag_2``.
    """
    columns, taken = [], {"payload_id", "seq"}
    for name, kind in sorted(types.items()):
        value = F.try_element_at("fields", F.lit(name))
        if kind == LIST:
            value = F.when(F.array_contains("lists", name), F.from_json(value, LIST)).when(value != "", F.array(value))
        else:
            value = _typed(value)[kind]
        label, n = name, 1
        while label.lower() in taken:
            n += 1
            label = f"{name}_{n}"
        taken.add(label.lower())
        columns.append(value.alias(label))
    return events.select("payload_id", "seq", *columns)


def event_schema_inference(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The type of every field of the exported events; the events themselves are written as a table of these types.

    Only the field names and their types reach the driver, as the table's columns.
    """
    root = out_dir or new_run_dir(spark, "typed_events")
    events = stored(listed_events(spark, base), f"{root}/decoded")
    types = stored(inferred_types(events), f"{root}/types")
    typed_table(events, {r["field"]: r["type"] for r in types.collect()}).write.parquet(f"{root}/events")
    return types
