"""Field access on events.

An event is either a *wide* row (one column per field) or a *dynamic* row
holding ``fields MAP<STRING,STRING>``.  Map keys are case-sensitive; a
missing field reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

FIELDS = "fields"
# Bookkeeping columns a dynamic frame carries next to its field map.
DYNAMIC_COLUMNS = ["_time", FIELDS, "window_start", "window_end", "seq", "fetch_ms"]


def is_dynamic(df: DataFrame) -> bool:
    """True when the frame keeps its fields in a ``fields`` map column."""
    return FIELDS in df.columns and isinstance(df.schema[FIELDS].dataType, MapType)


def field(name: str, fields: Column | str = FIELDS) -> Column:
    """A field's value from the field map, null when the event lacks it."""
    m = F.col(fields) if isinstance(fields, str) else fields
    return F.try_element_at(m, F.lit(name))


def field_names(fields: Column | str = FIELDS) -> Column:
    """The event's field names in code-point order."""
    m = F.col(fields) if isinstance(fields, str) else fields
    return F.array_sort(F.map_keys(m))


def field_of(df: DataFrame, name: str) -> Column:
    """A field of a wide or dynamic frame; ``_time`` is always a column."""
    if is_dynamic(df) and name not in ("_time",):
        return field(name)
    return F.col(f"`{name}`")


def fields_map(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """A map of every string column of a wide frame whose value is not null."""
    names = [f.name for f in df.schema.fields
             if f.dataType.simpleString() == "string" and f.name not in exclude]
    if not names:
        return F.create_map().cast("map<string,string>")
    pairs = F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                              F.array(*[F.col(f"`{n}`") for n in names]))
    return F.map_filter(pairs, lambda k, v: v.isNotNull())
