"""Search terms and field commands on wide or dynamic event frames.

These are the commands the export searches use:

- ``index=x vendor_name=y``: ``search(df, index="x", vendor_name="y")``
- ``earliest``/``latest`` bounds: ``time_range(df, earliest, latest)``
- ``fields a, b``: ``keep_fields(df, "a", "b")`` (internal ``_`` fields stay)
- ``fields - a, b`` and ``fields - _*``: ``drop_fields(df, "a", "b")``,
  ``drop_fields(df, "_*")``
- a fixed typed record: ``to_table(df, {"out": "field"}, {"typed": expr})``

On a wide frame they become ``where`` and ``select`` on columns, so filters
reach the Parquet scan and unused columns are never read.  On a dynamic
frame they act on the field map with ``map_filter``.  Names match exactly
and case-sensitively.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfeed.functions.fields import FIELDS, field_of, is_dynamic
from eventfeed.functions.times import ts_lit


def search(df: DataFrame, **equals: str) -> DataFrame:
    """Keep events whose fields equal the given values exactly; null never matches."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (field_of(df, name) == F.lit(value))
    return df.where(cond)


def time_range(df: DataFrame, earliest: str | dt.datetime | None, latest: str | dt.datetime | None,
               time_column: str = "_time") -> DataFrame:
    """Keep ``earliest <= time < latest``; either bound may be open (None)."""
    t = F.col(time_column)
    cond = F.lit(True)
    if earliest is not None:
        cond = cond & (t >= ts_lit(earliest))
    if latest is not None:
        cond = cond & (t < ts_lit(latest))
    return df.where(cond)


def pattern_regex(pattern: str) -> str:
    """A field pattern as an anchored regular expression: ``*`` is any run of
    characters, every other character matches itself."""
    return "(?s)^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"


def _matches(name: str, patterns: tuple[str, ...]) -> bool:
    return any(re.fullmatch(pattern_regex(p), name) for p in patterns)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def keep_fields(df: DataFrame, *names: str, keep_internal: bool = True) -> DataFrame:
    """Keep the listed fields (patterns allowed); fields starting with ``_``
    survive too unless ``keep_internal`` is False, as in the search language."""
    def kept(name: str) -> bool:
        return _matches(name, names) or (keep_internal and name.startswith("_"))

    if is_dynamic(df):
        regexes = [pattern_regex(n) for n in names] + (["^_"] if keep_internal else [])
        out = df.withColumn(FIELDS, F.map_filter(F.col(FIELDS), lambda k, v: _any_rlike(k, regexes)))
        return out.select(*[_quoted(c) for c in out.columns if c != "_time" or kept(c)])
    return df.select(*[_quoted(c) for c in _listed_first(df.columns, names, kept)])


def _listed_first(columns: list[str], names: tuple[str, ...], kept) -> list[str]:
    """Columns named exactly in ``names`` in list order, then the other kept columns in table order."""
    exact = [n for n in dict.fromkeys(names) if "*" not in n and n in columns]
    return exact + [c for c in columns if kept(c) and c not in exact]


def drop_fields(df: DataFrame, *patterns: str) -> DataFrame:
    """Remove fields whose whole name matches any pattern; names that do not
    exist are ignored.  On a dynamic frame ``_time`` counts as a field and the
    other bookkeeping columns are never matched."""
    if is_dynamic(df):
        regexes = [pattern_regex(p) for p in patterns]
        out = df.withColumn(FIELDS, F.map_filter(F.col(FIELDS), lambda k, v: ~_any_rlike(k, regexes)))
        return out.select(*[_quoted(c) for c in out.columns if c != "_time" or not _matches(c, patterns)])
    return df.select(*[_quoted(c) for c in df.columns if not _matches(c, patterns)])


def _any_rlike(key: Column, regexes: list[str]) -> Column:
    cond = F.lit(False)
    for rx in regexes:
        cond = cond | key.rlike(rx)
    return cond


def to_table(df: DataFrame, renames: dict[str, str], computed: dict[str, Column] | None = None,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Project events into a fixed record.

    ``renames`` maps output column to source field (text kept as is, null
    when absent); ``computed`` adds typed columns built from fields; ``keep``
    passes columns through unchanged first.
    """
    cols = [_quoted(c) for c in keep]
    cols += [field_of(df, src).cast("string").alias(out) for out, src in renames.items()]
    cols += [expr.alias(out) for out, expr in (computed or {}).items()]
    return df.select(*cols)
