"""Numbered event listings, one field per line.

A one-off export lists each event as a header ``***** Event N *****``
followed by ``   name:  value`` for every field the event carries.  Here the
listing is a DataFrame of ``(event_no, line_no, line)`` rows (line 0 is the
header, fields follow in code-point order of their names) that can be
written as ordered text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfeed.functions.fields import FIELDS, is_dynamic

HEADER_FORMAT = "***** Event %d *****"
FIELD_LINE_INDENT = "   "
FIELD_LINE_SEPARATOR = ":  "


def _field_entries(df: DataFrame, fields: list[str] | None) -> Column:
    """Array of (name, value) for present fields, sorted by name."""
    if is_dynamic(df) and fields is None:
        return F.array_sort(F.map_entries(F.col(FIELDS)))
    names = sorted(fields if fields is not None else [c for c in df.columns if c != "event_no"])
    entries = F.array(*[F.struct(F.lit(n).alias("key"), F.col(f"`{n}`").cast("string").alias("value"))
                        for n in names])
    return F.filter(entries, lambda e: e["value"].isNotNull())


def event_lines(df: DataFrame, event_no: str = "event_no", fields: list[str] | None = None,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Explode numbered events into listing lines ``(keys..., event_no, line_no, line)``.

    ``fields`` names the columns to list on a wide frame (all but the
    numbering by default); on a dynamic frame every map entry is listed.
    Absent (null) fields get no line; empty values end in the two spaces.
    """
    header = F.format_string(HEADER_FORMAT, F.col(event_no))
    field_lines = F.transform(
        _field_entries(df, fields),
        lambda e: F.concat(F.lit(FIELD_LINE_INDENT), e["key"], F.lit(FIELD_LINE_SEPARATOR), e["value"]))
    lines = F.concat(F.array(header), field_lines)
    return df.select(*[F.col(k) for k in keys], F.col(event_no).cast("bigint").alias("event_no"),
                     F.posexplode(lines).alias("line_no", "line")).select(
        *keys, "event_no", F.col("line_no").cast("int").alias("line_no"), "line")


def write_listing(lines: DataFrame, path: str, by: tuple[str, ...] = (), range_partitions: int | None = None) -> None:
    """Write listing lines as text in ``event_no, line_no`` order.

    Without ``by`` the listing is one ordered text dataset.  With ``by``
    (for example ``("feed",)``) each value gets its own folder.  Rows are
    range-partitioned on the listing order, so a large listing is spread
    over many tasks and its part files, read in name order, keep the order.
    """
    order = [*by, "event_no", "line_no"]
    ranged = lines.repartitionByRange(range_partitions, *order) if range_partitions else lines.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    writer = ranged.select(*by, "line").write.mode("overwrite").option("lineSep", "\n")
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)
