"""Jobs over the event archive (``indexed_events``): searches, field commands,
typed records, time text, numbering, per-window order, deduplication and
the one-off export listing.

Each job takes ``(spark, base)``, where ``base`` is the folder holding the
tables, and returns a DataFrame.  The ``*_SQL`` constants state the same
result in plain SQL over the tables (registered as views under their
names); the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.functions.times import (
    epoch_seconds_text_to_ts,
    floor_to_window,
    format_bound,
    format_event_time,
    parse_event_time,
)
from eventfeed.functions.values import serial_number, strict_decimal, strict_int
from eventfeed.operators.fields import drop_fields, keep_fields, search, to_table
from eventfeed.operators.listing import event_lines, write_listing
from eventfeed.operators.ordering import event_order, head, number_events, order_per_window, sort_events
from eventfeed.session import new_run_dir, use_utc
from eventfeed.sources.sinks import list_children

# Start of the archive's time line; fixed windows are counted from here.
ORIGIN = "2011-08-08 00:00:00"
# Fields the streaming search keeps, then the internal fields it removes.
STREAM_SEARCH_KEEP = ("vendor_name", "Trip_Pickup_DateTime", "_time")
STREAM_SEARCH_DROP = ("_raw", "_bkt", "_cd", "_serial", "_subsecond", "_si", "_sourcetype", "_indextime")


def search_filter(spark: SparkSession, base: str, index: str = "main",
                  vendor_name: str = "Metro Hail") -> DataFrame:
    """Events whose index and vendor equal the search terms exactly."""
    use_utc(spark)
    events = tables.indexed_events(spark, base)
    return search(events, index=index, vendor_name=vendor_name).select(
        "index", "_cd", "_serial", "_time", "vendor_name")


SEARCH_FILTER_SQL = """
SELECT "index", _cd, _serial, _time, vendor_name
FROM indexed_events
WHERE "index" = 'main' AND vendor_name = 'Metro Hail'
"""


def search_projection(spark: SparkSession, base: str) -> DataFrame:
    """The streaming search's field commands: keep vendor, pickup and time (internal
    fields ride along), then drop the listed internal fields."""
    use_utc(spark)
    events = tables.indexed_events(spark, base)
    return drop_fields(keep_fields(events, *STREAM_SEARCH_KEEP), *STREAM_SEARCH_DROP)


SEARCH_PROJECTION_SQL = """
SELECT vendor_name, Trip_Pickup_DateTime, _time FROM indexed_events
"""


def events_in_time_order(spark: SparkSession, base: str) -> DataFrame:
    """The streaming search in full: its field commands, then ``sort +_time``.

    The sort runs while the internal fields are still present, so ties in
    time fall back to the archive order (address, then export position).
    A global sort is a range-partitioned shuffle: every task sorts its own
    time range, so no single task holds the table.
    """
    use_utc(spark)
    kept = keep_fields(tables.indexed_events(spark, base), *STREAM_SEARCH_KEEP)
    return drop_fields(sort_events(kept), *STREAM_SEARCH_DROP)


EVENTS_IN_TIME_ORDER_SQL = """
SELECT vendor_name, Trip_Pickup_DateTime, _time FROM indexed_events
ORDER BY _time, _cd, CAST(_serial AS DECIMAL(38,0))
"""


def first_events(spark: SparkSession, base: str, index: str = "main", n: int = 100) -> DataFrame:
    """The one-off search without the listing: the first ``n`` events of an
    index in archive order, with the two payload fields and no internal field.
    Planned as a top-k, so each task keeps at most ``n`` rows."""
    use_utc(spark)
    events = search(tables.indexed_events(spark, base), index=index)
    first = head(keep_fields(events, "vendor_name", "Trip_Pickup_DateTime"), n)
    return drop_fields(first, "_*")


FIRST_EVENTS_SQL = """
SELECT vendor_name, Trip_Pickup_DateTime FROM indexed_events WHERE "index" = 'main'
ORDER BY _time, _cd, CAST(_serial AS DECIMAL(38,0))
LIMIT 100
"""


def wildcard_field_drop(spark: SparkSession, base: str, pattern: str = "_*") -> DataFrame:
    """The one-off export's ``fields - _*``: drop every field matching the pattern."""
    use_utc(spark)
    return drop_fields(tables.indexed_events(spark, base), pattern)


WILDCARD_FIELD_DROP_SQL = """
SELECT "index", host, source, sourcetype, vendor_name, Trip_Pickup_DateTime, passenger_count, total_amt
FROM indexed_events
"""


def typed_projection(spark: SparkSession, base: str) -> DataFrame:
    """The typed ride record (columns ``vendorName`` and ``TipPickupDateTime``), plus a strictly
    parsed passenger count and fare."""
    use_utc(spark)
    events = tables.indexed_events(spark, base)
    return to_table(
        events,
        {"vendorName": "vendor_name", "TipPickupDateTime": "Trip_Pickup_DateTime"},
        {"passengers": strict_int("passenger_count"), "total": strict_decimal("total_amt", 12, 2)},
        keep=("_cd", "_serial"))


TYPED_PROJECTION_SQL = r"""
WITH t AS (
  SELECT _cd, _serial, vendor_name, Trip_Pickup_DateTime,
         regexp_replace(passenger_count, '^\s+|\s+$', '', 'g') AS pc,
         regexp_replace(total_amt, '^\s+|\s+$', '', 'g') AS ta
  FROM indexed_events)
SELECT _cd, _serial, vendor_name AS vendorName, Trip_Pickup_DateTime AS TipPickupDateTime,
       CASE WHEN regexp_full_match(pc, '[+-]?[0-9]+') THEN TRY_CAST(pc AS INTEGER) END AS passengers,
       CASE WHEN regexp_full_match(ta, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(ta AS DECIMAL(12,2)) END AS total
FROM t
"""


def time_text_rendering(spark: SparkSession, base: str) -> DataFrame:
    """Each event time as bound text and as export text, and the export text read back."""
    use_utc(spark)
    events = tables.indexed_events(spark, base)
    text = format_event_time("_time")
    return events.select("_cd", "_serial", "_time", format_bound("_time").alias("bound"),
                         text.alias("event_text"), parse_event_time(text).alias("parsed"))


TIME_TEXT_RENDERING_SQL = """
SELECT _cd, _serial, _time,
       strftime(_time, '%Y-%m-%dT%H:%M:%S') AS bound,
       strftime(_time, '%Y-%m-%d %H:%M:%S.') || lpad(CAST((epoch_us(_time) // 1000) % 1000 AS VARCHAR), 3, '0')
         || ' +00:00' AS event_text,
       to_timestamp(0) + to_microseconds((epoch_us(_time) // 1000) * 1000) AS parsed
FROM indexed_events
"""


def event_numbering(spark: SparkSession, base: str) -> DataFrame:
    """Number each index's events from 0 in archive order, continuing across hours."""
    use_utc(spark)
    events = tables.indexed_events(spark, base).select("index", "_cd", "_serial", "_time")
    return number_events(events, ["index"]).select("index", "event_no", "_cd", "_serial", "_time")


EVENT_NUMBERING_SQL = """
SELECT "index",
       row_number() OVER (PARTITION BY "index" ORDER BY _time, _cd, CAST(_serial AS DECIMAL(38,0))) - 1 AS event_no,
       _cd, _serial, _time
FROM indexed_events
"""


def first_events_per_window(spark: SparkSession, base: str, width_seconds: int = 600, limit: int = 3,
                            origin: str = ORIGIN) -> DataFrame:
    """A search's sort and limit applied per query window: the first ``limit``
    events of each fixed window of every index."""
    use_utc(spark)
    events = tables.indexed_events(spark, base).select("index", "_cd", "_serial", "_time")
    windowed = events.withColumn("window_start", floor_to_window("_time", origin, width_seconds))
    ranked = order_per_window(windowed, ["index", "window_start"], event_order(), limit)
    return ranked.select("index", "window_start", F.col("rank").cast("int"), "_cd", "_serial", "_time")


FIRST_EVENTS_PER_WINDOW_SQL = """
WITH w AS (
  SELECT "index", _cd, _serial, _time,
         to_timestamp(0) + to_microseconds(epoch_us(TIMESTAMPTZ '2011-08-08 00:00:00+00')
           + ((epoch_us(_time) - epoch_us(TIMESTAMPTZ '2011-08-08 00:00:00+00')) // 600000000) * 600000000)
           AS window_start
  FROM indexed_events)
SELECT "index", window_start,
       CAST(row_number() OVER (PARTITION BY "index", window_start
                               ORDER BY _time, _cd, CAST(_serial AS DECIMAL(38,0))) AS INTEGER) AS rank,
       _cd, _serial, _time
FROM w
QUALIFY rank <= 3
"""


def dedup_events(events: DataFrame, keys: tuple[str, ...] = ("index", "_cd"),
                 count_column: str | None = "copies") -> DataFrame:
    """One row per key: the copy with the smallest ``_serial`` as a number, all
    its columns as stored, plus the number of copies.

    ``min_by`` and ``count`` aggregate partially before the shuffle, so even a
    key repeated across a large part of the input reaches the reducer as one
    row per map task.
    """
    columns = events.columns
    rest = [c for c in columns if c not in keys]
    agg = [F.min_by(F.struct(*[F.col(f"`{c}`") for c in rest]), serial_number("_serial")).alias("__kept")]
    if count_column:
        agg.append(F.count(F.lit(1)).alias(count_column))
    grouped = events.groupBy(*keys).agg(*agg)
    out = [F.col(f"`{c}`") if c in keys else F.col(f"__kept.`{c}`").alias(c) for c in columns]
    return grouped.select(*out, *([count_column] if count_column else []))


def event_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One copy of each archived event (index, event address), with its copy count."""
    use_utc(spark)
    return dedup_events(tables.indexed_events(spark, base))


EVENT_DEDUP_SQL = """
SELECT * EXCLUDE (rn)
FROM (
  SELECT *, count(*) OVER (PARTITION BY "index", _cd) AS copies,
         row_number() OVER (PARTITION BY "index", _cd ORDER BY CAST(_serial AS DECIMAL(38,0))) AS rn
  FROM indexed_events)
WHERE rn = 1
"""


def clock_skew_events(spark: SparkSession, base: str) -> DataFrame:
    """Events indexed before their own (whole-second) event time."""
    use_utc(spark)
    events = tables.indexed_events(spark, base)
    event_second = F.floor(F.unix_micros("_time") / F.lit(1_000_000)).cast("bigint")
    indexed = F.col("_indextime").try_cast("bigint")
    return (events.where(indexed < event_second)
            .select("index", "_cd", "_serial", "host", "_time",
                    epoch_seconds_text_to_ts("_indextime").alias("indexed_at"),
                    (event_second - indexed).alias("skew_seconds")))


CLOCK_SKEW_EVENTS_SQL = """
SELECT "index", _cd, _serial, host, _time, to_timestamp(CAST(_indextime AS BIGINT)) AS indexed_at,
       (epoch_us(_time) // 1000000) - CAST(_indextime AS BIGINT) AS skew_seconds
FROM indexed_events
WHERE CAST(_indextime AS BIGINT) < epoch_us(_time) // 1000000
"""


def assign_event_windows(spark: SparkSession, base: str, width_seconds: int = 10,
                         origin: str = ORIGIN) -> DataFrame:
    """Tag each event with the fixed window holding its time."""
    use_utc(spark)
    events = tables.indexed_events(spark, base)
    start = floor_to_window("_time", origin, width_seconds)
    return events.select("index", "_cd", "_serial", "_time", start.alias("window_start"),
                         F.timestamp_micros(F.unix_micros(start) + F.lit(width_seconds * 1_000_000)).alias("window_end"))


ASSIGN_EVENT_WINDOWS_SQL = """
WITH w AS (
  SELECT "index", _cd, _serial, _time,
         epoch_us(TIMESTAMPTZ '2011-08-08 00:00:00+00')
           + ((epoch_us(_time) - epoch_us(TIMESTAMPTZ '2011-08-08 00:00:00+00')) // 10000000) * 10000000 AS s
  FROM indexed_events)
SELECT "index", _cd, _serial, _time, to_timestamp(0) + to_microseconds(s) AS window_start,
       to_timestamp(0) + to_microseconds(s + 10000000) AS window_end
FROM w
"""


def one_off_lines(spark: SparkSession, base: str, index: str = "main", n: int = 100) -> DataFrame:
    """The one-off export's listing: the first ``n`` events of an index in archive
    order, numbered from 0, with the two payload fields and no internal field."""
    use_utc(spark)
    events = search(tables.indexed_events(spark, base), index=index)
    first = head(events.select("_time", "_cd", "_serial", "vendor_name", "Trip_Pickup_DateTime"), n)
    # ``first`` holds at most n rows, so numbering them in one window is bounded.
    numbered = first.withColumn("event_no", F.row_number().over(Window.orderBy(*event_order())) - 1)
    shown = drop_fields(keep_fields(numbered, "vendor_name", "Trip_Pickup_DateTime", "event_no"), "_*")
    return event_lines(shown, "event_no", fields=["vendor_name", "Trip_Pickup_DateTime"])


def one_off_export(spark: SparkSession, base: str, index: str = "main", n: int = 100,
                   out_dir: str | None = None) -> DataFrame:
    """Write the one-off export listing as one text file and return its lines."""
    lines = one_off_lines(spark, base, index, n)
    target = out_dir or new_run_dir(spark, "one_off_export")
    write_listing(lines, target, range_partitions=1)
    return lines


ONE_OFF_EXPORT_SQL = """
WITH top AS (
  SELECT vendor_name, Trip_Pickup_DateTime,
         row_number() OVER (ORDER BY _time, _cd, CAST(_serial AS DECIMAL(38,0))) - 1 AS event_no
  FROM indexed_events WHERE "index" = 'main'
  QUALIFY event_no < 100),
fields AS (
  SELECT event_no, 'Trip_Pickup_DateTime' AS name, Trip_Pickup_DateTime AS value FROM top
  UNION ALL SELECT event_no, 'vendor_name', vendor_name FROM top)
SELECT event_no, 0 AS line_no, '***** Event ' || event_no || ' *****' AS line FROM top
UNION ALL
SELECT event_no, CAST(row_number() OVER (PARTITION BY event_no ORDER BY name) AS INTEGER),
       '   ' || name || ':  ' || value
FROM fields WHERE value IS NOT NULL
"""


ARCHIVE_PARTITION_COLUMNS = ("index", "event_date")


def archive_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per event (smallest ``_serial`` copy), shaped for the partitioned archive."""
    use_utc(spark)
    kept = dedup_events(tables.indexed_events(spark, base).select(
        "index", "_cd", "_time", "_indextime", "_serial", "host", "sourcetype", "vendor_name",
        "Trip_Pickup_DateTime", "_raw"), count_column=None)
    return kept.select("index", F.to_date("_time").alias("event_date"), "_cd", "_time",
                       epoch_seconds_text_to_ts("_indextime").alias("indexed_at"), "host", "sourcetype",
                       "vendor_name", "Trip_Pickup_DateTime", "_raw")


def write_partitioned_archive(rows: DataFrame, path: str) -> None:
    """Write rows partitioned by index and event date, replacing only the
    partitions present in ``rows``.

    Rows are rebalanced on index and week first: a task writes the days of an index
    together, so it creates and moves few folders; an index of many events is split over
    several tasks, and the number of tasks follows the size of the data.  A folder that
    holds nothing yet has no partition to replace and takes the rows as they are.
    """
    grouped = rows.withColumn("week", F.date_trunc("week", "event_date")).hint("rebalance", "index", "week").drop("week")
    (grouped.write.mode("overwrite" if list_children(rows.sparkSession, path) else "append")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*ARCHIVE_PARTITION_COLUMNS).parquet(path))


def read_partitioned_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned archive back with its declared column types."""
    schema = ("index STRING, event_date DATE, _cd STRING, _time TIMESTAMP, indexed_at TIMESTAMP, "
              "host STRING, sourcetype STRING, vendor_name STRING, Trip_Pickup_DateTime STRING, _raw STRING")
    df = spark.read.schema(schema).parquet(path)
    return df.select("index", "event_date", "_cd", "_time", "indexed_at", "host", "sourcetype",
                     "vendor_name", "Trip_Pickup_DateTime", "_raw")


def partitioned_event_archive(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive once per event, partitioned by index and event date, and read it back."""
    target = out_dir or new_run_dir(spark, "partitioned_event_archive")
    write_partitioned_archive(archive_rows(spark, base), target)
    return read_partitioned_archive(spark, target)


PARTITIONED_EVENT_ARCHIVE_SQL = """
SELECT "index", CAST(_time AS DATE) AS event_date, _cd, _time,
       to_timestamp(CAST(_indextime AS BIGINT)) AS indexed_at, host, sourcetype, vendor_name,
       Trip_Pickup_DateTime, _raw
FROM indexed_events
QUALIFY row_number() OVER (PARTITION BY "index", _cd ORDER BY CAST(_serial AS DECIMAL(38,0))) = 1
"""
