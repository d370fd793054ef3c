"""Jobs that keep late and missing events in sight: which batch fetched an event, sliding
counts that are published once, exports of the last hour, and filling the gaps of a feed's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.functions.fields import field
from eventfeed.functions.times import epoch_seconds_text_to_ts, parse_event_time
from eventfeed.functions.values import serial_number
from eventfeed.operators.asof import first_window
from eventfeed.operators.joins import join_small, range_join
from eventfeed.plans.payloads import backfill_gaps, payload_fields
from eventfeed.plans.windowlog import AS_OF
from eventfeed.session import new_run_dir, use_utc
from eventfeed.sources.sinks import append_new_keys, batch_ids, read_batches, stored, write_batch
from eventfeed.streaming.sliding import run_sliding_counts, sliding_counts


def event_batch_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Every archived event of each feed with the micro-batch and window that first fetched its time."""
    use_utc(spark)
    feeds = tables.feeds(spark, base).select("feed", "index", "start_time")
    events = join_small(tables.indexed_events(spark, base).select("index", "_cd", "_serial", "_time"), feeds, "index").where(
        F.col("_time") >= F.col("start_time")).select("feed", "index", "_cd", "_serial", "_time")
    return first_window(events, tables.window_log(spark, base).join(feeds.select("feed"), "feed", "left_semi"), "batch_id")


EVENT_BATCH_LINEAGE_SQL = """
WITH e AS (SELECT row_number() OVER () AS n, * FROM indexed_events)
SELECT f.feed, e."index", e._cd, e._serial, e._time, w.batch_id, w.window_start, w.window_end
FROM feeds f JOIN e ON e."index" = f."index" AND e._time >= f.start_time
LEFT JOIN window_log w ON w.feed = f.feed AND w.window_start <= e._time AND e._time < w.window_end
QUALIFY row_number() OVER (PARTITION BY f.feed, e.n ORDER BY w.batch_id, w.window_start, w.window_end) = 1
"""


def sliding_hour_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each index's events in the hour before every tenth minute, and the rows that came too late to be counted."""
    use_utc(spark)
    root = out_dir or new_run_dir(spark, "sliding_hour_counts")
    run_sliding_counts(spark, tables.table_path(base, tables.INDEXED_EVENTS), root)
    return sliding_counts(spark, root, max(batch_ids(spark, f"{root}/open")))


SLIDING_HOUR_COUNTS_SQL = """
WITH r AS (SELECT "index", CAST(_indextime AS BIGINT) AS indexed,
                  (epoch_us(_time) // 600000000 - unnest(range(6))) * 600 AS s FROM indexed_events)
SELECT "index", to_timestamp(s) AS window_start, to_timestamp(s + 3600) AS window_end,
       count(*) FILTER (WHERE indexed <= s + 4200) AS events, count(*) FILTER (WHERE indexed > s + 4200) AS late
FROM r GROUP BY "index", s
"""


def rolling_hour_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """What an export of the last hour, run at every full minute, finds: each event once, with the first
    run that had it and the number of runs.

    The events that the table lacks are appended, so a repeated run adds nothing.  Those that
    were indexed too late for any run are listed in the ``missed`` folder.
    """
    use_utc(spark)
    root, minute = out_dir or new_run_dir(spark, "rolling_hour_export"), 60
    events = tables.indexed_events(spark, base).groupBy("index", "_cd").agg(F.min_by(
        F.struct("_time", "_indextime", "vendor_name", "Trip_Pickup_DateTime"), serial_number("_serial")).alias("copy")).select(
        "index", "_cd", "copy.*")
    time, indexed = F.floor(F.unix_micros("_time") / 1_000_000), F.col("_indextime").try_cast("bigint")
    # The first full minute after the event's time and not before it was indexed, and the last one within an hour.
    first = F.greatest(F.floor(time / minute) + 1, F.ceil(indexed / minute)) * minute
    last = F.floor((time + 3600) / minute) * minute
    runs = F.greatest(F.lit(0), (last - first) / minute + 1).cast("bigint")
    found = events.select(
        "index", "_cd", "_time", epoch_seconds_text_to_ts("_indextime").alias("indexed_at"), F.col("vendor_name").alias("vendorName"),
        F.col("Trip_Pickup_DateTime").alias("TipPickupDateTime"), F.when(runs > 0, F.timestamp_seconds(first)).alias("first_run"),
        F.coalesce(runs, F.lit(0)).alias("runs"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    append_new_keys(found, f"{root}/events", ["index", "_cd"], schema)
    table = spark.read.schema(schema).parquet(f"{root}/events")
    table.where("runs = 0").write.mode("overwrite").parquet(f"{root}/missed")
    return table


ROLLING_HOUR_EXPORT_SQL = """
WITH c AS (SELECT *, CAST(_indextime AS BIGINT) AS i, epoch_us(_time) // 1000000 AS t FROM indexed_events
           QUALIFY row_number() OVER (PARTITION BY "index", _cd ORDER BY CAST(_serial AS DECIMAL(38,0))) = 1),
r AS (SELECT *, greatest(t // 60 + 1, (i + 59) // 60) AS a, (t + 3600) // 60 AS b FROM c)
SELECT "index", _cd, _time, to_timestamp(i) AS indexed_at, vendor_name AS "vendorName", Trip_Pickup_DateTime AS "TipPickupDateTime",
       CASE WHEN a <= b THEN to_timestamp(a * 60) END AS first_run, greatest(0, b - a + 1) AS runs
FROM r
"""

HISTORY_SCHEMA = ("feed STRING, index STRING, _cd STRING, _time TIMESTAMP, vendorName STRING, TipPickupDateTime STRING, "
                  "origin STRING")


def gap_backfill(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Each feed's whole history: the events that its exports delivered, and those of the archive
    in the stretches that no export covers.

    A run writes its events first and then the gaps that it filled.  The next run skips these and adds
    only events that the table lacks; a run that failed is repeated under its number.
    """
    use_utc(spark)
    root, keys = out_dir or new_run_dir(spark, "gap_backfill"), ["feed", "index", "_cd"]
    run = max(batch_ids(spark, f"{root}/filled"), default=-1) + 1
    earlier = list(range(run))
    feeds = tables.feeds(spark, base).select("feed", "index")
    gaps = stored(backfill_gaps(spark, base, as_of).join(
        read_batches(spark, f"{root}/filled", "feed STRING, gap_start TIMESTAMP, gap_end TIMESTAMP", only=earlier),
        ["feed", "gap_start", "gap_end"], "left_anti"), new_run_dir(spark, "gaps"))
    record = F.struct("_time", F.col("vendor_name").alias("vendorName"), F.col("Trip_Pickup_DateTime").alias("TipPickupDateTime"))
    exported = payload_fields(spark, base).join(feeds.select("feed"), "feed", "left_semi").select(
        "feed", "fetched_at", "payload_id", "seq", parse_event_time(field("_time")).alias("_time"),
        *[field(n).alias(n) for n in ("index", "_cd", "vendor_name", "Trip_Pickup_DateTime")])
    exported = exported.groupBy(*keys).agg(F.max_by(record, F.struct("fetched_at", "payload_id", "seq")).alias("event"))
    events = tables.indexed_events(spark, base).select("index", "_cd", "_time", "_serial", "vendor_name", "Trip_Pickup_DateTime")
    missing = range_join(events, gaps.join(feeds, "feed"), ["index"], "_time", "gap_start", "gap_end", 86_400).groupBy(*keys).agg(
        F.min_by(record, serial_number("_serial")).alias("event"))
    both = exported.withColumn("origin", F.lit("export")).union(missing.withColumn("origin", F.lit("backfill")))
    # An event of both counts as exported: "export" is the greater name.
    merged = both.groupBy(*keys).agg(F.max_by(F.struct("event", "origin"), "origin").alias("kept")).select(
        *keys, "kept.event.*", "kept.origin")
    held = read_batches(spark, f"{root}/events", HISTORY_SCHEMA, only=earlier).select(*(F.col(k).alias(f"held_{k}") for k in keys))
    same = [F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in keys]
    write_batch(merged.join(held, same, "left_anti"), f"{root}/events", run)
    write_batch(gaps, f"{root}/filled", run)
    return read_batches(spark, f"{root}/events", HISTORY_SCHEMA).drop("batch_id")
