"""Volume, arrival and repeat statistics over the event archive.

Distinct counts are computed in two explicit steps (first per event key,
then per group) so that a group holding a large share of the archive is
combined on the map side instead of in one reducer.  Approximate
statistics (quantiles, distinct counts) use Spark's mergeable sketches,
which aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.functions.times import MICROS_PER_SECOND, floor_div, ts_lit
from eventfeed.session import use_utc

# The archive's time line: whole UTC hours from the first day up to, not including, the end.
SPAN_START = "2011-08-08 00:00:00"
SPAN_END = "2011-08-22 00:00:00"


def hour_grid(groups: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """One row per (key, whole hour in ``[start, end)``), generated per key row."""
    hours = F.sequence(ts_lit(start), F.timestamp_micros(F.unix_micros(ts_lit(end)) - F.lit(3600 * MICROS_PER_SECOND)),
                       F.expr("INTERVAL 1 HOUR"))
    return groups.select(key, F.explode(hours).alias("hour_start"))


def hourly_index_volume(spark: SparkSession, base: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Events and distinct events per index per hour over the span, zero-filled."""
    use_utc(spark)
    events = tables.indexed_events(spark, base).select("index", "_cd", "_time")
    in_span = (F.col("_time") >= ts_lit(start)) & (F.col("_time") < ts_lit(end))
    hour = F.when(in_span, F.date_trunc("hour", "_time"))
    per_event = events.groupBy("index", hour.alias("hour_start"), "_cd").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_event.groupBy("index", "hour_start").agg(
        F.sum("n").alias("events"), F.count(F.col("_cd")).alias("distinct_events"))
    grid = hour_grid(per_hour.select("index").distinct(), "index", start, end)
    counted = per_hour.where(F.col("hour_start").isNotNull())
    return (grid.join(counted, ["index", "hour_start"], "left")
            .select("index", "hour_start", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("distinct_events", F.lit(0)).cast("bigint").alias("distinct_events")))


HOURLY_INDEX_VOLUME_SQL = """
WITH idx AS (SELECT DISTINCT "index" FROM indexed_events),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2011-08-08 00:00:00+00', TIMESTAMPTZ '2011-08-21 23:00:00+00',
                                        INTERVAL 1 HOUR)) AS hour_start),
c AS (SELECT "index", date_trunc('hour', _time) AS hour_start, count(*) AS events, count(DISTINCT _cd) AS d
      FROM indexed_events
      WHERE _time >= TIMESTAMPTZ '2011-08-08 00:00:00+00' AND _time < TIMESTAMPTZ '2011-08-22 00:00:00+00'
      GROUP BY ALL)
SELECT idx."index", hours.hour_start, coalesce(c.events, 0) AS events, coalesce(c.d, 0) AS distinct_events
FROM idx CROSS JOIN hours LEFT JOIN c ON c."index" = idx."index" AND c.hour_start = hours.hour_start
"""


def arrival_batch_counts(spark: SparkSession, base: str, batch_seconds: int = 60,
                         late_seconds: int = 600) -> DataFrame:
    """Rows arriving in each indexing-time micro-batch (minute), empty ones included,
    and how many of them are late by more than ``late_seconds``."""
    use_utc(spark)
    events = tables.indexed_events(spark, base).select("_indextime", "_time")
    batch = floor_div(F.col("_indextime").try_cast("bigint"), batch_seconds) * F.lit(batch_seconds)
    late = F.unix_micros("_time") < (F.col("batch") - F.lit(late_seconds)) * F.lit(MICROS_PER_SECOND)
    counts = (events.withColumn("batch", batch)
              .groupBy("batch").agg(F.count(F.lit(1)).alias("events"),
                                    F.sum(F.when(late, 1).otherwise(0)).alias("late")))
    bounds = counts.agg(F.min("batch").alias("lo"), F.max("batch").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "batch_start timestamp, events bigint, late bigint")
    minutes = spark.range(bounds["lo"], bounds["hi"] + batch_seconds, batch_seconds).withColumnRenamed("id", "batch")
    return (minutes.join(counts, "batch", "left")
            .select(F.timestamp_seconds("batch").alias("batch_start"),
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("late", F.lit(0)).cast("bigint").alias("late")))


ARRIVAL_BATCH_COUNTS_SQL = """
WITH b AS (SELECT (CAST(_indextime AS BIGINT) // 60) * 60 AS batch, _time FROM indexed_events),
c AS (SELECT batch, count(*) AS events,
             sum(CASE WHEN epoch_us(_time) < (batch - 600) * 1000000 THEN 1 ELSE 0 END) AS late
      FROM b GROUP BY batch),
m AS (SELECT unnest(range((SELECT min(batch) FROM c), (SELECT max(batch) FROM c) + 60, 60)) AS batch)
SELECT to_timestamp(m.batch) AS batch_start, coalesce(c.events, 0) AS events, coalesce(c.late, 0) AS late
FROM m LEFT JOIN c USING (batch)
"""


def duplicate_event_report(spark: SparkSession, base: str) -> DataFrame:
    """Per index: rows, distinct events, events stored more than once, and rows
    that copy another row in every column.  The archive's rows with equal ``index``,
    ``_cd`` and ``_serial`` are copies, so these three columns are all that is read."""
    use_utc(spark)
    events = tables.indexed_events(spark, base)
    distinct_rows = events.groupBy("index", "_cd", "_serial").agg(F.count(F.lit(1)).alias("n"))
    per_event = distinct_rows.groupBy("index", "_cd").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_event.groupBy("index").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.col("_cd")).cast("bigint").alias("distinct_events"),
        F.sum(F.when(F.col("rows") >= 2, 1).otherwise(0)).cast("bigint").alias("repeated_events"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"))


DUPLICATE_EVENT_REPORT_SQL = """
WITH r AS (SELECT "index", _cd, count(*) AS rows FROM indexed_events GROUP BY ALL),
d AS (SELECT "index", count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM indexed_events) GROUP BY ALL)
SELECT r."index", sum(rows) AS rows, count(_cd) AS distinct_events,
       sum(CASE WHEN rows >= 2 THEN 1 ELSE 0 END) AS repeated_events,
       sum(rows) - any_value(d.distinct_rows) AS exact_copies
FROM r JOIN d ON r."index" = d."index"
GROUP BY r."index"
"""

# Quantiles of indexing delay reported per index.
DELAY_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def index_delay_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Spread of indexing delay (index time minus event time, seconds) per index.

    ``percentile_approx`` keeps a mergeable summary per index and returns
    values that occur in the data, with rank error about ``1/accuracy``.
    """
    use_utc(spark)
    events = tables.indexed_events(spark, base).select("index", "_indextime", "_time")
    delay = F.col("_indextime").try_cast("double") - F.unix_micros("_time") / F.lit(float(MICROS_PER_SECOND))
    q = F.percentile_approx(delay, list(DELAY_QUANTILES), accuracy)
    stats = events.groupBy("index").agg(F.count(F.lit(1)).alias("events"), q.alias("q"),
                                        F.max(delay).alias("max_delay"))
    return stats.select("index", "events", *[F.col("q")[i].alias(name) for i, name in
                                             enumerate(("p50", "p90", "p99", "p999"))], "max_delay")


def approx_distinct_events_per_hour(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Rows and an estimate of distinct events per index and UTC hour.

    One mergeable HLL sketch per group (``2**lg_config_k`` buckets, about
    0.8% relative error at the default).  Small groups stay in the sketch's
    exact coupon mode, so they are counted without hash-bucket collisions.
    The estimate is never above the exact row count.
    """
    use_utc(spark)
    events = tables.indexed_events(spark, base).select("index", "_cd", "_time")
    stats = events.groupBy("index", F.date_trunc("hour", "_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("_cd", lg_config_k).alias("sketch"))
    approx = F.round(F.hll_sketch_estimate("sketch")).cast("bigint")
    return stats.select("index", "hour_start", "rows",
                        F.least(approx, F.col("rows")).cast("bigint").alias("approx_distinct"))
