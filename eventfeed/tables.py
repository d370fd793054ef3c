"""Loading the archive tables.

A base folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads go through Spark's Parquet reader so that filters and column
selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INDEXED_EVENTS = "indexed_events"
EXPORT_PAYLOADS = "export_payloads"
WINDOW_LOG = "window_log"
FEED_PROGRESS = "feed_progress"
FEEDS = "feeds"

# Column order of the event archive as exported.
ARCHIVE_COLUMNS = [
    "_cd", "index", "_time", "_indextime", "_raw", "_bkt", "_serial", "_subsecond", "_si",
    "_sourcetype", "host", "source", "sourcetype", "vendor_name", "Trip_Pickup_DateTime",
    "passenger_count", "total_amt",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def indexed_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, INDEXED_EVENTS)


def export_payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, EXPORT_PAYLOADS)


def window_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, WINDOW_LOG)


def feed_progress(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FEED_PROGRESS)


def feeds(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FEEDS)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (the default
    parallelism) when it yields fewer, as a single-row-group file does.

    Large inputs already split into many tasks and are returned unchanged,
    so no shuffle is added at scale.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)
