"""Export jobs: the events of a search, whole or within a time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.functions.fields import fields_map
from eventfeed.operators.fields import time_range
from eventfeed.session import use_utc

# The export range the range job reads.
RANGE_EARLIEST = "2011-08-10 11:59:00"
RANGE_LATEST = "2011-08-13 00:00:00"


def export_scan(spark: SparkSession, base: str, index: str = "main") -> DataFrame:
    """Every event of one index without time bounds, in dynamic form: event time
    plus a map of every present field."""
    use_utc(spark)
    events = tables.indexed_events(spark, base).where(F.col("index") == index)
    return events.select("_time", fields_map(events).alias("fields"))


EXPORT_SCAN_SQL = """
SELECT _time, map_from_entries(list_filter([
    {'key': '_cd', 'value': _cd}, {'key': 'index', 'value': "index"}, {'key': '_indextime', 'value': _indextime},
    {'key': '_raw', 'value': _raw}, {'key': '_bkt', 'value': _bkt}, {'key': '_serial', 'value': _serial},
    {'key': '_subsecond', 'value': _subsecond}, {'key': '_si', 'value': _si}, {'key': '_sourcetype', 'value': _sourcetype},
    {'key': 'host', 'value': host}, {'key': 'source', 'value': source}, {'key': 'sourcetype', 'value': sourcetype},
    {'key': 'vendor_name', 'value': vendor_name}, {'key': 'Trip_Pickup_DateTime', 'value': Trip_Pickup_DateTime},
    {'key': 'passenger_count', 'value': passenger_count}, {'key': 'total_amt', 'value': total_amt}],
  lambda e: e.value IS NOT NULL)) AS fields
FROM indexed_events WHERE "index" = 'main'
"""


def export_range(spark: SparkSession, base: str, earliest: str = RANGE_EARLIEST, latest: str = RANGE_LATEST) -> DataFrame:
    """Events of all indexes in ``[earliest, latest)``; the range reaches the scan."""
    use_utc(spark)
    return time_range(tables.indexed_events(spark, base), earliest, latest).select(
        "index", "_cd", "_serial", "_time", "vendor_name", "Trip_Pickup_DateTime")


EXPORT_RANGE_SQL = """
SELECT "index", _cd, _serial, _time, vendor_name, Trip_Pickup_DateTime FROM indexed_events
WHERE _time >= TIMESTAMPTZ '2011-08-10 11:59:00+00' AND _time < TIMESTAMPTZ '2011-08-13 00:00:00+00'
"""
