"""Cleaned and recovered event fields: totals per vendor and day, and the fields in raw log lines."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed import tables
from eventfeed.functions.values import serial_number, strict_decimal
from eventfeed.session import use_utc

PICKUP_FORMATS = {r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$": "yyyy-MM-dd HH:mm:ss",
                  r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$": "yyyy-MM-dd'T'HH:mm:ss'Z'",
                  r"^\d\d/\d\d/\d{4} \d\d:\d\d$": "MM/dd/yyyy HH:mm"}
#: A name at the start or after white space, '=', and a quoted or plain value.
PAIR = r'(?<![^ \t\r\n])([A-Za-z0-9_]+)=("[^"]*"|[^ \t\r\n]*)'


def composed(text: str) -> Column:
    """Column ``text`` in composed Unicode form (NFC), which Spark has no function for."""
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")
    return F.pandas_udf(compose, "string")(text)


def pickup_date(text: Column) -> Column:
    """The date of a pickup time in one of the known formats; null unless it is a real time."""
    return F.coalesce(*(F.when(text.rlike(shape), F.to_date(F.try_to_timestamp(text, F.lit(form))))
                        for shape, form in PICKUP_FORMATS.items()))


def vendor_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Events, priced events and total fare per cleaned vendor name and pickup day,
    one copy of each event.  Names are cleaned after a first aggregation, so each
    spelling is cleaned once a day rather than once an event."""
    use_utc(spark)
    copies = tables.indexed_events(spark, base).groupBy("index", "_cd").agg(F.min_by(
        F.struct("vendor_name", "Trip_Pickup_DateTime", "total_amt"), serial_number("_serial")).alias("copy")).select("copy.*")
    amount = strict_decimal("total_amt", 12, 2)
    totals = [F.count("*").alias("events"), F.count("amount").alias("priced"), F.sum("amount").alias("total")]
    spelled = copies.select("vendor_name", pickup_date(F.col("Trip_Pickup_DateTime")).alias("pickup_date"),
                            amount.alias("amount")).groupBy("vendor_name", "pickup_date").agg(*totals)
    name = F.trim(F.regexp_replace(F.lower(composed("vendor_name")), r"(?U)\s+", " "))
    return (spelled.withColumn("vendor", F.when(name != "", name)).groupBy("vendor", "pickup_date")
            .agg(F.sum("events").alias("events"), F.sum("priced").alias("priced"),
                 F.sum("total").cast("decimal(22,2)").alias("total")))


VENDOR_DAILY_SUMMARY_SQL = r"""
WITH c AS (
  SELECT vendor_name, Trip_Pickup_DateTime AS p, regexp_replace(total_amt, '^\s+|\s+$', '', 'g') AS ta FROM indexed_events
  QUALIFY row_number() OVER (PARTITION BY "index", _cd ORDER BY CAST(_serial AS DECIMAL(38,0))) = 1),
t AS (
  SELECT nullif(trim(regexp_replace(lower(nfc_normalize(vendor_name)), '[\s\p{Z}]+', ' ', 'g')), '') AS vendor,
         CAST(CASE WHEN regexp_full_match(p, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(p, '%Y-%m-%d %H:%M:%S')
                   WHEN regexp_full_match(p, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') THEN try_strptime(p, '%Y-%m-%dT%H:%M:%SZ')
                   WHEN regexp_full_match(p, '\d\d/\d\d/\d{4} \d\d:\d\d') THEN try_strptime(p, '%m/%d/%Y %H:%M') END AS DATE) AS pickup_date,
         CASE WHEN regexp_full_match(ta, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(ta AS DECIMAL(12,2)) END AS amount
  FROM c)
SELECT vendor, pickup_date, count(*) AS events, count(amount) AS priced, sum(amount) AS total FROM t GROUP BY ALL
"""


def with_line_fields(df: DataFrame, column: str = "_raw") -> DataFrame:
    """``df`` with ``fields``, the ``name=value`` pairs of a log line as a map; of a repeated name the
    first value counts, and quotes around a value are no part of it."""
    # The names are found once a line, in columns of their own, and not again for every pair.
    found = df.withColumns({f"__{name}": F.regexp_extract_all(column, F.lit(PAIR), F.lit(group))
                            for group, name in ((1, "names"), (2, "values"))}).withColumn("__first", F.array_distinct("__names"))
    values = F.transform("__first", lambda name: F.regexp_replace(
        F.element_at("__values", F.array_position("__names", name).cast("int")), r'(?s)^"(.*)"$', "$1"))
    return found.withColumn("fields", F.map_from_arrays("__first", values)).drop("__names", "__values", "__first")


def raw_field_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Every archived event with the fields that its raw log line holds."""
    use_utc(spark)
    return with_line_fields(tables.indexed_events(spark, base).select("index", "_cd", "_serial", "_time", "_raw")).drop("_raw")
