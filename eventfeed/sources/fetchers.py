"""Answers to query windows: what an ingest reads for each window it plans.

A fetch function takes the planned windows (``feed, index, search,
window_start, window_end``) and returns their events with the same columns and
the event's own.  Two are provided:

- ``archive_fetch`` joins the windows with an event archive, read by Spark;
- ``service_fetch`` asks a remote export service over HTTPS, one request per
  window, in parallel over the cluster, and decodes the responses.
"""

from __future__ import annotations

import base64
import os
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.functions.fields import field
from eventfeed.functions.times import parse_event_time
from eventfeed.operators.decode import VALID, decode_by_mode, flatten_results
from eventfeed.operators.joins import range_join

Fetch = Callable[[DataFrame], DataFrame]
Transport = Callable[[str, dict[str, str], dict[str, str]], tuple[int, str]]

WINDOW_COLUMNS = ["feed", "index", "window_start", "window_end"]
EVENT_COLUMNS = ["_cd", "_time", "vendor_name", "Trip_Pickup_DateTime"]


def archive_fetch(spark: SparkSession, path: str) -> Fetch:
    """Windows answered from the Parquet archive at ``path``.

    The windows' outer bounds become a filter of the scan; within them, time
    buckets pair events and windows, so an event is compared with few windows.
    """
    def fetch(windows: DataFrame) -> DataFrame:
        low, high = windows.agg(F.min("window_start"), F.max("window_end")).first()
        events = spark.read.parquet(path).select("index", *EVENT_COLUMNS).where(
            (F.col("_time") >= F.lit(low)) & (F.col("_time") < F.lit(high)))
        return range_join(events, windows.select(*WINDOW_COLUMNS), ["index"], "_time", "window_start", "window_end",
                          bucket_seconds=3600).select(*WINDOW_COLUMNS, *EVENT_COLUMNS)
    return fetch


def urllib_transport(url: str, params: dict[str, str], headers: dict[str, str]) -> tuple[int, str]:
    """POST form parameters and return (status, body)."""
    data = urllib.parse.urlencode(params).encode()
    request = urllib.request.Request(url, data=data, headers=headers, method="POST")
    with urllib.request.urlopen(request, timeout=300) as response:
        return response.status, response.read().decode("utf-8")


def basic_authorization(user_env: str, password_env: str) -> dict[str, str]:
    """The request header for the credentials in two environment variables; none where they are unset."""
    user, password = os.environ.get(user_env, ""), os.environ.get(password_env, "")
    token = base64.b64encode(f"{user}:{password}".encode()).decode()
    return {"Authorization": f"Basic {token}"} if user else {}


def service_fetch(url: str, output_mode: str = "json", user_env: str = "EXPORT_USER",
                  password_env: str = "EXPORT_PASSWORD", transport: Transport = urllib_transport) -> Fetch:
    """Windows answered by a remote export service.

    A request carries the window's search and its half-open time range.  A failed
    request or a body that does not decode fails the task, and with it the
    micro-batch, so that no progress passes a window without its events.
    """
    def request(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        headers = basic_authorization(user_env, password_env)
        for batch in batches:
            bodies = []
            for search, start, end in zip(batch["search"], batch["window_start"], batch["window_end"]):
                status, body = transport(url, {
                    "search": search, "output_mode": output_mode, "earliest_time": f"{start:%Y-%m-%dT%H:%M:%S.%f}",
                    "latest_time": f"{end:%Y-%m-%dT%H:%M:%S.%f}"}, headers)
                if status >= 400:
                    raise RuntimeError(f"export request failed with status {status}")
                bodies.append(body)
            yield batch[WINDOW_COLUMNS].assign(output_mode=output_mode, payload=bodies)

    def fetch(windows: DataFrame) -> DataFrame:
        spread = windows.repartition(windows.sparkSession.sparkContext.defaultParallelism)
        answers = spread.select(*WINDOW_COLUMNS, "search").mapInPandas(
            request, "feed string, index string, window_start timestamp, window_end timestamp, "
                     "output_mode string, payload string")
        failed = F.raise_error(F.concat(F.lit("a response does not decode: "), F.substring("payload", 1, 200)))
        decoded = decode_by_mode(answers).withColumn("events", F.when(F.col(VALID), F.col("events")).otherwise(failed))
        events = flatten_results(decoded.drop("payload"))
        return events.select(*WINDOW_COLUMNS, field("_cd").alias("_cd"), parse_event_time(field("_time")).alias("_time"),
                             field("vendor_name").alias("vendor_name"),
                             field("Trip_Pickup_DateTime").alias("Trip_Pickup_DateTime"))
    return fetch
