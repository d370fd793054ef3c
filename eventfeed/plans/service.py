"""Jobs over what a live service answers while feeds poll it: ingest, polling and reading a stretch of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventfeed import tables
from eventfeed.functions.times import format_bound, parse_event_time, ts_lit
from eventfeed.operators.decode import json_events, json_results_valid, parse_json_sets, trimmed
from eventfeed.session import new_run_dir, use_utc
from eventfeed.sources.responses import read_responses
from eventfeed.sources.sinks import path_exists, read_batches, stored, write_batch, write_records
from eventfeed.streaming.arrival import file_stream
from eventfeed.streaming.outages import outages, watch_batch
from eventfeed.streaming.windowstate import ANSWER, AT, STATE_SCHEMA, advanced, first_state, response_windows

RESPONSE_SCHEMA = ("response_id BIGINT, feed STRING, window_start TIMESTAMP, window_end TIMESTAMP, received_at TIMESTAMP, body STRING, "
                   "events ARRAY<MAP<STRING, STRING>>")
RECORD_SCHEMA = ("response_id BIGINT, event_no BIGINT, feed STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
                 "_time TIMESTAMP, vendorName STRING, TipPickupDateTime STRING")
PROGRESS_SCHEMA = "feed STRING, generation BIGINT, value STRING"
ANSWER_SCHEMA = ("feed STRING, window_start TIMESTAMP, window_end TIMESTAMP, event_no BIGINT, _time TIMESTAMP, vendorName STRING, "
                 "TipPickupDateTime STRING")


def decoded_responses(responses: DataFrame) -> DataFrame:
    """Responses with the events of all their result sets, one JSON document a line;
    ``events`` is null where any line is not a complete result set."""
    lines = F.filter(F.transform(F.split("body", "\n"), trimmed), lambda line: line != "")
    sets = responses.withColumn("sets", parse_json_sets(lines))
    valid = F.forall("sets", json_results_valid)
    return sets.select("response_id", "feed", "window_start", "window_end", "received_at", "body",
                       F.when(valid, F.flatten(F.transform("sets", json_events))).alias("events"))


def typed_events(decoded: DataFrame) -> DataFrame:
    """One row per event of the usable responses, numbered from 0 over all result sets of a body."""
    event = F.col("event")
    return decoded.select("response_id", "feed", "window_start", "window_end", F.posexplode("events").alias("event_no", "event")).select(
        "response_id", F.col("event_no").cast("bigint").alias("event_no"), "feed", "window_start", "window_end",
        parse_event_time(event["_time"]).alias("_time"), event["vendor_name"].alias("vendorName"),
        event["Trip_Pickup_DateTime"].alias("TipPickupDateTime"))


def answered_events(spark: SparkSession, root: str, state: DataFrame) -> DataFrame:
    """The events of the responses that ``state`` marks as answers, from the batches in which they landed."""
    answers = state.where(F.col("role") == ANSWER).select("response_id", "landed")
    landed = [r[0] for r in answers.select("landed").distinct().collect()]
    responses = read_batches(spark, f"{root}/responses", RESPONSE_SCHEMA, only=landed or [0])
    return typed_events(responses.join(answers, "response_id", "left_semi")).drop("response_id")


def start_service_ingest(spark: SparkSession, responses: str, feeds: DataFrame, root: str, every: str | None = "60 seconds",
                         files_per_batch: int = 1000) -> StreamingQuery:
    """Ingest the responses that land at ``responses`` until the query is stopped; without ``every``, until all are read.

    Each micro-batch writes its decoded responses, its typed records, their number
    and its undecodable responses under its batch id.  Feeds that save progress then get
    the end of their unbroken run of windows with a decodable response, where it has moved.

    ``answers`` holds the same events as polled: each feed asks for one window after another, and a
    request's first usable response answers it, however often a window was polled.  Other jobs can read
    the folder as a stream.
    """
    if not path_exists(spark, f"{root}/checkpoint/offsets"):
        write_records(first_state(feeds), f"{root}/state", -1)
    saving = feeds.where("save_progress").select("feed")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(decoded_responses(batch), f"{root}/responses", batch_id)
        decoded = read_batches(spark, f"{root}/responses", RESPONSE_SCHEMA, only=batch_id).drop("batch_id")
        write_batch(typed_events(decoded), f"{root}/output", batch_id)
        write_batch(decoded.agg(F.coalesce(F.sum(F.size("events")), F.lit(0)).alias("events")), f"{root}/batch_counts", batch_id)
        write_batch(decoded.where("events is null and body is not null").drop("events"), f"{root}/quarantine", batch_id)
        before = read_batches(spark, f"{root}/state", STATE_SCHEMA, only=batch_id - 1)
        write_batch(advanced(before, response_windows(decoded, batch_id)), f"{root}/state", batch_id)
        state = read_batches(spark, f"{root}/state", STATE_SCHEMA, only=batch_id)
        write_batch(answered_events(spark, root, state), f"{root}/answers", batch_id)
        write_batch(state.where((F.col("role") == AT) & F.col("done")).join(saving, "feed", "left_semi").select(
            "feed", F.lit(batch_id).cast("bigint").alias("generation"), format_bound(F.timestamp_micros("start")).alias("value")),
            f"{root}/progress", batch_id)

    writer = file_stream(spark, responses, files_per_batch).writeStream.foreachBatch(sink).option(
        "checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def ingest_responses(spark: SparkSession, base: str, root: str, files_per_batch: int = 1000) -> None:
    """Ingest every response that has landed and was not read by an earlier run in ``root``."""
    use_utc(spark)
    start_service_ingest(spark, tables.table_path(base, "service_responses"), tables.feeds(spark, base), root, None,
                         files_per_batch).awaitTermination()


def service_response_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed records of every decodable service response that has landed so far."""
    root = out_dir or new_run_dir(spark, "service_response_ingest")
    ingest_responses(spark, base, root)
    return read_batches(spark, f"{root}/output", RECORD_SCHEMA).drop("batch_id")


def service_polling_source(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The events of each feed's windows, polled one after another from its start.  A feed
    waits at the first request without an answer."""
    root = out_dir or new_run_dir(spark, "service_polling_source")
    ingest_responses(spark, base, root)
    return read_batches(spark, f"{root}/answers", ANSWER_SCHEMA).drop("batch_id")


def start_outage_watch(spark: SparkSession, responses: str, root: str, every: str | None = "60 seconds",
                       files_per_batch: int = 1000) -> StreamingQuery:
    """Watch the responses that land at ``responses`` until the query is stopped; without ``every``, until all are read.

    An alert is raised in the batch in which a feed's responses begin to fail, and closed in that of its
    next usable one.  Other jobs can read the ``alerts`` folder as a stream.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(decoded_responses(batch), f"{root}/responses", batch_id)
        watch_batch(read_batches(spark, f"{root}/responses", RESPONSE_SCHEMA, only=batch_id), root, batch_id)

    writer = file_stream(spark, responses, files_per_batch).writeStream.foreachBatch(sink).option(
        "checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def feed_outage_alerts(spark: SparkSession, base: str, out_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Each feed's outages: when its responses began to fail, when they recovered, and what was lost."""
    use_utc(spark)
    root = out_dir or new_run_dir(spark, "feed_outage_alerts")
    start_outage_watch(spark, tables.table_path(base, "service_responses"), root, None, files_per_batch).awaitTermination()
    return outages(spark, root)


def service_range_source(spark: SparkSession, base: str, earliest: str = "2011-08-10 11:59:00",
                         latest: str = "2011-08-11 20:00:00", out_dir: str | None = None) -> DataFrame:
    """The events that the service holds for a stretch of time, with all their fields.

    Only responses whose window meets the stretch are read.  Of several usable responses to
    one window of a feed the first counts.
    """
    use_utc(spark)
    met = read_responses(spark, tables.table_path(base, "service_responses")).where(
        (F.col("window_start") < ts_lit(latest)) & (F.col("window_end") > ts_lit(earliest)))
    usable = stored(decoded_responses(met).where("events is not null").drop("body"),
                    out_dir or new_run_dir(spark, "service_range_source"))
    first = usable.groupBy("feed", "window_start", "window_end").agg(F.min("response_id").alias("response_id"))
    events = usable.join(first.select("response_id"), "response_id", "left_semi").select(
        "response_id", "feed", "window_start", "window_end", F.posexplode("events").alias("event_no", "fields")).withColumn(
        "_time", parse_event_time(F.col("fields")["_time"]))
    return events.where((F.col("_time") >= F.greatest("window_start", ts_lit(earliest)))
                        & (F.col("_time") < F.least("window_end", ts_lit(latest)))).select(
        "response_id", F.col("event_no").cast("bigint").alias("event_no"), "feed", "_time", "fields")
