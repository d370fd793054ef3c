"""Micro-batch ingest of feeds into per-batch Parquet output, with counts,
window records and saved progress, exactly once across restarts.

One streaming query serves every feed.  Its source only ticks; what a
micro-batch does follows from the state that the batch before it left: each
feed's position, the width of its next window, and how long fetches took.  For
every micro-batch the sink

1. plans each feed's next windows and fetches their events;
2. passes the events through the user's function, if any, and writes them to
   ``output/batch_id=<id>``;
3. writes the batch's event count and its windows, empty ones included;
4. appends each saving feed's progress, the end of its last window;
5. writes the state for the next batch.

Every folder carries the batch id and is overwritten on replay.  A batch that is
interrupted anywhere runs again under its id, from the same state, so it plans
the same windows: nothing is lost or written twice, and progress never moves back.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventfeed.functions.times import format_bound, seconds_between, ts_lit
from eventfeed.operators.windows import FIRST_WINDOW_SECONDS, query_windows
from eventfeed.sources.fetchers import Fetch
from eventfeed.sources.sinks import batch_ids, path_exists, read_batches, touch, write_batch, write_records
from eventfeed.tables import spread

BOUNDS_SCHEMA = ("feed STRING, _cd STRING, _time TIMESTAMP, vendorName STRING, TipPickupDateTime STRING, "
                 "window_start TIMESTAMP, window_end TIMESTAMP")
WINDOWS_SCHEMA = ("feed STRING, window_start TIMESTAMP, window_end TIMESTAMP, event_count BIGINT, "
                  "fetch_ms BIGINT, next_width BIGINT")
DONE_SCHEMA = "feed STRING, window_start TIMESTAMP, window_end TIMESTAMP"
COUNTS_SCHEMA = "events BIGINT"
PROGRESS_SCHEMA = "feed STRING, generation BIGINT, value STRING"
STATE_SCHEMA = ("feed STRING, index STRING, search STRING, position TIMESTAMP, width BIGINT, cap BIGINT, "
                "fetch_ms BIGINT, fetched_seconds BIGINT, save_progress BOOLEAN, generation BIGINT")

BatchFunction = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class IngestLayout:
    """Folders of one ingest.  ``progress_table`` may be shared by several ingests,
    so that one resumes where another ended."""

    root: str
    progress_table: str | None = None

    def __getattr__(self, name: str) -> str:
        if name in ("output", "checkpoint", "batch_counts", "windows", "state", "done", "refused"):
            return f"{self.root}/{name}"
        raise AttributeError(name)

    @property
    def progress(self) -> str:
        """This ingest's part of the progress table."""
        return f"{self.progress_table or self.root + '/progress'}/{self.root.rstrip('/').rpartition('/')[2]}"


class InjectedFailure(RuntimeError):
    """Raised on purpose between a batch's write and its commit."""


def typed_rows(events: DataFrame) -> DataFrame:
    """The typed ride record with the bounds of its window."""
    return events.select("feed", "_cd", "_time", F.col("vendor_name").alias("vendorName"),
                         F.col("Trip_Pickup_DateTime").alias("TipPickupDateTime"), "window_start", "window_end")


def start_state(feeds: DataFrame) -> DataFrame:
    """The state before the first batch, for ``feeds`` (feed, index, search, resume_at,
    cap, save_progress, generation): a first window of ten seconds, and no fetch seen."""
    none = F.lit(0).cast("long")
    return feeds.select("feed", "index", "search", F.col("resume_at").alias("position"),
                        F.lit(FIRST_WINDOW_SECONDS).cast("long").alias("width"), "cap", none.alias("fetch_ms"),
                        none.alias("fetched_seconds"), "save_progress", "generation")


class IngestSink:
    """The ``foreachBatch`` function of an ingest."""

    def __init__(self, layout: IngestLayout, fetch: Fetch, stop: Callable[[], Column], transform: BatchFunction | None,
                 span_seconds: int, fail_after_write_of: int | None):
        self.layout, self.fetch, self.stop, self.transform = layout, fetch, stop, transform
        self.span_seconds, self.fail_after_write_of = span_seconds, fail_after_write_of
        self.caught_up = threading.Event()

    def __call__(self, tick: DataFrame, batch_id: int) -> None:
        spark, layout = tick.sparkSession, self.layout
        before = max(i for i in batch_ids(spark, layout.state) if i < batch_id)
        state = read_state(spark, layout, before)
        planned = query_windows(spread(state), self.stop(), self.span_seconds).join(
            state.select("feed", "index", "search"), "feed").persist()
        try:
            if planned.isEmpty():
                self.caught_up.set()
                return
            events = self.fetch(planned).persist()
            try:
                self._store(state, planned, events, batch_id)
            finally:
                events.unpersist()
        finally:
            planned.unpersist()

    def _store(self, state: DataFrame, planned: DataFrame, events: DataFrame, batch_id: int) -> None:
        spark, layout = state.sparkSession, self.layout
        rows = typed_rows(events)
        if self.transform is not None:
            rows = self.transform(rows, batch_id)
        seen = Observation(f"ingest_batch_{batch_id}")
        began = time.monotonic()
        write_batch(rows.observe(seen, F.count(F.lit(1)).alias("events")), layout.output, batch_id)
        took_ms = int((time.monotonic() - began) * 1000)
        write_batch(spark.createDataFrame([(int(seen.get.get("events", 0)),)], COUNTS_SCHEMA), layout.batch_counts, batch_id)
        keys = ["feed", "window_start", "window_end"]
        counts = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("event_count"))
        # All windows of a batch are fetched by one job, so they share its time.
        write_records(planned.join(counts, keys, "left").select(
            *keys, F.coalesce("event_count", F.lit(0)).alias("event_count"), F.lit(took_ms).cast("long").alias("fetch_ms"),
            "next_width"), layout.windows, batch_id)
        marker = f"{layout.root}/.failed-once"
        if batch_id == self.fail_after_write_of and not path_exists(spark, marker):
            touch(spark, marker)
            raise InjectedFailure(f"stopped after writing batch {batch_id}, before its commit")
        last = planned.groupBy("feed").agg(
            F.max("window_end").alias("end"), F.max_by("next_width", "window_no").alias("next"),
            F.sum(seconds_between("window_start", "window_end")).cast("long").alias("seconds"))
        now = state.join(last, "feed", "left").withColumns({
            "position": F.coalesce("end", "position"), "width": F.coalesce("next", "width"),
            "fetch_ms": F.col("fetch_ms") + F.when(F.col("end").isNotNull(), took_ms).otherwise(0),
            "fetched_seconds": F.col("fetched_seconds") + F.coalesce("seconds", F.lit(0))})
        write_records(now.where(F.col("save_progress") & F.col("end").isNotNull()).select(
            "feed", (F.col("generation") + batch_id + 1).alias("generation"), format_bound("position").alias("value")),
            layout.progress, batch_id)
        write_records(now.drop("end", "next", "seconds"), layout.state, batch_id)
        if read_state(spark, layout, batch_id).where(F.col("position") < self.stop()).isEmpty():
            self.caught_up.set()


def read_state(spark: SparkSession, layout: IngestLayout, batch_id: int) -> DataFrame:
    return read_batches(spark, layout.state, STATE_SCHEMA, only=batch_id).drop("batch_id")


def start_ingest(spark: SparkSession, feeds: DataFrame, layout: IngestLayout, fetch: Fetch, *, as_of: str | None = None,
                 settle_seconds: int = 0, transform: BatchFunction | None = None, once: bool = False,
                 every: str = "60 seconds", span_seconds: int = 14 * 86_400,
                 fail_after_write_of: int | None = None) -> tuple[StreamingQuery, IngestSink]:
    """Start, or resume, the ingest of ``feeds`` (see ``start_state``).

    Without ``as_of`` it follows the present, ``settle_seconds`` behind it, until
    the query is stopped.  A micro-batch covers up to ``span_seconds`` of each feed's
    event time.  ``once`` runs a single micro-batch.  The feeds count only
    at the first start; a restart goes on from its own state.
    """
    if not path_exists(spark, f"{layout.checkpoint}/offsets"):
        if batch_ids(spark, layout.output):
            # Batch ids start at 0 with a new checkpoint and would overwrite earlier batches.
            raise ValueError(f"output {layout.output} holds batches but checkpoint {layout.checkpoint} is new")
        write_records(start_state(feeds), layout.state, -1)

    def stop() -> Column:
        return ts_lit(as_of) if as_of else F.current_timestamp() - F.expr(f"INTERVAL {settle_seconds} SECONDS")

    sink = IngestSink(layout, fetch, stop, transform, span_seconds, fail_after_write_of)
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = ticks.writeStream.foreachBatch(sink).option("checkpointLocation", layout.checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)).start(), sink


def run_ingest(spark: SparkSession, feeds: DataFrame, layout: IngestLayout, fetch: Fetch, as_of: str, *,
               once: bool = False, **options: object) -> None:
    """Run (or resume) the ingest until every feed has reached ``as_of``, or for one micro-batch.

    Each start runs one micro-batch and ends by itself, so no query is stopped within a batch.
    """
    while True:
        query, sink = start_ingest(spark, feeds, layout, fetch, as_of=as_of, once=True, **options)
        query.awaitTermination()
        if once or sink.caught_up.is_set():
            return


def ingested(spark: SparkSession, layout: IngestLayout, carry_bounds: bool = False) -> DataFrame:
    """Everything the ingest wrote, read back from the per-batch folders."""
    rows = read_batches(spark, layout.output, BOUNDS_SCHEMA).drop("batch_id")
    return rows if carry_bounds else rows.drop("window_start", "window_end")


def saved_progress(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The progress rows that this ingest appended."""
    return read_batches(spark, layout.progress, PROGRESS_SCHEMA).drop("batch_id")


def progress_table(spark: SparkSession, path: str) -> DataFrame:
    """The progress rows of every ingest that shares the table at ``path``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def batch_counts(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Events written by each micro-batch, batches with only empty windows included."""
    return read_batches(spark, layout.batch_counts, COUNTS_SCHEMA)


def report_done(windows: DataFrame, layout: IngestLayout, batch_id: int) -> None:
    """Downstream code's report that it has finished ``windows`` (feed, window_start,
    window_end) of a batch.  A repeated report replaces the batch's earlier one."""
    write_batch(windows.select("feed", "window_start", "window_end").distinct(), layout.done, batch_id)


def stored_windows(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The windows that each micro-batch stored, as a window log; ``done`` where downstream code reported so."""
    keys = ["feed", "window_start", "window_end"]
    done = read_batches(spark, layout.done, DONE_SCHEMA).select(*keys).distinct().withColumn("done", F.lit(True))
    return read_batches(spark, layout.windows, WINDOWS_SCHEMA).drop("next_width").join(done, keys, "left").withColumn(
        "done", F.coalesce("done", F.lit(False)))
