"""Micro-batch ingest of an archive as its files land, late events included.

Where ``eventfeed.streaming.ingest`` asks for one time window after another, this ingest
takes in each file of the archive once, whatever times its events have.  An event that is
indexed long after its time still arrives, in the batch of the file that brings it.

For every micro-batch the sink

1. joins the new events with the feeds that read their index, from each feed's resume point on;
2. passes them through the user's function, if any, and writes them to ``output/batch_id=<id>``;
3. writes the number of events, batches without any included;
4. appends each saving feed's progress: the time by which the archive's events were indexed;
5. writes the feeds' positions for the next batch.

Folders carry the batch id and are overwritten on replay.  A batch reads only the position
that the one before it left, so its cost does not grow with the length of the run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventfeed.functions.times import epoch_seconds_text_to_ts, format_bound, ts_lit
from eventfeed.operators.joins import join_small
from eventfeed.sources.sinks import batch_ids, batch_path, path_exists, read_batches, touch, write_batch, write_records
from eventfeed.streaming.arrival import file_stream
from eventfeed.streaming.ingest import COUNTS_SCHEMA, IngestLayout, InjectedFailure

POSITION_SCHEMA = ("feed STRING, index STRING, resume_at TIMESTAMP, position TIMESTAMP, save_progress BOOLEAN, "
                   "generation BIGINT, moved BOOLEAN")
RECORD_COLUMNS = ["feed", "_cd", "_time", "vendorName", "TipPickupDateTime"]

BatchFunction = Callable[[DataFrame, int], DataFrame]


def landed_rows(events: DataFrame, feeds: DataFrame, as_of: str | None) -> DataFrame:
    """The typed ride records of ``events`` that each of ``feeds`` reads, up to ``as_of``."""
    if as_of:
        events = events.where(F.col("_time") < ts_lit(as_of))
    met = join_small(events, feeds.select("feed", "index", "resume_at"), "index").where(F.col("_time") >= F.col("resume_at"))
    return met.select("feed", "_cd", "_time", F.col("vendor_name").alias("vendorName"),
                      F.col("Trip_Pickup_DateTime").alias("TipPickupDateTime"))


def start_landed_ingest(spark: SparkSession, archive: str, feeds: DataFrame, layout: IngestLayout, *, as_of: str | None = None,
                        transform: BatchFunction | None = None, every: str | None = "60 seconds", files_per_batch: int = 1000,
                        fail_after_write_of: int | None = None) -> StreamingQuery:
    """Start, or resume, the ingest of the files at ``archive`` for ``feeds`` (feed, index, resume_at,
    save_progress, generation).  They count only at the first start.

    With ``every`` it runs until it is stopped; without, it ends once all files are read.
    """
    if not path_exists(spark, f"{layout.checkpoint}/offsets"):
        if batch_ids(spark, layout.output):
            # Batch ids start at 0 with a new checkpoint and would overwrite earlier batches.
            raise ValueError(f"output {layout.output} holds batches but checkpoint {layout.checkpoint} is new")
        write_records(feeds.select("feed", "index", "resume_at", F.col("resume_at").alias("position"), "save_progress", "generation",
                                   F.lit(False).alias("moved")), layout.state, -1)

    def sink(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        before = read_batches(spark, layout.state, POSITION_SCHEMA, only=batch_id - 1).drop("batch_id")
        rows = landed_rows(events, before, as_of)
        write_batch(rows if transform is None else transform(rows, batch_id), layout.output, batch_id)
        written = spark.read.parquet(batch_path(layout.output, batch_id)).count()
        write_batch(spark.createDataFrame([(written,)], COUNTS_SCHEMA), layout.batch_counts, batch_id)
        marker = f"{layout.root}/.failed-once"
        if batch_id == fail_after_write_of and not path_exists(spark, marker):
            touch(spark, marker)
            raise InjectedFailure(f"stopped after writing batch {batch_id}, before its commit")
        reached = events.agg(F.max(epoch_seconds_text_to_ts("_indextime"))).first()[0]
        end = F.least(F.lit(reached).cast("timestamp"), ts_lit(as_of)) if as_of else F.lit(reached).cast("timestamp")
        now = before.withColumn("moved", F.coalesce(end > F.col("position"), F.lit(False))).withColumn(
            "position", F.greatest("position", end))
        write_records(now, layout.state, batch_id)
        saved = read_batches(spark, layout.state, POSITION_SCHEMA, only=batch_id).where("save_progress and moved")
        write_batch(saved.select("feed", (F.col("generation") + batch_id + 1).alias("generation"), format_bound("position").alias("value")),
                    layout.progress, batch_id)

    stream = file_stream(spark, archive, files_per_batch).select(
        "index", "_cd", "_time", "_indextime", "vendor_name", "Trip_Pickup_DateTime")
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", layout.checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def run_landed_ingest(spark: SparkSession, archive: str, feeds: DataFrame, layout: IngestLayout, **options: object) -> None:
    """Ingest all files that have landed and not been read yet."""
    start_landed_ingest(spark, archive, feeds, layout, every=None, **options).awaitTermination()
