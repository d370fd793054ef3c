"""The generic per-batch sink over Spark's own file stream: a stream of
several batches equals the batch read, and counts add up."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from eventfeed.streaming.batches import batch_counts, read_sink, with_batch_count, write_batches
from tests.compare import assert_same


def test_file_stream_batches_equal_batch_read(spark, sf001, scratch):
    # Three input files so the stream runs several micro-batches.
    src = f"{scratch}/in"
    os.makedirs(src)
    events = spark.read.parquet(f"{sf001}/indexed_events.parquet").select("index", "_cd", "_time")
    for n, day in enumerate(("2011-08-10", "2011-08-11", "2011-08-12")):
        events.where(F.to_date("_time") == day).coalesce(1).write.parquet(f"{scratch}/part{n}")
        for name in os.listdir(f"{scratch}/part{n}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{scratch}/part{n}/{name}", f"{src}/{n}.parquet")
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(src)
    query = write_batches(with_batch_count(stream), f"{scratch}/out", f"{scratch}/ck", processing_time="0 seconds")
    query.processAllAvailable()
    query.stop()
    got = read_sink("index STRING, _cd STRING, _time TIMESTAMP", f"{scratch}/out", spark)
    assert got.select("batch_id").distinct().count() == 3
    assert_same(got.drop("batch_id"), sf001, """SELECT "index", _cd, _time FROM indexed_events
        WHERE CAST(_time AS DATE) IN (DATE '2011-08-10', DATE '2011-08-11', DATE '2011-08-12')""")
    assert batch_counts(got).agg(F.sum("events")).first()[0] == got.count()
