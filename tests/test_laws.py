"""Properties the jobs promise beyond their row sets: partition-scoped
rewrites, order-independent merges, compaction that keeps resume answers,
and decoders that undo encoders on awkward text."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from eventfeed.operators import progress as OP
from eventfeed.operators.decode import decode_by_mode, flatten_results
from eventfeed.plans import archive as A
from eventfeed.plans import progress as P
from tests.compare import canon


def bag(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def test_partition_rewrite_touches_only_its_partitions(spark, sf001, scratch):
    rows = A.archive_rows(spark, sf001)
    A.write_partitioned_archive(rows, scratch)
    before = bag(A.read_partitioned_archive(spark, scratch))
    A.write_partitioned_archive(rows.where(F.col("index") == "main"), scratch)
    assert bag(A.read_partitioned_archive(spark, scratch)) == before
    A.write_partitioned_archive(rows.where(F.col("index") == "main").limit(0), scratch)
    assert bag(A.read_partitioned_archive(spark, scratch)) == before


def test_one_task_writes_the_days_of_an_index_and_week(spark, sf001, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        A.write_partitioned_archive(A.archive_rows(spark, sf001), scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    written = A.read_partitioned_archive(spark, scratch).select(
        "index", F.date_trunc("week", "event_date").alias("week"), F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).distinct()
    assert written.count() == written.select("index", "week").distinct().count() > 1


def test_compaction_keeps_resume_answers(spark, sf001, odd):
    for base in (sf001, odd):
        feeds = spark.read.parquet(f"{base}/feeds.parquet")
        full = spark.read.parquet(f"{base}/feed_progress.parquet")
        small = P.compacted_progress(spark, base)
        assert bag(OP.resume_points(feeds, full)) == bag(OP.resume_points(feeds, small))
        assert bag(OP.last_good(full)) == bag(OP.last_good(small))


def test_dedup_is_idempotent(spark, sf001):
    once = A.event_dedup(spark, sf001)
    again = A.dedup_events(once.drop("copies"))
    assert again.where(F.col("copies") != 1).count() == 0
    assert bag(again.drop("copies")) == bag(once.drop("copies"))


def test_decoders_undo_encoders_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(
        F.col("doc_id"), F.col("text"), F.col("lang"), F.col("source"))
    # JSON: one response per language, one event per document.
    json_body = docs.groupBy("lang").agg(F.to_json(F.struct(F.collect_list(F.create_map(
        F.lit("doc_id"), F.col("doc_id").cast("string"), F.lit("text"), F.col("text"),
        F.lit("source"), F.col("source"))).alias("results"))).alias("payload"))
    # XML: the same events as <result><field name=".."><v>..</v></field></result>.
    xml_results = docs.select("lang", F.array(
        F.struct(F.lit("doc_id").alias("_name"), F.array(F.col("doc_id").cast("string")).alias("v")),
        F.struct(F.lit("text").alias("_name"), F.array(F.col("text")).alias("v")),
        F.struct(F.lit("source").alias("_name"), F.array(F.col("source")).alias("v"))).alias("field"))
    xml_body = xml_results.groupBy("lang").agg(F.collect_list(F.struct("field")).alias("result")).select(
        "lang", F.to_xml(F.struct("result"), {"rowTag": "results"}).alias("payload"))
    bodies = json_body.withColumn("output_mode", F.lit("json")).unionByName(
        xml_body.withColumn("output_mode", F.lit("xml")))
    events = flatten_results(decode_by_mode(bodies.withColumn("payload_id", F.monotonically_increasing_id())))
    got = events.select("output_mode", F.col("fields")["doc_id"].cast("bigint").alias("doc_id"),
                        F.col("fields")["text"].alias("text"), F.col("fields")["source"].alias("source"))
    expected = docs.select("doc_id", "text", "source")
    for mode in ("json", "xml"):
        assert bag(got.where(F.col("output_mode") == mode).drop("output_mode")) == bag(expected), mode


def test_json_body_must_be_exactly_one_document(spark):
    # Made-up response bodies: one good, the rest with content after the document.
    bodies = ['{"results":[{"a":"}"}]}', '{"results":[]}{"results":[]}', '{"results":[]} x',
              '{"results":[]},{"results":[]}', '{"results":[]}],[1', '  {"results":[{"b":"y"}]}  ']
    df = spark.createDataFrame([(i, "json", b) for i, b in enumerate(bodies)], "id INT, output_mode STRING, payload STRING")
    got = {r["id"]: r["decoded"] for r in decode_by_mode(df).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True}
