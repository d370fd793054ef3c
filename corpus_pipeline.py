"""Prepare a document corpus for training: from raw documents to token-budget batches.

The stages run in order, and each works on what the one before it kept:

1. ``language``: documents whose language cannot be told, as they hold no letter, go.
2. ``near_duplicates``: one document of each group of near duplicates stays.
3. ``benchmark``: documents that contain items of the benchmark go.
4. ``secrets``: keys and tokens in the texts are masked.
5. ``packing``: every document gets its length bucket and batch.

A stage takes ``(spark, docs, base)``.  All but the last return the columns of
``docs``.  Decisions hold for a row's own doc_id and text, so rows without a doc_id, or with that of
another text, are judged like any other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm import decontamination, language_id, packing, secrets, simhash
from eventfeed.llm.staging import staged
from eventfeed.tables import read_table

KEY = "__row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that only rows with the same doc_id and text share."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def _texts(docs: DataFrame, *others: Column) -> DataFrame:
    """The texts as the operators take them, known by their keys."""
    return _keyed(docs).select(F.col(KEY).alias("doc_id"), "text", *others)


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a doc_id of ``found``.  The keys are written
    first, so that Spark knows their size and broadcasts them only if they are few."""
    dropped = staged(found.select(F.col("doc_id").alias(KEY)).distinct(), "dropped_documents")
    return _keyed(docs).join(dropped, KEY, "left_anti").select(docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters.

    Where no row names its language there is no profile to learn; one that stands
    for any language then takes all texts with letters.
    """
    profiles = language_id.learn_profiles(docs) or {"any": np.full(language_id.DIMENSIONS, language_id.DIMENSIONS**-0.5)}
    found = language_id.identify(_texts(docs), profiles)
    return _without(docs, found.where(F.col("lang_pred") == language_id.UNDETERMINED))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the smallest doc_id of every group of near duplicates (4-word shingles,
    at most 4 differing bits), and one of several equal rows."""
    groups = staged(simhash.near_duplicates(_texts(docs), width=4, max_bits=4).groupBy("doc_id").agg(
        F.first("component_id").alias("group"), F.count("*").alias("rows")), "near_duplicates")
    ids = _keyed(docs).select(F.col("doc_id").alias("id"), F.col(KEY).alias("doc_id"))
    kept = groups.join(ids, "doc_id").groupBy("group").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "doc_id", "rows")).alias("kept")).select("kept.*")
    kept = staged(kept.select("doc_id", "rows"), "kept_documents")
    rest = _without(docs, groups.join(kept, "doc_id", "left_anti"))
    repeated = staged(kept.where("rows > 1").select(F.col("doc_id").alias(KEY)), "repeated_documents")
    once = _keyed(rest).join(repeated, KEY, "left_semi").dropDuplicates([KEY])
    return _keyed(rest).join(repeated, KEY, "left_anti").select(docs.columns).union(once.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item to at least 0.8 of its 5-word shingles."""
    return _without(docs, decontamination.contained_items(_texts(docs), read_table(spark, base, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask the secrets in all texts; no document goes."""
    known = _keyed(docs).withColumnsRenamed({"doc_id": "__own_id", KEY: "doc_id"})
    masked = secrets.mask_secrets(known, secrets.find_secrets(_texts(docs, F.col("source").alias("path"))))
    return masked.drop("doc_id").withColumnRenamed("__own_id", "doc_id").select(docs.columns)


def make_batches(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document with its text and other columns, its tokens, length bucket and batch."""
    return packing.pack(docs.withColumn("n_tokens", packing.word_tokens()))


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", make_batches),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of ``base``; each stage's result is written before the next begins."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)
