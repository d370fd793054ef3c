"""Removing passages that a corpus holds more than once.

A byte goes if any string of ``length`` bytes around it also starts earlier: in a
text with a smaller doc_id, or further ahead in the same text.

Equal strings share an anchor (see ``anchors``), so only stretches with equal
anchors are ever compared.  Of stretches with equal content all but the earliest
repeat as a whole.  What is left of each anchor, its earliest stretch of every
content, goes into suffix arrays, where strings with a common prefix of ``length``
bytes are neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfeed.llm.anchors import stretches
from eventfeed.llm.staging import staged
from eventfeed.llm.suffixes import common_prefixes, suffix_array
from eventfeed.llm.textbatch import mixed, pieces, span_hashes, text_bytes
from eventfeed.tables import read_table

#: Bytes that one suffix array covers, on average.
ARRAY_BYTES = 2 << 20
#: An anchor with more contents than this is compared string by string, not in one array.
ARRAY_CONTENTS = 20_000


def _stretch_rows(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of the texts as (key, content, doc, start, number, known).

    ``known`` marks a stretch that another of the same batch, earlier and with equal
    content, already proves a repeat.  It needs no comparison, so its key scatters
    it; the others have their anchor as key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            found = stretches(data, bounds, length)
            doc = batch.column("doc").to_numpy(zero_copy_only=False)[found.text]
            start = found.start - bounds[found.text]
            content = span_hashes(data, found.start, found.start + found.number + length - 1)
            order = np.lexsort((start, doc, content, found.anchor))
            same = (np.diff(content[order]) == 0) & (np.diff(found.anchor[order]) == 0)
            same &= (np.diff(doc[order]) != 0) | (np.diff(start[order]) != 0)
            known = np.zeros(len(order), bool)
            known[order[1:][same]] = True
            key = np.where(known, mixed(doc.astype(np.uint64) + start.astype(np.uint64)), found.anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc), pa.array(start, pa.int32()),
                 pa.array(found.number, pa.int32()), pa.array(known)], ["key", "content", "doc", "start", "number", "known"])
    return docs.mapInArrow(run, "key long, content long, doc long, start int, number int, known boolean")


def repeated_starts(texts: list[bytes], order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes in ``texts`` that also start earlier: the text's index and the place in it.

    ``order`` ranks the texts from the earliest; a string ahead in a text is earlier than one after it.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    suffixes = suffix_array(data, length)
    group = np.cumsum(common_prefixes(data, suffixes, length) < length)
    text = np.searchsorted(begin, suffixes, "right") - 1
    place = suffixes - begin[text]
    whole = place + length <= sizes[text]
    group, text, place = group[whole], text[whole], place[whole]
    by = np.lexsort((place, order[text], group))
    later = by[1:][np.diff(group[by]) == 0]
    return text[later], place[later]


def _compare(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0

        def compared() -> pa.RecordBatch:
            doc, start = (np.array([r[i] for r in held], np.int64) for i in (1, 2))
            order = np.empty(len(held), np.int64)
            order[np.lexsort((start, doc))] = np.arange(len(held))
            text, place = repeated_starts([r[3] for r in held], order, length)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc[text]), pa.array(start[text] + place, pa.int32()), pa.array(np.ones(len(text)), pa.int32())],
                ["doc", "start", "number"])

        # Rows come in order of their anchors; an array ends where an anchor does.
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "doc", "start", "bytes"))):
                if size >= ARRAY_BYTES and row[0] != held[-1][0]:
                    yield compared()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield compared()
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "ranges"))):
                text = text or b""
                digest, spans, removed, end = hashlib.sha256(), 0, 0, 0
                for start, number in sorted((r["start"], r["number"]) for r in ranges or ()):
                    if start > end or not spans:
                        digest.update(text[end:start])
                        spans, end = spans + 1, start
                    stop = max(end, start + number + length - 1)
                    removed, end = removed + stop - end, stop
                digest.update(text[end:])
                rows.append((doc, len(text), removed, spans, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return run


def repeated_ranges(docs: DataFrame, length: int = 100, most_contents: int = ARRAY_CONTENTS) -> DataFrame:
    """(doc, start, number) of repeated strings in ``docs`` (doc, text): ``number``
    consecutive strings of ``length`` bytes from ``start`` on.  Ranges may overlap."""
    rows = _stretch_rows(docs, length).repartition("key")
    same = Window.partitionBy("key", "content").orderBy("doc", "start")
    rows = rows.withColumn("repeat", F.col("known") | (F.rank().over(same) > 1))
    contents = F.sum((~F.col("repeat")).cast("long")).over(Window.partitionBy("key"))
    found = staged(rows.withColumn("contents", contents).where("repeat or contents > 1").select(
        "key", "doc", "start", "number", "repeat", "contents"), "repeated_stretches")
    texts = docs.select("doc", F.encode("text", "UTF-8").alias("text"))
    cut = found.where("not repeat").join(texts, "doc").select(
        "key", "doc", "start", "number", "contents",
        F.expr(f"substring(text, start + 1, number + {length - 1})").alias("bytes"))
    arrays = (cut.where(F.col("contents") <= most_contents).select("key", "doc", "start", "bytes").repartition("key")
              .dropDuplicates(["key", "doc", "start"]).sortWithinPartitions("key")
              .mapInArrow(_compare(length), "doc long, start int, number int"))
    # A very common anchor's strings are grouped one by one, with partial minima, so that no task gets them all.
    strings = cut.where(F.col("contents") > most_contents).select(
        "doc", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("number") - 1)).alias("at")).select(
        F.expr(f"substring(bytes, at + 1, {length})").alias("string"),
        F.struct("doc", (F.col("start") + F.col("at")).alias("start")).alias("place"))
    firsts = strings.groupBy("string").agg(F.min("place").alias("first"))
    others = strings.join(firsts, "string").where("place <> first").select("place.doc", "place.start", F.lit(1).alias("number"))
    return found.where("repeat").select("doc", "start", "number").union(arrays).union(others)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes and are judged as they came, not by what is left of
    others.  A null text is an empty one.  A doc_id must name one text; rows that
    repeat both are all judged like the first.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    ranges = repeated_ranges(docs, length).groupBy("doc").agg(F.collect_list(F.struct("start", "number")).alias("ranges"))
    return docs.select("doc", F.encode("text", "UTF-8").alias("text")).join(ranges, "doc", "left").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of all documents without strings of 100 bytes that also start earlier."""
    return without_repeats(read_table(spark, base, "documents"), length=100)
