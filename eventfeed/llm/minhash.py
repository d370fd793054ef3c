"""Groups of near-duplicate texts by the Jaccard similarity of their word shingles.

A text's signature is a SuperMinHash: every shingle draws a random order of the
signature's places and, for the j-th place in it, a value between j and j + 1; a
place keeps the least value drawn for it.  The values of one shingle are tied by its
order, which makes estimates less noisy than independent hashes, and the drawing
ends once no place can still improve: after one draw a shingle for all but short texts.

Texts with equal sets are one node.  Nodes that agree in a whole band of the
signature share a bucket and are candidates; every link is confirmed on the full sets:

1. Each node is compared with the most central node of each of its buckets, that is
   the one that shares most buckets with others.  This joins most of a group at a
   cost in proportion to its size.
2. Where nodes of a bucket are still apart, an exact search takes over.  Sets that are
   similar enough share one of their rarest shingles (those few that can be missing from
   the other set, and one more), so only nodes of different groups with such a shingle in
   common are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfeed.llm.components import connected_components
from eventfeed.llm.staging import staged
from eventfeed.llm.textbatch import BASE, LOWER, mixed, pieces, shingle_hashes, span_hashes, text_bytes, word_bounds
from eventfeed.tables import read_table

#: Signature values in a band, and bands.  Sets of similarity 0.85 share no band about
#: twice in a million cases; sets of similarity 0.3 share one in 2 of 100.
ROWS, BANDS = 6, 28
SIZE = ROWS * BANDS
#: Texts whose signatures are worked out together.
_TEXTS = 2048
_FRACTION_BITS, _PICK_BITS = 40, 24
_SET_SCHEMA = "low long, high long, hashes array<long>"


def shingle_sets(texts: pa.Array, width: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles, and ``len + 1`` offsets.

    A text with fewer than ``width`` words has one shingle of all its words; one
    without words, or a null text, has none.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, bounds)
    words = span_hashes(data, starts, ends)
    hashes, begin = shingle_hashes(words, first, width)
    counts = np.diff(first)
    short = (counts > 0) & (counts < width)
    if short.any():
        whole = words[first[:-1][short]]
        for i in range(1, width - 1):
            longer = counts[short] > i
            whole[longer] = whole[longer] * np.uint64(BASE) + words[first[:-1][short][longer] + i]
        hashes = np.insert(hashes, begin[:-1][short], mixed(whole))
        begin = begin + np.concatenate([[0], np.cumsum(short)])
    for low, high in zip(begin[:-1].tolist(), begin[1:].tolist()):
        hashes[low:high].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[begin[:-1][np.diff(begin) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[begin]


def signatures(hashes: np.ndarray, first: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The SuperMinHash of each set of ``hashes``; ``first`` holds ``len + 1`` offsets.  Empty sets get no values."""
    number = len(first) - 1
    out = np.full((number, size), np.iinfo(np.uint64).max)
    owner, places = np.repeat(np.arange(number), np.diff(first)), None
    for j in range(size):
        if not len(owner):
            break
        draw = mixed(hashes + np.uint64((j + 1) * BASE % (1 << 64)))
        value = np.uint64(j << _FRACTION_BITS) | (draw >> np.uint64(64 - _FRACTION_BITS))
        pick = j + ((draw & np.uint64((1 << _PICK_BITS) - 1)) * np.uint64(size - j) >> np.uint64(_PICK_BITS)).astype(np.int64)
        at = np.arange(len(owner))
        place = pick if places is None else places[at, pick]
        np.minimum.at(out.reshape(-1), owner * size + place, value)
        unsettled = np.zeros(number, bool)
        active = np.unique(owner)
        unsettled[active] = out[active].max(axis=1) >= np.uint64((j + 1) << _FRACTION_BITS)
        left = unsettled[owner]
        if places is None:
            places = np.tile(np.arange(size, dtype=np.min_scalar_type(size)), (int(left.sum()), 1))
            places[np.arange(len(places)), pick[left]] = 0
        else:
            places[at, pick] = places[:, j]
            places = places if left.all() else places[left]
        hashes, owner = hashes[left], owner[left]
    return out


def _digests(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Two 64-bit sums over each set, which are the same for equal sets only."""
    total = np.zeros((2, len(hashes) + 1), np.uint64)
    np.cumsum(mixed(hashes), out=total[0, 1:])
    np.cumsum(mixed(~hashes), out=total[1, 1:])
    return (total[:, first[1:]] - total[:, first[:-1]]).view(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        for start in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(start, _TEXTS)


def set_prints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, n_shingles, low, high, bands) of every row: its set's size, digest and band values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            hashes, first = shingle_sets(batch.column("text"), width)
            values = signatures(hashes, first).reshape(batch.num_rows, BANDS, ROWS)
            bands = np.zeros((batch.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                bands = mixed(bands * np.uint64(BASE) + values[:, :, i])
            low, high = _digests(hashes, first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(low), pa.array(high),
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.view(np.int64).ravel()))],
                ["doc_id", "n_shingles", "low", "high", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, low long, high long, bands array<long>")


def full_sets(docs: DataFrame, width: int = 3) -> DataFrame:
    """(low, high, hashes) of every row: its set's digest and the set itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            hashes, first = shingle_sets(batch.column("text"), width)
            low, high = _digests(hashes, first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(low), pa.array(high), pa.LargeListArray.from_arrays(first, pa.array(hashes.view(np.int64))).cast(
                    pa.list_(pa.int64()))], ["low", "high", "hashes"])

    return docs.select("text").mapInArrow(run, _SET_SCHEMA)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose ``sets`` (node, hashes) have ``percent`` of 100 of their union in common."""
    held = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    wanted = sets.join(pairs.select(F.col("b").alias("node")).distinct(), "node", "left_semi")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("of_a")), "a")
            .join(wanted.select(F.col("node").alias("b"), F.col("hashes").alias("of_b")), "b"))
    return both.where(100 * held >= percent * (F.size("of_a") + F.size("of_b") - held)).select("a", "b")


def central_pairs(shared: DataFrame) -> DataFrame:
    """(a, b): each node of ``shared`` (node, bucket, held) with the most central node b of each of its buckets."""
    score = shared.groupBy("node").agg(F.sum("held").alias("score"))
    centre = shared.join(score, "node").groupBy("bucket").agg(
        F.max_by("node", F.struct("score", "node")).alias("centre"))
    return shared.join(centre, "bucket").where("node <> centre").select(
        F.col("node").alias("a"), F.col("centre").alias("b")).distinct()


def rare_shingle_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (node, component) of different components that can reach ``percent``.

    Shingles are ordered by how many members have them.  If sets of sizes m and n have at
    least ``k`` shingles in common, then the rarest of these stands among the first
    ``m - k + 1`` of one and the first ``n - k + 1`` of the other.
    """
    held = sets.join(members, "node").select("node", "component", F.size("hashes").alias("n"), F.explode("hashes").alias("shingle"))
    known = held.groupBy("shingle").agg(F.count("*").alias("nodes"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("nodes", "shingle")) - 1
    rare = held.join(known, "shingle").withColumn("place", place).where(
        (F.col("nodes") > 1) & (100 * F.col("place") <= (100 - percent) * F.col("n")))
    rare = staged(rare.select("shingle", "node", "component", "n", "place"), "rare_shingles")
    # Within the component that holds most of a shingle's nodes no pair is wanted, so these only answer to others.
    largest = rare.groupBy("shingle", "component").agg(F.count("*").alias("nodes")).groupBy("shingle").agg(
        F.max_by("component", F.struct("nodes", "component")).alias("largest"), F.count("*").alias("components")).where("components > 1")
    a = rare.join(largest.select("shingle", "largest"), "shingle").where("component <> largest").alias("a")
    b = rare.alias("b")
    sizes = F.col("a.n") + F.col("b.n")
    common = F.ceil(percent * sizes / (100 + percent) - 1e-9)
    near = ((F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
            & (F.col("a.place") <= F.col("a.n") - common) & (F.col("b.place") <= F.col("b.n") - common))
    return a.join(b, near).select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 3, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Letters A-Z are lower-cased and words are split at ASCII white space.  Texts are linked
    where ``percent`` of 100 of their distinct ``width``-word shingles are in common, and
    ``component_id`` is the smallest doc_id that links reach, the text's own included.
    ``kept`` marks the rows with that doc_id.

    A null text, or one without words, has no shingle and is linked with nothing.  Repeated
    rows get the same answer each.  Rows that share a doc_id but differ in text are judged by
    their own texts.  A row without a doc_id gets its group's, if any, and is not kept.
    """
    prints = staged(set_prints(docs, width), "set_prints")
    nodes = staged(prints.where("n_shingles > 0").groupBy("low", "high").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")).withColumn(
        "node", F.monotonically_increasing_id()), "distinct_sets")
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    filled = entries.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    shared = staged(entries.join(filled, "bucket"), "shared_buckets")
    candidates = nodes.join(shared.select("node").distinct(), "node", "left_semi").select("node", "low", "high", "doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = texts.where("doc_id is null").unionByName(
        texts.join(staged(candidates.select("doc_id").distinct(), "candidates"), "doc_id", "left_semi"))
    sets = staged(full_sets(texts, width).join(candidates.select("node", "low", "high"), ["low", "high"])
                  .groupBy("node").agg(F.first("hashes").alias("hashes")), "full_sets")

    links = staged(confirmed(central_pairs(shared), sets, percent), "central_links")
    groups = staged(connected_components(links).select(F.col("id").alias("node"), "component"), "central_groups")
    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    members = staged(placed.join(apart.select("bucket"), "bucket", "left_semi").select("node", "component").distinct(), "apart")
    rest = confirmed(rare_shingle_pairs(members, sets, percent), sets, percent)

    # The groups found so far stand in for their links.
    joined = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))
    grouped = staged(nodes.join(joined.withColumnRenamed("id", "node"), "node", "left").select(
        "low", "high", "doc_id", F.coalesce("component", "node").alias("component")), "grouped_sets")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = grouped.join(smallest, "component").select("low", "high", "component_id", F.lit(1).alias("n"))
    own = prints.select("doc_id", "n_shingles", "low", "high", F.least("n_shingles", F.lit(1)).alias("n"))
    component = F.coalesce("component_id", "doc_id")
    return own.join(classes, ["low", "high", "n"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, of which 85 in 100 are in common."""
    return near_duplicates(read_table(spark, base, "documents"), width=3, percent=85)
