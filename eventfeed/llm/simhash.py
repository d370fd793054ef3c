"""SimHash fingerprints and groups of near-duplicate texts.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it.  Fingerprints within a small number of differing bits are
linked, and linked fingerprints form a component.

Links are found by multi-index hashing.  The 64 bits are cut into segments;
by the pigeonhole principle two fingerprints within ``max_bits`` agree in some
segment up to a few bits, so looking up the small Hamming ball around each
segment value in a table of that segment meets every link.  Each match is then
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.components import connected_components
from eventfeed.llm.staging import staged
from eventfeed.llm.textbatch import pieces
from eventfeed.tables import read_table

SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text the bits set in over half of its hashes; ``first`` holds ``len + 1`` offsets."""
    counts = np.diff(first)
    votes = np.zeros((len(counts), 64), np.int64)
    filled = np.flatnonzero(counts)
    if len(filled):
        # Byte-wide counters hold 255 votes, so each text is summed in runs of 255 hashes.
        runs = -(-counts[filled] // 255)
        text = np.repeat(np.arange(len(filled)), runs)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
        begin = first[:-1][filled][text] + 255 * nth
        per_run = np.empty((len(text), 8, 8), np.uint8)
        for bit in range(8):
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, begin)
            per_run[:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
        votes[filled] = np.add.reduceat(per_run.reshape(-1, 64).astype(np.int64), np.cumsum(runs) - runs, axis=0)
    return np.packbits(votes * 2 > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _fingerprint_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in pieces(batches, "text"):
            hashes: list[int] = []
            first = [0]
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().lower().split()
                if len(words) >= width:
                    shingles = zip(*(words[i:] for i in range(width)))
                    hashes += [digest(b" ".join(shingle), SEED) for shingle in shingles]
                elif words:
                    hashes.append(digest(b" ".join(words), SEED))
                first.append(len(hashes))
            prints = _majority(np.array(hashes, np.uint64), np.array(first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])
    return run


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """(doc_id, fingerprint long) of every text in ``docs`` (doc_id, text).

    Letters A-Z are lower-cased and words are split at ASCII white space.  A
    text with fewer than ``width`` words has one shingle of all its words; one
    without words, or a null text, has fingerprint zero.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _fingerprint_batches(width), "doc_id long, fingerprint long")


def _segments(count: int, max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Per segment its bits within the fingerprint, and the differences to look
    up there with their lowest bits, as signed 64-bit values.

    With ``max_bits = a * count + b``, a linked pair differs in at most ``a``
    bits in one of the first ``b + 1`` segments, or in at most ``a - 1`` in one
    of the others.
    """
    def signed(value: int) -> int:
        return value - (1 << 64) if value >> 63 else value

    a, b = divmod(max_bits, count)
    edges = [64 * i // count for i in range(count + 1)]
    out = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        radius = a if i <= b else a - 1
        if radius >= 0:
            flips = [(signed(sum(1 << bit for bit in bits)), signed(1 << bits[0]) if bits else 0)
                     for n in range(radius + 1) for bits in combinations(range(low, high), n)]
            out.append((signed((1 << high) - (1 << low)), flips))
    return out


def links(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Pairs (a, b) of ids in ``prints`` (id, fingerprint; no fingerprint twice)
    that differ in at most ``max_bits`` bits.  A pair may come more than once.

    Fewer segments make longer segment values and so fewer chance matches, at
    the price of larger balls: three suit up to some 10**8 fingerprints, two more.
    """
    table = _segments(segments, max_bits)
    entries = prints.select(
        F.col("id").alias("b"), F.col("fingerprint").alias("other"),
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask, _ in table)))
        .alias("segment", "value"))

    def ball(mask: int, flips: list[tuple[int, int]]) -> Column:
        # Of two values that differ, only the one with a zero in the lowest differing bit looks up the other.
        table = F.array(*(F.struct(F.lit(flip).alias("flip"), F.lit(lowest).alias("lowest")) for flip, lowest in flips))
        wanted = F.filter(table, lambda f: F.col("fingerprint").bitwiseAND(f["lowest"]) == 0)
        return F.transform(wanted, lambda f: F.struct(
            F.col("fingerprint").bitwiseXOR(f["flip"]).bitwiseAND(F.lit(mask)).alias("value"), (f["flip"] == 0).alias("same")))

    probes = prints.select("id", "fingerprint", F.posexplode(F.array(*(ball(*t) for t in table))).alias("segment", "near"))
    probes = probes.select(F.col("id").alias("a"), "fingerprint", "segment", F.explode("near").alias("near"))
    probes = probes.select("a", "fingerprint", "segment", "near.value", "near.same")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits
    return (probes.join(entries, ["segment", "value"])
            .where(close & (~F.col("same") | (F.col("a") < F.col("b")))).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of at most ``max_bits``
    differing bits reach, the row itself included.  ``fingerprint`` is a long.
    Equal fingerprints are one node, whatever their number, so copies are never
    paired with each other.  Repeated rows get the same answer each; an empty
    table gives none.
    """
    prints = staged(fingerprints(docs, width), "fingerprints")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"),
                   "distinct_fingerprints")
    groups = connected_components(links(nodes, max_bits))
    classes = nodes.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4
    differing bits; fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, base, "documents"), width=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
