"""Finding benchmark items inside training documents.

An item is short and a document may be very long, so their sets of word shingles
hardly resemble each other even where the document holds the whole item.  The
search therefore partitions items by size, and compares each class with stretches
of documents of a like size: stretches of twice the class's upper size, each
overlapping the next by half.  Item and stretch are candidates where any of their
MinHash values agree.  Items of a few shingles, which a stretch may hold without sharing
a MinHash value, are looked up by the shingles themselves.  Each candidate document is verified by counting exactly
which of the item's shingles it holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.staging import staged
from eventfeed.llm.textbatch import LOWER, pieces, shingle_hashes, span_hashes, text_bytes, word_bounds
from eventfeed.tables import read_table

WIDTH = 5
#: With a stretch holding 0.8 of an item's shingles, a value agrees with a chance
#: of at least 0.19; that none of 64 does happens about once in 700,000 cases.
FUNCTIONS = 64
#: Odd factors: multiplying by one permutes the 64-bit hashes.
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)
#: Largest item size, in shingles, of the smallest size class; each further class is twice as large.
_SMALLEST = 16
#: Items of up to so many shingles are looked up by exact hashes.
_SHORT = 8
_FILTER_BITS = 20


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, bounds)
    return shingle_hashes(span_hashes(data, starts, ends), first, WIDTH)


def shingle_set(text: str | None) -> set[bytes]:
    """All runs of five words, split at white space, with A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    return {b" ".join(s) for s in zip(*(words[i:] for i in range(WIDTH)))}


def _minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.empty((len(starts), FUNCTIONS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(hashes * factor, starts)
    return out


def _filter(values: np.ndarray) -> np.ndarray:
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[values >> np.uint64(64 - _FILTER_BITS)] = True
    return known


class ItemIndex:
    """MinHash values of a block of items by size class, and hashes of short items."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.items = items
        hashes, first = _hashed(pa.array([text for _, text in items], pa.string()))
        counts = np.diff(first)
        # A document with enough of a short item's shingles has one of its first few.
        short = np.flatnonzero((counts > 0) & (counts <= _SHORT))
        needed = np.ceil(share * counts[short] - 1e-9).astype(int)
        tried = counts[short] - np.maximum(needed, 1) + 1
        owner = np.repeat(short, tried)
        flat = hashes[first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(tried) - tried, tried)]
        order = np.argsort(flat, kind="stable")
        self.short = flat[order], owner[order], _filter(flat)
        found = np.flatnonzero(counts > _SHORT)
        values = _minima(hashes, first[:-1][found]) if len(found) else np.zeros((0, FUNCTIONS), np.uint64)
        level = np.ceil(np.log2(np.maximum(counts[found] / _SMALLEST, 1))).astype(int)
        #: level -> values in order, the item of each, and a filter over the values' leading bits
        self.levels = {}
        for k in sorted(set(level.tolist())):
            flat, owner = values[level == k].ravel(), np.repeat(found[level == k], FUNCTIONS)
            order = np.argsort(flat, kind="stable")
            self.levels[k] = flat[order], owner[order], _filter(flat)

    def candidates(self, texts: pa.Array) -> dict[int, set[int]]:
        """Items to verify, by place of the text."""
        hashes, first = _hashed(texts)
        found: dict[int, set[int]] = defaultdict(set)
        values, owner, known = self.short
        at = np.flatnonzero(known[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(values, hashes[at]), np.searchsorted(values, hashes[at], "right")
        for i in np.flatnonzero(high > low):
            found[int(np.searchsorted(first, at[i], "right")) - 1].update(owner[low[i]: high[i]].tolist())
        counts = np.diff(first)
        blocks = -(-counts // _SMALLEST)
        if not len(hashes) or not self.levels:
            return found
        text = np.repeat(np.arange(len(counts)), blocks)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        minima = _minima(hashes, first[:-1][text] + nth * _SMALLEST)
        for k in range(max(self.levels) + 1):
            if k in self.levels:
                values, owner, known = self.levels[k]
                stretch = minima.copy()
                joined = np.flatnonzero(text[1:] == text[:-1])
                stretch[joined] = np.minimum(minima[joined], minima[joined + 1])
                rows, columns = np.nonzero(known[stretch >> np.uint64(64 - _FILTER_BITS)])
                hits = stretch[rows, columns]
                low, high = np.searchsorted(values, hits), np.searchsorted(values, hits, "right")
                for i in np.flatnonzero(high > low):
                    found[int(text[rows[i]])].update(owner[low[i]: high[i]].tolist())
            even = np.flatnonzero(nth % 2 == 0)
            minima, text, nth = np.minimum.reduceat(minima, even, axis=0), text[even], nth[even] // 2
        return found


def contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8, block: int = 10_000) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles, containment) of every item that a
    document holds to at least ``share`` of its distinct 5-word shingles.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Items are the query
    set: they are searched in blocks of about ``block``, each with one pass over
    the documents, so what is sent to a task stays small however many there are.
    Items of fewer than five words, and null texts, have no shingle and match
    nothing.  A repeated item or document gives repeated rows.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text")
    blocks = -(-items.count() // block)
    schema = "doc_id long, item_id long, shared long, item_shingles long, containment double"
    out = None
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.collect()], share))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            wanted = lru_cache(4096)(lambda k: shingle_set(index.value.items[k][1]))
            for batch in pieces(batches, "text"):
                rows = []
                for place, candidates in index.value.candidates(batch.column("text")).items():
                    held = shingle_set(batch.column("text")[place].as_py())
                    for k in sorted(candidates):
                        size, shared = len(wanted(k)), len(wanted(k) & held)
                        if shared >= share * size:
                            rows.append((batch.column("doc_id")[place].as_py(), index.value.items[k][0], shared, size,
                                         shared / size))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.float64() if n == 4 else pa.int64()) for n, c in enumerate(zip(*rows))],
                        ["doc_id", "item_id", "shared", "item_shingles", "containment"])

        # Written at once, so that only one block's index is held at a time.
        found = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema), "contained_items")
        index.destroy()
        out = found if out is None else out.union(found)
    return spark.createDataFrame([], schema) if out is None else out


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents contain to at least 0.8 of their 5-word shingles."""
    return contained_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
