"""Ranked search of many texts at once, with shared parts of the queries scored once.

Queries have terms in common, and so do their scores: a document's score is the sum of
its terms' contributions.  ``SumPlan`` mines the term sets that queries share.  It joins the two
terms, or sets, that most queries hold together, again and again, so that queries become sums over a graph
in which each node adds two others.  For a block of documents every node is then summed once, and a query
adds up the few nodes that are left of it.

The documents are split into terms once.  What the queries' terms count in them is stored, and
both the statistics and the scores come from there.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfeed.llm.staging import staged
from eventfeed.llm.textbatch import LOWER, pieces, span_hashes, text_bytes
from eventfeed.tables import read_table

#: Runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
IN_TERM = np.array([TERM.fullmatch(bytes([b])) is not None for b in range(256)])
#: Cells of the table of sums over nodes and documents that are held at a time.
_CELLS = 4 << 20
#: Queries whose shared sets are mined together.
_GROUP = 500
HITS = "item_id long, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; only A-Z are lower-cased."""
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def term_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and the index of each text's first term (``len + 1`` values)."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    within = IN_TERM[data]
    begin, end = within.copy(), within.copy()
    begin[1:] &= ~within[:-1]
    end[:-1] &= ~within[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begin[edges] |= within[edges]
    end[edges - 1] |= within[edges - 1]
    starts = np.flatnonzero(begin)
    return span_hashes(LOWER[data], starts, np.flatnonzero(end) + 1), np.searchsorted(starts, bounds)


class SumPlan:
    """Sums over shared sets for some queries, each a count of leaves.

    Nodes up to ``leaves`` are single terms, taken a number of times; each further node adds two earlier ones.
    """

    def __init__(self, queries: list[Counter[int]]):
        known = sorted({leaf for q in queries for leaf in q.items()})
        number = {leaf: i for i, leaf in enumerate(known)}
        #: Term and how often a query holds it, by leaf.
        self.leaf_terms = np.array([t for t, _ in known], np.int64)
        self.leaf_times = np.array([n for _, n in known], np.int64)
        parts = [{number[leaf] for leaf in q.items()} for q in queries]
        self.sums: list[tuple[int, int]] = []
        self._share(parts)
        #: Level by level the nodes, and the two that each adds.
        depth = [0] * len(known)
        for a, b in self.sums:
            depth.append(1 + max(depth[a], depth[b]))
        depth_of = np.array(depth[len(known):], np.int64)
        pairs = np.array(self.sums, np.int64).reshape(-1, 2)
        self.levels = [(len(known) + at, pairs[at, 0], pairs[at, 1]) for level in sorted(set(depth_of.tolist()))
                       for at in [np.flatnonzero(depth_of == level)]]
        self.queries = np.array([i for i, p in enumerate(parts) if p], np.int64)
        self.parts = np.array([n for p in parts for n in sorted(p)], np.int64)
        self.first = np.cumsum([0, *(len(p) for p in parts if p)])[:-1]

    def _share(self, parts: list[set[int]]) -> None:
        """Replace the pair of nodes that most queries hold by a node of its own, while any two queries share one."""
        holders = defaultdict(set)
        for i, p in enumerate(parts):
            for pair in combinations(sorted(p), 2):
                holders[pair].add(i)
        queue = [(-len(h), pair) for pair, h in holders.items() if len(h) > 1]
        heapify(queue)
        node = len(self.leaf_terms)
        while queue:
            held, pair = heappop(queue)
            now = {i for i in holders.pop(pair, ()) if parts[i].issuperset(pair)}
            if len(now) < 2:
                continue
            if len(now) < -held:
                holders[pair] = now
                heappush(queue, (-len(now), pair))
                continue
            self.sums.append(pair)
            fresh = defaultdict(set)
            for i in now:
                parts[i].difference_update(pair)
                for other in parts[i]:
                    fresh[other, node].add(i)
                parts[i].add(node)
            for new, h in fresh.items():
                if len(h) > 1:
                    holders[new] = h
                    heappush(queue, (-len(h), new))
            node += 1

    def scores(self, contributions: np.ndarray) -> np.ndarray:
        """Scores of ``queries`` (rows) in some documents (columns), from the terms' ``contributions`` there."""
        leaves = len(self.leaf_terms)
        table = np.empty((leaves + len(self.sums), contributions.shape[1]), np.int64)
        np.multiply(contributions[self.leaf_terms], self.leaf_times[:, None], out=table[:leaves])
        for nodes, a, b in self.levels:
            table[nodes] = table[a] + table[b]
        return np.add.reduceat(table[self.parts], self.first, axis=0)


class Best:
    """The ``k`` best (score, smallest document) of each of some queries seen so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, queries: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        at, column = np.nonzero(scores >= self.least[queries][:, None])
        self.rows = np.concatenate([self.rows, [queries[at], scores[at, column], docs[column]]], axis=1)
        if self.rows.shape[1] > 4 * self.k * len(self.least):
            self.shrink()

    def shrink(self) -> None:
        query, score, doc = self.rows
        self.rows = self.rows[:, np.lexsort((doc, -score, query))]
        query = self.rows[0]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = self.rows[:, place == self.k - 1]
        self.least[last[0]] = last[1]
        self.rows = self.rows[:, place < self.k]


def term_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(doc_id, n, term, tf) of every row with a term: the number of its terms, and how often it holds
    each of the ``wanted`` hashes (ascending) that it does, by their places."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 20, bool)
        known[shared.value >> np.uint64(44)] = True
        for batch in pieces(batches, "text"):
            hashes, first = term_spans(batch.column("text"))
            at = np.flatnonzero(known[hashes >> np.uint64(44)])
            place = np.searchsorted(shared.value, hashes[at]).clip(0, len(shared.value) - 1)
            hit = shared.value[place] == hashes[at]
            text = np.searchsorted(first, at[hit], "right") - 1
            pair, tf = np.unique(text * len(shared.value) + place[hit], return_counts=True)
            offsets = np.searchsorted(pair, np.arange(batch.num_rows + 1) * len(shared.value)).astype(np.int32)
            counts = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(offsets, pa.array((pair % len(shared.value)).astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(tf))], ["doc_id", "n", "term", "tf"])
            yield counts.filter(pa.array(np.diff(first) > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, term array<int>, tf array<long>")


def _search(items: list[tuple[int, list[bytes]]], docs: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best hits of ``items`` (id, terms)."""
    spark = docs.sparkSession
    names = sorted({t for _, found in items for t in found})
    hashes, _ = term_spans(pa.array(names, pa.binary()))
    order = np.argsort(hashes)
    number = {names[i]: place for place, i in enumerate(order)}
    counts = staged(term_counts(docs, hashes[order]), "term_counts")
    held, length = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(names), np.int64)
    for term, df in counts.select(F.explode("term").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * held + 2) / (2 * df + 1)))
    queries = [Counter(number[t] for t in found) for _, found in items]
    plans = [SumPlan(queries[i: i + _GROUP]) for i in range(0, len(items), _GROUP)]
    ids = pa.array([i for i, _ in items], pa.int64())
    shared = spark.sparkContext.broadcast((plans, weights, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans, weights, ids = shared.value
        best = Best(len(ids), k)
        step = max(1, _CELLS // max(len(weights), *(len(p.leaf_terms) + len(p.sums) + len(p.parts) for p in plans)))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                n = batch.column("n").to_numpy()
                term, tf = batch.column("term").flatten().to_numpy(), batch.column("tf").flatten().to_numpy()
                doc = np.repeat(np.arange(len(n)), np.diff(batch.column("term").offsets.to_numpy()))
                size = 75 + 25 * n * held // length
                table = np.zeros((len(weights), len(n)), np.int64)
                table[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * size[doc]))
                docs_here = batch.column("doc_id").to_numpy()
                for i, plan in enumerate(plans):
                    if len(plan.queries):
                        best.add(plan.queries + i * _GROUP, plan.scores(table), docs_here)
        best.shrink()
        query, score, doc = best.rows
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(query)), pa.array(doc), pa.array(score), pa.array(query)],
                                         ["item_id", "doc_id", "score", "item"])

    found = counts.where("doc_id is not null").mapInArrow(run, HITS + ", item long")
    # Many tasks' hits of one item are thinned in parts before they meet.
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    out = staged(found.select("item_id", "rank", "doc_id", "score"), "ranked")
    shared.unpersist()
    return out


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20, block: int = 5000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best rows of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    A term's weight falls with the number of documents that hold it, and its contribution rises with
    its share of the document; all sums are whole numbers.  Equal scores rank by smaller doc_id.

    Items are the query set.  They are searched in blocks of about ``block``, so what is sent
    to a task stays small however many there are.  A null text has no terms, and an item without terms, or
    with none that occurs, has no rows.  Repeated items are searched each by itself, and of
    repeated documents each takes a rank.  Documents without a doc_id count in the statistics alone.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text")
    blocks, out = -(-items.count() // block), None
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        queries = [(r["item_id"], found) for r in part.toLocalIterator() if (found := terms(r["text"]))]
        if queries:
            hits = _search(queries, docs, k)
            out = hits if out is None else out.union(hits)
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if out is None else out


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), k=20)
