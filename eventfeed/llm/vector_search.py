"""Approximate nearest neighbours by an inverted multi-index.

Both halves of every unit vector are quantised separately, so that K centroids a
half make K * K cells.  A query visits the cells in order of the summed distance of
their two centroids, which a heap yields without ordering all pairs, until the
cells visited hold a set share of all entries.  All entries of these cells are
then ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfeed.llm.staging import staged
from eventfeed.llm.textbatch import mixed
from eventfeed.tables import read_table

#: Entries and queries that one task compares at a time, on average.
BLOCK = 4096


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps tiny and huge vectors from under- or overflowing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows of ``rows`` (vec_id, embedding) whose vector has a direction: not
    null or zero, only finite components, and the length that most rows have."""
    good = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    lengths = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (lengths["n"] if lengths else 0))


def learn_centroids(vectors: np.ndarray, number: int, rounds: int = 15) -> np.ndarray:
    """K-means centroids of ``vectors``, started from distinct ones."""
    distinct = np.unique(vectors, axis=0)
    centroids = distinct[np.random.default_rng(3).permutation(len(distinct))[:number]]
    for _ in range(rounds):
        near = _distances(vectors, centroids).argmin(axis=1)
        members = np.bincount(near, minlength=len(centroids))
        sums = np.stack([np.bincount(near, column, len(centroids)) for column in vectors.T], axis=1)
        centroids = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centroids)
    return centroids


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, entries: np.ndarray, wanted: float) -> list[int]:
    """Cells in order of ``first[i] + second[j]`` until they hold ``wanted`` entries.

    ``entries`` counts the entries of each cell.  A pair enters the heap once both
    its neighbours with a nearer centroid have left it.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    passed = np.zeros(len(rows), np.int64)  # per row, the columns that have left the heap
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        passed[i] = j + 1
        if count := entries[rows[i], columns[j]]:
            cells.append(int(rows[i] * len(columns) + columns[j]))
            held += count
        if i + 1 < len(rows) and passed[i + 1] == j:
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[j]], i + 1, j))
        if j + 1 < len(columns) and (i == 0 or passed[i - 1] > j + 1):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
    return cells


def nearest(rows: DataFrame, is_query, k: int = 5, centroids: int = 64, share: float = 0.5,
            sample: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` entries of largest cosine found for each query.

    ``rows`` has vec_id and embedding; ``is_query`` is a condition on vec_id.  Every
    usable row but the query's own is an entry.  Equal scores go to the smaller
    vec_id.  With up to ``k`` entries, all are returned.

    Centroids are learned from at most ``sample`` vectors, chosen by a hash; every
    row is indexed.  ``share`` is the part of all entries that a query visits.  It
    sets recall: half is meant for vectors without clusters in some 64 dimensions,
    where near and far hardly differ; clustered ones need much less.

    Rows with equal vectors are one entry with their ``k + 1`` smallest ids, since no
    query can return more of them, so a vector that many rows share is scored once.
    """
    spark = rows.sparkSession
    usable = usable_vectors(rows)
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    entries = staged(
        usable.withColumn("nth", F.row_number().over(by_vector)).where(F.col("nth") <= k + 1)
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct_vectors")
    entries = entries.select(F.col("ids")[0].alias("key"), "ids", "embedding")

    some = entries.orderBy(F.xxhash64("embedding"), "key").limit(sample).select("embedding").toArrow().column("embedding").combine_chunks()
    if not len(some):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    learned = _unit(_matrix(some))
    half = learned.shape[1] // 2
    books = [learn_centroids(part, centroids) for part in (learned[:, :half], learned[:, half:])]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(_matrix(batch.column("embedding")))
            near = [_distances(part, book).argmin(axis=1) for part, book in zip((unit[:, :half], unit[:, half:]), books)]
            yield batch.append_column("cell", pa.array(near[0] * len(books[1]) + near[1]))

    cells = staged(entries.mapInArrow(assign, "key long, ids array<long>, embedding array<double>, cell long"), "cells")
    sizes = np.zeros((len(books[0]), len(books[1])), np.int64)
    for cell, count in cells.groupBy("cell").count().collect():
        sizes.flat[cell] = count
    wanted = max(share * sizes.sum(), min(k + 1, sizes.sum()))
    # Entries are laid out cell after cell and cut into blocks: small cells share a block, large ones span several.
    ends = np.cumsum(sizes)
    starts = ends - sizes.ravel()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            within = mixed(batch.column("key").to_numpy().view(np.uint64)) % sizes.flat[cell].astype(np.uint64)
            yield batch.append_column("block", pa.array((starts[cell] + within.astype(np.int64)) // BLOCK))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(_matrix(batch.column("embedding")))
            tables = [_distances(part, book) for part, book in zip((unit[:, :half], unit[:, half:]), books)]
            for row, (first, second) in enumerate(zip(*tables)):
                cells_by_block: dict[int, list[int]] = {}
                for cell in visited_cells(first, second, sizes, wanted):
                    for block in range(starts[cell] // BLOCK, (ends[cell] - 1) // BLOCK + 1):
                        cells_by_block.setdefault(block, []).append(cell)
                number = len(cells_by_block)
                same = batch.slice(row, 1).take(pa.array([0] * number))
                yield pa.RecordBatch.from_arrays(
                    [same.column("key"), same.column("embedding"), pa.array(list(cells_by_block), pa.int64()),
                     pa.array(list(cells_by_block.values()), pa.list_(pa.int64()))], ["query", "embedding", "block", "cells"])

    queries = usable.where(is_query).join(cells.select("embedding", "key"), "embedding").select(
        F.col("vec_id").alias("query_id"), "key")
    asked = cells.join(queries.select("key").distinct(), "key", "left_semi").select("key", "embedding")
    parts = max(1, -(-asked.count() // BLOCK))
    held = cells.mapInArrow(place, "key long, ids array<long>, embedding array<double>, cell long, block long").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    visits = asked.mapInArrow(visit, "query long, embedding array<double>, block long, cells array<long>").withColumn(
        "part", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int"))

    def rank(held: pa.Table, asks: pa.Table) -> pa.Table:
        tables = [pa.table([pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64())), pa.array([], pa.float64())],
                           ["query", "ids", "score"])]
        if held.num_rows:
            held = held.sort_by("key").combine_chunks()
            vectors = _unit(_matrix(held.column("embedding").chunk(0)))
            here, cell = np.unique(held.column("cell").to_numpy(), return_inverse=True)
            for batch in asks.to_batches(max_chunksize=256):
                lists = batch.column("cells")
                visited = np.zeros((batch.num_rows, len(here) + 1), bool)
                at = np.searchsorted(here, lists.flatten().to_numpy())
                asked_cell = lists.flatten().to_numpy()
                at[here[at.clip(max=len(here) - 1)] != asked_cell] = len(here)
                visited[np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy())), at] = True
                scores = (_unit(_matrix(batch.column("embedding"))) @ vectors.T).clip(-1, 1)
                scores[~visited[:, cell]] = -2
                # Entries are in order of their smallest id, and a stable sort keeps equal scores so.
                best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                score = np.take_along_axis(scores, best, 1)
                rows, columns = np.nonzero(score > -2)
                tables.append(pa.table([batch.column("query").take(pa.array(rows)),
                                        held.column("ids").chunk(0).take(pa.array(best[rows, columns])),
                                        pa.array(score[rows, columns])], ["query", "ids", "score"]))
        return pa.concat_tables(tables)

    found = held.groupBy("block", "part").cogroup(visits.groupBy("block", "part")).applyInArrow(
        rank, "query long, ids array<long>, score double")
    near = found.select("query", "score", F.explode("ids").alias("vec_id"))
    order = [F.desc("score"), "vec_id"]
    best = near.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(
        F.col("nth") <= k + 1).drop("nth")
    others = queries.join(best, F.col("key") == F.col("query")).where("query_id <> vec_id")
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 5 nearest rows of every embedding whose vec_id is divisible by 50."""
    return nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
