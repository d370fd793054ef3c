"""Nearest neighbours against exact search."""

import heapq

import numpy as np
from pyspark.sql import functions as F

from eventfeed.llm.vector_search import nearest, visited_cells


def exact(rows, k, every):
    usable = [(i, np.array(v, float)) for i, v in rows
              if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) and len(v) == 8]
    out = {}
    for q, a in usable:
        if q % every == 0:
            near = [(-float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), i) for i, b in usable if i != q]
            out[q] = heapq.nsmallest(k, ((round(s, 9), i) for s, i in near))
    return out


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    first, second, entries = rng.random(7), rng.random(5), rng.integers(0, 3, (7, 5))
    cells = visited_cells(first, second, entries, entries.sum())
    sums = [first[c // 5] + second[c % 5] for c in cells]
    assert sums == sorted(sums) and sorted(cells) == np.flatnonzero(entries.ravel()).tolist()


def made_up_vectors():
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(600)]
    rows += [(i, rows[10][1]) for i in range(600, 700)]  # one vector that many rows share
    return rows + [(700, None), (710, [0.0] * 8), (720, [1.0] * 7 + [None]), (730, [1.0] * 7 + [float("nan")]),
                   (740, [1.0] * 7 + [float("inf")]), (750, [1.0])]


def test_all_cells_visited_is_exact_search(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit(0))
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = {}
    for r in nearest(table, F.col("vec_id") % 10 == 0, k=5, centroids=6, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((round(-r.score, 9), r.vec_id))
    assert got == exact(rows, 5, 10)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest(table, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in got] == [(0, 1, 1, 0.707107)]
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_recall_on_half_of_the_entries(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    found = {(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id") % 100 == 0, share=0.5, centroids=16).collect()}
    want = {(q, i) for q, near in exact(rows, 5, 100).items() for _, i in near}
    assert len(found & want) >= 0.9 * len(want)
