"""Ranked search against scores summed term by term in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np

from eventfeed.llm.lexical_search import SumPlan, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, items, k=20):
    found = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in found)
    length = sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in found:
            score = 0
            for t in TERM.findall((text or "").translate(UPPER)):
                if c[t]:
                    m = 75 + 25 * c.total() * n_docs // length
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if score and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def made_up(rng, number, longest):
    words = ["the", "The", "straße", "Été", "x1", "a_b", "don't", "№5", "日本"] + [f"w{int(rng.expovariate(0.05))}" for _ in range(300)]
    return [rng.choice([" ", "\n", "-", ", "]).join(rng.choices(words, k=rng.randrange(longest))) for _ in range(number)]


def test_scores_equal_a_sum_term_by_term(spark):
    rng = random.Random(5)
    texts = made_up(rng, 300, 120)
    docs = list(enumerate(texts)) + [(900, None), (901, ""), (902, "..."), (903, texts[3]), (903, texts[3]), (None, texts[4])]
    items = list(enumerate(made_up(rng, 40, 30))) + [(50, None), (51, "zzzz unheard"), (52, "the the the"), (52, "the the the")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(7)
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items)
    for block in (5000, 10):
        got = ranked_search(table, queries, block=block)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted((tuple(r) for r in got.collect()), key=str) == want


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b " * 200_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert sorted((tuple(r) for r in ranked_search(docs, items).collect()), key=str) == brute_force(
        [(1, "a b"), (2, "b " * 200_000)], [(1, "a"), (None, "b")])
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0


def test_shared_sets_are_summed_once():
    rng = random.Random(6)
    common = [set(rng.sample(range(100), 8)) for _ in range(5)]
    queries = [Counter({t: rng.choice([1, 1, 1, 2]) for t in rng.choice(common) | set(rng.sample(range(100), 4))}) for _ in range(60)]
    queries[7] = Counter()
    plan = SumPlan(queries)
    table = np.random.default_rng(0).integers(0, 10**12, (100, 9))
    scores = plan.scores(table)
    assert plan.queries.tolist() == [i for i in range(60) if i != 7]
    for row, i in zip(scores, plan.queries):
        assert row.tolist() == sum(table[t] * n for t, n in queries[i].items()).tolist()
    assert len(plan.sums) + len(plan.parts) < 0.8 * sum(map(len, queries))
