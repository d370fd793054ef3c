"""Near-duplicate groups against a comparison of all pairs of sets in plain Python."""

import random

import numpy as np

from eventfeed.llm import minhash
from eventfeed.llm.minhash import near_duplicates, set_prints, shingle_sets, signatures


def shingles(text, width=3):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i: i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def expected(rows, percent=85):
    """(doc_id, n_shingles, component_id, kept) of rows with distinct ids."""
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(low[a] != low[b] for a, b in linked):
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return sorted((i, len(sets[i]), low[i], low[i] == i) for i in sets)


def edited(words, n, rng):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_groups_equal_a_comparison_of_all_pairs(spark):
    # One text with copies that are edited in up to 9 places: some are linked only through others.
    rng = random.Random(1)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    texts = [edited(base, rng.randrange(10), rng) for _ in range(200)] + [" ".join(base)] * 20
    for _ in range(60):
        other = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 200))]
        texts += [edited(other, min(rng.randrange(3), len(other)), rng) for _ in range(rng.randrange(1, 4))]
    texts += [None, "", " \n", "one", "One", "one two", "ONE\ttwo", "one two three", "É é", "é é", "a a a a a a", "a a a"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = found(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == expected(rows)


def test_chain_without_a_centre(spark):
    # Each text is linked with its neighbours alone.
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[6 * i: 6 * i + 100])) for i in range(50)]
    got = found(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == expected(rows) and {r[2] for r in got} == {0}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 5, 60, 3000):
        common, own = rng.integers(1 << 63, size=3 * size, dtype=np.uint64), rng.integers(1 << 63, size=2 * size, dtype=np.uint64)
        both = np.concatenate([common, own[:size], common, own[size:]])
        a, b = signatures(both, np.array([0, 4 * size, 8 * size]))
        assert a.max() < minhash.SIZE << 40 and abs((a == b).mean() - 0.6) < 0.15
        assert (signatures(both[: 4 * size][::-1], np.array([0, 4 * size]))[0] == a).all()


def test_shingle_sets_of_short_texts():
    import pyarrow as pa
    hashes, first = shingle_sets(pa.array(["a b", None, "a", "a b c a b c", "A  B", "b a"]))
    assert np.diff(first).tolist() == [1, 0, 1, 3, 1, 1]
    assert hashes[0] == hashes[first[4]] != hashes[first[5]]


def test_odd_rows(spark):
    long = " ".join(f"w{i % 5000}" for i in range(300_000))
    rows = [(1, long, "x"), (2, long, "y"), (2, long, "y"), (3, "a b c", None), (3, "d e f", None), (None, "a b c", "z"), (4, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == sorted(
        [(1, 1, True), (2, 1, False), (2, 1, False), (3, 3, True), (3, 3, True), (None, 3, False), (4, 4, True)], key=str)
    assert near_duplicates(docs.where("doc_id > 9")).count() == 0
    assert set_prints(docs.where("doc_id > 9")).count() == 0
