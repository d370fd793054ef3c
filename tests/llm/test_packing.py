"""Bucket bounds against all choices, and the rules that every batch keeps."""

from collections import defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from eventfeed.llm.packing import bucket_bounds, pack, with_word_tokens


def padding(histogram, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=8), st.integers(1, 5))
def test_bounds_are_the_best_choice(histogram, buckets):
    lengths = sorted(histogram)
    number = min(buckets, len(lengths))
    best = min(padding(histogram, (*c, lengths[-1])) for c in combinations(lengths[:-1], number - 1))
    bounds = bucket_bounds(histogram, buckets)
    assert len(bounds) <= buckets and padding(histogram, bounds) == best


def test_batches_keep_the_budget(spark):
    lengths = [None, -3, 0, 1, 5000, *[i * 7 % 900 for i in range(2000)], *[40] * 1500]
    docs = spark.createDataFrame([(i, n, "kept") for i, n in enumerate(lengths)], "doc_id long, n_tokens long, bucket string")
    rows = pack(docs, buckets=5, budget=1024).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    batches = defaultdict(list)
    for r in rows:
        assert r.padded_tokens >= (r.n_tokens or 0) and r.padded_tokens % 8 == 0
        batches[r.batch_id].append(r)
    for batch in batches.values():
        assert {(r.bucket, r.padded_tokens, r.batch_rows) for r in batch} == {
            (batch[0].bucket, batch[0].padded_tokens, len(batch))}
        assert len(batch) == 1 or len(batch) * batch[0].padded_tokens <= 1024
    full = sum(len(b) == max(1, 1024 // b[0].padded_tokens) for b in batches.values())
    assert full > 0.8 * len(batches)
    assert pack(docs.limit(0)).count() == 0


def test_word_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " a  b\tc d ")], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in with_word_tokens(docs).collect()} == {1: 1, 2: 1, 3: 4}
