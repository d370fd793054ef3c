"""Removal of repeated strings against a brute-force version, and suffix arrays against sorting."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventfeed.llm.repeats import repeated_ranges, without_repeats
from eventfeed.llm.suffixes import common_prefixes, suffix_array


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab\x00é", max_size=60))
def test_suffix_array_is_the_sorted_order(text):
    data = text.encode()
    want = sorted(range(len(data)), key=lambda i: data[i:])
    got = suffix_array(np.frombuffer(data, np.uint8), 200)
    assert got.tolist() == want
    prefixes = [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(want, want[1:])]
    assert common_prefixes(np.frombuffer(data, np.uint8), got, 16)[1:].tolist() == [min(p, 16) for p in prefixes]


def brute_force(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i: i + length] in seen:
                gone[i: i + length] = b"\x01" * length
            seen.add(data[i: i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    """Random words with shared passages, copies, runs of one letter, empty and null texts (made up for the test)."""
    rng = random.Random(4)
    def word():
        return "".join(rng.choices("abcdeé", k=rng.randint(2, 9)))

    passages = [" ".join(word() for _ in range(n)) for n in (20, 30, 60, 200)]
    texts = [None, "", "short", "a" * 700, "ab" * 300, "x" * 99, "y" * 100, "y" * 100]
    for _ in range(150):
        parts = [" ".join(word() for _ in range(rng.randint(1, 60)))]
        parts += rng.choices(passages, k=rng.randint(0, 3))
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    texts += texts[40:60]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("most_contents", [20_000, 3])
def test_equals_brute_force(spark, most_contents):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want = brute_force(rows, 100)
    got = {r[0]: tuple(r[1:]) for r in without_repeats(docs, 100).collect()}
    assert got == want
    ranges = repeated_ranges(docs.selectExpr("doc_id as doc", "text"), 100, most_contents).collect()
    starts = {(r.doc, s) for r in ranges for s in range(r.start, r.start + r.number)}
    covered = {doc: len({b for d, s in starts if d == doc for b in range(s, s + 100)}) for doc, _ in rows}
    assert covered == {doc: v[1] for doc, v in want.items()}


def test_repeated_rows_and_an_empty_table(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in without_repeats(docs).collect()) == [(1, 0), (1, 0), (2, len(text))]
    assert without_repeats(docs.limit(0)).count() == 0
