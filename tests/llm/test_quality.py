"""Quality scores: held-out accuracy, a plain discriminant, and rows without labels or text."""

import math
import os
import random
import re

import numpy as np

from eventfeed.llm.quality import document_quality, document_statistics, fit, score, statistics
from eventfeed.tables import read_table


def ranking_accuracy(rows):
    """Share of pairs of a good and a poor document that the scores put in order."""
    good = [r.score for r in rows if r.quality == 1]
    poor = [r.score for r in rows if r.quality == 0]
    return sum((g > p) + (g == p) / 2 for g in good for p in poor) / (len(good) * len(poor))


def test_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = document_quality(spark, base)
    rows = scores.where("held_out").join(read_table(spark, base, "labels"), "doc_id").collect()
    assert len(rows) > 500
    assert ranking_accuracy(rows) > 0.95


def test_odd_rows(spark):
    texts = [None, "", "a", "§" * 5000, "Plain words here.", "$$$ ### &&&"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = document_statistics(docs)
    assert {r.doc_id for r in rows.collect()} == set(range(6))
    for labels, want in (([], 0.5), ([1], 1.0), ([0], 0.0)):
        known = spark.createDataFrame([(4, k) for k in labels] + [(5, None)], "doc_id long, label int")
        assert {r.score for r in score(rows, fit(rows.join(known, "doc_id"))).collect()} == {want}
    both = spark.createDataFrame([(4, 1), (5, 0)], "doc_id long, label int")
    found = {r.doc_id: r.score for r in score(rows, fit(rows.join(both, "doc_id"))).collect()}
    assert found[4] > found[5] and all(0 <= s <= 1 for s in found.values())


def test_null_and_empty_texts_agree():
    import pyarrow as pa
    rows = statistics(pa.array([None, "", "x"]))
    assert (rows[0] == rows[1]).all() and (rows[0] != rows[2]).any()


def plain_statistics(text):
    """The statistics of one text, counted byte by byte."""
    data = (text or "").encode()

    def kind(b):
        c = chr(b)
        return (0 if b > 127 or "a" <= c <= "z" else 1 if "A" <= c <= "Z" else 2 if "0" <= c <= "9"
                else 3 if c in " \t\n\v\f\r" else 4 if c in ".,;:!?'\"()-" else 5)

    def share(part, whole):
        return math.log((part + 0.5) / (whole + 1))

    kinds, words = [kind(b) for b in data], re.findall(rb"[^\x20\x09-\x0D]+", data)
    lengths = [len(w) for w in words]
    mean = sum(lengths) / max(len(words), 1)
    spread = math.sqrt(sum((n - mean) ** 2 for n in lengths) / max(len(words), 1))
    ends = [len(w) for w in words if kind(w[-1]) == 5]
    return [*(share(kinds.count(k), len(data)) for k in range(6)), share(data.count(b"\n"), len(data)), math.log1p(len(data)),
            math.log1p(mean), math.log1p(spread), share(sum(n > 1 for n in ends), len(words)), share(ends.count(1), len(words))]


def test_equals_a_plain_discriminant(spark):
    # Texts made up for the test: words of letters, against those with more symbols and capitals.
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdé  .\n" + "XY9 #$" * (i % 2), k=rng.randint(0, 300))) for i in range(60)]
    labels = [1 - i % 2 for i in range(60)]
    rows = np.array([plain_statistics(t) for t in texts])
    groups = [rows[np.array(labels) == k] for k in (0, 1)]
    scatter = [(g - g.mean(axis=0)).T @ (g - g.mean(axis=0)) for g in groups]
    pooled = sum(scatter) / len(rows)
    scale = np.sqrt(np.maximum(np.diag(pooled), 1e-6))
    density = []
    for group, own in zip(groups, scatter):
        shrunk = (0.7 * own / len(group) + 0.3 * pooled) / np.outer(scale, scale)
        covariance = 0.98 * shrunk + 0.02 * np.eye(len(scale))
        away = (rows - group.mean(axis=0)) / scale
        density.append(math.log(len(group) / len(rows)) - np.linalg.slogdet(covariance)[1] / 2
                       - np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away) / 2)
    want = 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = document_statistics(docs)
    assert np.allclose([r.features for r in found.orderBy("doc_id").collect()], rows)
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")
    got = score(found, fit(found.join(known, "doc_id"))).orderBy("doc_id").collect()
    assert np.allclose([r.score for r in got], want, atol=1e-6)
