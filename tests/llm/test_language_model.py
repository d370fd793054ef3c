"""Likelihoods against plain forward recursion and plain counts."""

import math
import os
from collections import Counter

import numpy as np

from eventfeed.llm import language_model as lm
from eventfeed.tables import read_table


def random_model(states=lm.STATES, classes=lm.CLASSES):
    rng = np.random.default_rng(0)
    start, move, emit = rng.random(states), rng.random((states, states)), rng.random((classes, states))
    return lm.Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def test_forward_recursion_in_blocks():
    model, rng = random_model(), np.random.default_rng(1)
    lengths = [1, 2, 31, 32, 33, 64, 65, 700]
    first = np.concatenate([[0], np.cumsum(lengths)])
    classes = rng.integers(0, lm.CLASSES, first[-1])
    want = []
    for a, b in zip(first, first[1:]):
        state, total = model.start * model.emit[classes[a]], 0.0
        for c in classes[a + 1: b]:
            total += math.log(state.sum())
            state = state / state.sum() @ model.move * model.emit[c]
        want.append(total + math.log(state.sum()))
    assert np.allclose(lm.log_likelihoods(classes, first, model), want, rtol=1e-12)


def test_expected_counts_add_up_and_training_improves():
    model, rng = random_model(), np.random.default_rng(2)
    classes, first = rng.integers(0, 50, 500), np.array([0, 3, 200, 500])
    before = lm.log_likelihoods(classes, first, model).sum()
    found = lm.expected_counts(classes, first, model)
    assert math.isclose(found.emit.sum(), 500) and np.allclose(found.emit.sum(axis=1), np.bincount(classes, minlength=lm.CLASSES))
    assert math.isclose(found.start.sum(), 3)
    assert math.isclose(found.move.sum(), 500 - 3)
    better = lm.Model(found.start / found.start.sum(), found.move / found.move.sum(axis=1, keepdims=True),
                      found.emit / found.emit.sum(axis=0))
    assert lm.log_likelihoods(classes, first, better).sum() > before


def test_expected_counts_do_not_depend_on_stretches(monkeypatch):
    model, rng = random_model(), np.random.default_rng(3)
    classes, first = rng.integers(0, 50, 500), np.array([0, 1, 65, 200, 500])
    start, move, emit = np.zeros(lm.STATES), np.zeros((lm.STATES, lm.STATES)), np.zeros((lm.CLASSES, lm.STATES))
    for a, b in zip(first, first[1:]):
        forward, backward = [model.start * model.emit[classes[a]]], [np.ones(lm.STATES)]
        for c in classes[a + 1: b]:
            forward.append(forward[-1] @ model.move * model.emit[c])
            forward[-1] /= forward[-1].sum()
        for c in classes[a + 1: b][::-1]:
            backward.append(model.move @ (model.emit[c] * backward[-1]))
            backward[-1] /= backward[-1].sum()
        backward.reverse()
        for t, c in enumerate(classes[a:b]):
            seen = forward[t] * backward[t]
            emit[c] += seen / seen.sum()
            if t:
                pair = forward[t - 1][:, None] * model.move * model.emit[c] * backward[t]
                move += pair / pair.sum()
            else:
                start += seen / seen.sum()
    for size in (7, 64, 1024):
        monkeypatch.setattr(lm, "STRETCH", size)
        found = lm.expected_counts(classes, first, model)
        assert np.allclose(found.start, start) and np.allclose(found.move, move) and np.allclose(found.emit, emit)


def test_model_holds_the_words_of_all_texts(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 400) for i in range(32)], "doc_id long, text string")
    known = lm.learn_vocabulary(lm.word_counts(docs), 32)
    emissions = lm.train(docs, known).emit[known.own]
    assert len(emissions) == 32 and emissions.max(axis=1).min() > 0.015


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 500)  # so that most words' counts come through the join
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = lm.document_likelihoods(spark, base).collect()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None]
             for r in read_table(spark, base, "documents").collect()}
    held_out = {r.doc_id for r in rows if r.held_out}
    counts = Counter(w for i, words in texts.items() if i not in held_out for w in words)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id]
        want = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and math.isfinite(r.score)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    counts = lm.word_counts(docs.limit(0))
    known = lm.learn_vocabulary(counts, 0)
    rows = {r.doc_id: r for r in lm.score_texts(docs, counts, known, lm.train(docs.limit(0), known)).collect()}
    assert (rows[1].n_tokens, rows[1].n_known, rows[1].base_score) == (1, 0, 0.0)
    assert rows[2].score < 0
