"""Language identification: held-out accuracy and texts without letters."""

import os

import numpy as np

from eventfeed.llm import language_id
from eventfeed.llm.language_id import DIMENSIONS, document_languages, identify, learn_profiles, letter_vector
from eventfeed.tables import read_table


def test_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_languages(spark, base).where("held_out")
    rows = found.join(read_table(spark, base, "documents").select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    known = spark.createDataFrame(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("nobody said", None), ("12", "xx")],
        "text string, lang string")
    texts = [None, "", "12 %% 3", "THE DOG", "die Hunde", "猫と犬" * 20000]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    found = {r.doc_id: r for r in identify(docs, learn_profiles(known)).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "de"]
    assert found[5].lang_pred in ("en", "de") and found[0].score == 0
    assert {r.lang_pred for r in identify(docs, learn_profiles(known.limit(0))).collect()} == {"und"}
    assert identify(docs.limit(0), {}).count() == 0


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² 5 ①"), (2, "½ a"), (3, "x²")], "doc_id long, text string")
    profiles = {"en": np.ones(DIMENSIONS) / DIMENSIONS**0.5}
    assert {r.doc_id: r.lang_pred for r in identify(docs, profiles).collect()} == {1: "und", 2: "en", 3: "en"}


def test_cosines_equal_plain_sums_of_trigram_vectors(monkeypatch):
    # Few vectors are held at a time, so that the texts' trigrams come in several blocks.
    monkeypatch.setattr(language_id, "_GRAMS", 7)
    texts = ["the cat sat on the mat", None, "Über 12 Äpfel", "日本語 テキスト", "", "aaa aaa", "x" * 5000]
    got = language_id.Trigrams(texts).bundles(np.array([0, 0, 1, 2, 3, 4, 5]), 6)
    want = np.zeros((6, DIMENSIONS))
    for group, text in zip([0, 0, 1, 2, 3, 4, 5], texts):
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        spaced = f" {' '.join(words)} " if words else ""
        for i in range(len(spaced) - 2):
            a, b, c = (np.roll(letter_vector(ord(x)), shift).astype(int) for shift, x in enumerate(spaced[i: i + 3]))
            want[group] += a * b * c
    assert (got == want).all()
