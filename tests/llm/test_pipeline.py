"""The corpus pipeline: what each stage keeps, on a made-up corpus and on odd rows."""

import random

import pytest

from eventfeed.llm.secrets import MASK

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def made_up_corpus(spark, folder):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(2000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    item, copied, secret = text(30), text(400), "".join(rng.choices("0123456789abcdef", k=40))
    texts = [text(200) for _ in range(40)]
    texts += [copied, copied, copied.replace(words[0], words[1]), None, "", "123 456"]
    texts += [f"{text(50)} {item} {text(50)}", f'{text(50)} token = "{secret}" {text(50)}', f'{text(60)} token = "{secret[::-1]}"']
    rows = [(i, t, "en", f"s{i}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[0], (None, text(100), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return rows, secret


def test_stages(spark, scratch):
    rows, secret = made_up_corpus(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        if name != "packing":
            assert docs.columns == columns
            docs = spark.createDataFrame(docs.collect(), docs.schema)
            kept[name] = sorted(r.doc_id for r in docs.collect() if r.doc_id is not None)
    ids = list(range(len(rows) - 2))
    letterless = {43, 44, 45}
    assert kept["language"] == sorted([0, *(i for i in ids if i not in letterless)])
    assert kept["near_duplicates"] == [i for i in ids if i not in letterless | {41, 42}]
    assert kept["benchmark"] == kept["secrets"] == [i for i in kept["near_duplicates"] if i != 46]
    packed = docs.collect()
    assert len(packed) == len(kept["secrets"]) + 1


def test_run(spark, scratch):
    made_up_corpus(spark, scratch)
    assert corpus_pipeline.run(spark, scratch).count() == 44


def test_batches_hold_the_masked_texts(spark, scratch):
    rows, secret = made_up_corpus(spark, scratch)
    packed = corpus_pipeline.run(spark, scratch)
    assert {"doc_id", "text", "lang", "source", "n_chars", "n_tokens", "batch_id"} <= set(packed.columns)
    texts = {r.doc_id: r.text for r in packed.collect()}
    assert texts[0] == rows[0][1]
    assert texts[47] == rows[47][1].replace(secret, MASK)


def test_texts_stay_where_no_language_is_named(spark, scratch):
    docs = spark.createDataFrame([(1, "a b c", None), (2, "12 3", None), (3, None, None), (4, "Яблоко", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, scratch).collect()) == [1, 4]


def test_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 500


def test_rows_that_share_an_id_keep_their_own_texts(spark, scratch):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghij", k=300)) for _ in range(4)]
    rows = [(5, texts[0]), (5, texts[1]), (3, texts[0]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (5, None), (7, "12")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = corpus_pipeline.keep_identified(spark, docs, scratch)
    assert docs.count() == 6
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(5, texts[1]), (3, texts[0]), (None, texts[2]), (None, texts[3])], key=str)
