"""Benchmark items in documents against exact containment of every pair."""

import os
import random

from eventfeed.llm.decontamination import contained_items, shingle_set
from eventfeed.tables import read_table


def exact(docs, items):
    held = {i: shingle_set(t) for i, t in docs}
    wanted = {i: shingle_set(t) for i, t in items}
    return {(d, i, len(w & h), len(w)) for d, h in held.items() for i, w in wanted.items() if w and len(w & h) >= 0.8 * len(w)}


def test_whole_and_part_items_in_long_documents(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    items = [(i, text(n)) for i, n in enumerate([3, 5, 6, 12, 20, 21, 37, 70, 150, 400])] + [(90, None), (91, "")]
    docs = [(0, None), (1, ""), (2, text(4))]
    for i in range(3, 120):
        parts = [text(rng.choice([0, 5, 300, 6000]))]
        for _, item in rng.sample(items[:10], 2):
            kept = item.split()
            if rng.random() < 0.5:  # most of the item, with its first words cut
                kept = kept[rng.randint(0, len(kept) // 4):]
            parts += [" ".join(kept).upper(), text(20)]
        docs.append((i, "\n".join(parts)))
    got = contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string"), block=4)
    assert {tuple(r[:4]) for r in got.collect()} == exact(docs, items)


def test_given_benchmark(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, items = read_table(spark, base, "documents"), read_table(spark, base, "benchmark")
    want = exact(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert want and {tuple(r[:4]) for r in contained_items(docs, items).collect()} == want
    assert contained_items(docs, items.limit(0)).count() == contained_items(docs.limit(0), items).count() == 0


def test_every_short_item_is_found(spark):
    rng = random.Random(12)
    items = [(i, " ".join(f"s{rng.randrange(10**6)}" for _ in range(5 + i % 10))) for i in range(1000)]
    filler = " ".join(f"f{rng.randrange(300)}" for _ in range(400))
    docs = spark.createDataFrame([(i, f"{filler} {text.upper()} {filler}") for i, text in items], "doc_id long, text string")
    found = contained_items(docs, spark.createDataFrame(items, "item_id long, text string"), block=400)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(1000)]
