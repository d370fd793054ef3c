"""Fingerprints and groups against plain Python."""

import random

import xxhash

from eventfeed.llm.components import connected_components
from eventfeed.llm.simhash import links, near_duplicates


def fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i: i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(nodes, linked):
    """Smallest id that each id reaches, by repeated merging."""
    low = {n: n for n in nodes}
    while any(low[a] != low[b] for a, b in linked):
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return low


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_every_link_within_the_distance_is_found(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):
        flips = rng.sample(range(64), rng.randint(1, 6))
        prints.append(rng.choice(prints) ^ sum(1 << b for b in flips))
    prints = list(dict.fromkeys([0, (1 << 64) - 1, *prints]))
    table = spark.createDataFrame(list(enumerate(map(signed, prints))), "id long, fingerprint long")
    want = {(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4}
    for segments in (2, 3, 5):
        got = {(max(r), min(r)) for r in links(table, 4, segments).collect()}
        assert got == want


def test_components(spark):
    rng = random.Random(2)
    order = rng.sample(range(1000, 1300), 300)
    pairs = list(zip(order, order[1:]))  # one long chain
    pairs += [(7, i) for i in range(8, 200)] + [(300, 301), (301, 300), (302, 302)]  # a star, and repeats
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = grouped({i for p in pairs for i in p}, pairs)
    assert got == {k: v for k, v in want.items() if k != 302}


def test_documents(spark):
    rng = random.Random(3)
    words = ["über", "Été", "the", "of", "X1", "and"] + ["".join(rng.choices("abcdef", k=5)) for _ in range(300)]
    texts = [None, "", " \t\n", "one", "One", "one two three", "a b c d e"]
    for _ in range(40):
        text = rng.choices(words, k=rng.randint(300, 900))
        texts.append(" ".join(text))
        text[rng.randrange(len(text))] = "changed"
        texts += ["\n".join(text)] * rng.randint(0, 3)
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = {i: fingerprint(t) for i, t in rows}
    low = grouped(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (signed(p), low[i]) for i, p in prints.items()}
    assert near_duplicates(docs.limit(0)).count() == 0
