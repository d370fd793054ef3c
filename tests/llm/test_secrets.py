"""Secret scans on held-out made-up findings, and masking."""

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from eventfeed.llm.secrets import FEATURES, MASK, candidate_spans, covered, describe, dictionary, find_secrets, mask_secrets


def made_up_documents(seed, number):
    """Texts with invented keys and with look-alikes; none of them is a real credential."""
    rng = random.Random(seed)
    words = "the house garden window people mountain river morning yellow bridge evening market".split()
    rows = []
    for i in range(number):
        key = "".join(rng.choices("0123456789abcdefABCDEF", k=rng.choice([32, 40])))
        look_alike = rng.choice([str(rng.randrange(10**15, 10**16)), "".join(rng.choices(words, k=4)),
                                 f"commit {rng.getrandbits(160):040x}"])
        text = " ".join(rng.choices(words, k=20))
        line = rng.choice([f'token = "{key}"', f"password: {key}", f"api key={key}"])
        rows.append((i, f"{text} {line if i % 2 else look_alike} {text}", "notes/a.txt", key if i % 2 else None, len(text)))
    return rows


SCHEMA = "doc_id long, text string, path string, secret string, n_chars int"


def test_held_out_findings(spark):
    docs = spark.createDataFrame(made_up_documents(1, 400), SCHEMA)
    found = find_secrets(docs).where("is_secret").select("doc_id", "value")
    want = {(r.doc_id, r.secret) for r in docs.where("secret is not null").collect()}
    got = {tuple(r) for r in found.collect()}
    assert len(got & want) > 0.95 * len(want) and len(got - want) < 0.05 * len(want)


def test_without_credentials_in_the_corpus(spark):
    # Look-alikes, and one key that stands alone; it is made up for the test.
    key = "9f3Kd02LmQx7Za81TbVw5Yc6Rn4Hs0Pe"
    values = ["internationalization", "1234567890123456", "state-of-the-art-technology", "____________________",
              "commit 0c7d5e1f9a3b2c4d6e8f0a1b2c3d4e5f6a7b8c9d", key]
    docs = spark.createDataFrame([(i, f"the house {v} by the river", None, None, 0) for i, v in enumerate(values)], SCHEMA)
    found = find_secrets(docs).collect()
    assert len(found) == len(values) and [r.value for r in found if r.is_secret] == [key]


def test_masking_leaves_other_documents_alone(spark):
    docs = spark.createDataFrame(
        [(1, "a KEY1 b KEY12 KEY1", "p", None, 3), (2, "KEY1", None, None, 4), (3, None, None, None, None)], SCHEMA)
    found = spark.createDataFrame([(1, "KEY1", True), (1, "KEY12", True), (2, "KEY1", False)],
                                  "doc_id long, value string, is_secret boolean")
    rows = {r.doc_id: (r.text, r.n_chars) for r in mask_secrets(docs, found).collect()}
    text = f"a {MASK} b {MASK} {MASK}"
    assert rows == {1: (text, len(text)), 2: ("KEY1", 4), 3: (None, None)}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, 0), (2, "x" * 100_000, "", None, 0), (2, "", "test", None, 0)], SCHEMA)
    assert [(r.doc_id, r.start, r.end) for r in find_secrets(docs).collect()] == [(2, 0, 100_000)]
    assert find_secrets(docs.where(F.lit(False))).count() == 0


def test_dictionary_coverage():
    assert covered("gardenHouse99", {"garden", "house"}) == 11 / 13


def test_short_assigned_values_are_candidates():
    # The passwords are made up for the test.
    text = 'login: bob password: hu$er.1! and pwd="a b" api_key = x9/Qz@77 monkey=notakeyhere token=short'
    assert [text[a:b] for a, b in candidate_spans(text)] == ["hu$er.1!", "x9/Qz@77"]
    key = "0123456789abcdef0123"
    assert [(a, b) for a, b in candidate_spans(f"secret={key}!x {key}")] == [(7, 29), (30, 50)]


def test_short_passwords_are_masked(spark):
    rng = random.Random(4)
    marks = "!$.@#"
    rows = []
    for i in range(300):
        # A made-up password of 8 to 12 characters.
        value = "".join(rng.choices("abcdefgh", k=4)) + rng.choice(marks) + "".join(rng.choices("0123456789ABCDEF", k=rng.randrange(3, 8)))
        rows.append((i, f"the house by the river password: {value} and the garden", None, value))
        rows.append((1000 + i, f"the revision {rng.getrandbits(160):040x} and the state-of-the-art-garden", None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string, secret string")
    masked = mask_secrets(docs, find_secrets(docs)).where("secret is not null").collect()
    assert sum(r.secret not in r.text for r in masked) > 0.95 * len(masked)


def test_scan_after_an_observed_write(spark, scratch):
    # An observation keeps the session from being serialised; scoring must not need that.
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count("*").alias("n")).write.parquet(f"{scratch}/observed")
    assert seen.get == {"n": 5}
    docs = spark.createDataFrame(made_up_documents(1, 50), SCHEMA)
    assert find_secrets(docs).count() > 0


def test_dictionary_with_ties(spark):
    docs = spark.createDataFrame([(" ".join(f"word{chr(97 + i)}{chr(97 + j)}" for i in range(10) for j in range(10)) + " often often",)], "text string")
    found = dictionary(docs, 20)
    assert len(found) == 20 and "often" in found and found == dictionary(docs.repartition(3), 20)


def test_features_of_a_candidate():
    text = 'see notes: api key = "Ab1cHouse99x"'
    start = text.index("Ab1")
    got = dict(zip(FEATURES, describe(text, start, start + 12, "docs/test.txt", {"house"})))
    assert got == {"length": 12, "changes": 7 / 11, "digits": 3 / 12, "capitals": 2 / 12, "distinct": 11 / 12, "dictionary": 5 / 12,
                   "in_path": 0, "example_path": 1, "credential_word": 1, "identifier_word": 0, "assigned": 1, "quoted": 1}
