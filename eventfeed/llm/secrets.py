"""Secrets in texts: a broad pattern finds candidates, a random forest drops the false ones.

Long words, numbers, checksums and addresses look like keys to a pattern.  The
forest tells them apart by the candidate's length, changes between kinds of
characters and share of dictionary words, by the path it stands in, and by the
words before it.  It learns from labelled findings; where nobody has reviewed any,
``clear_cases`` labels those whose surroundings leave no doubt.  Where these are all
secrets, or none is, ``made_up_findings`` show the forest both kinds.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.frequent import most_frequent
from eventfeed.llm.staging import staged
from eventfeed.llm.textbatch import pieces
from eventfeed.tables import read_table

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Words that name a credential, and words that name an identifier or checksum.
CREDENTIAL_WORDS = {"token", "secret", "password", "passwd", "pwd", "apikey", "key", "auth", "bearer", "credential"}
IDENTIFIER_WORDS = {"commit", "revision", "sha", "sha1", "sha256", "md5", "checksum", "digest", "etag", "uuid", "id"}
#: A value of any characters that is assigned to a credential's name, such as a short password.
ASSIGNED = re.compile(rf"""(?i)(?<![^\W_])(?:{"|".join(sorted(CREDENTIAL_WORDS))})["'`]?[ \t]*[:=][ \t]*["'`]?([^\s"'`]{{6,}})""")
#: Parts of a path that mark made-up values.
EXAMPLE_PATH = re.compile(r"test|example|sample|fixture|mock|doc", re.I)
MASK = "[SECRET]"

FEATURES = ["length", "changes", "digits", "capitals", "distinct", "dictionary", "in_path", "example_path",
            "credential_word", "identifier_word", "assigned", "quoted"]
_WORD = re.compile(r"[^\W\d_]{4,}")
_NAME = re.compile(r"[^\W_]+")
_SHORTEST, _LONGEST = 4, 12


def dictionary(docs: DataFrame, size: int = 20_000) -> set[str]:
    """The (at most) ``size`` most frequent words of 4 to 12 letters in all texts of ``docs``, in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in pieces(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(w for w in _WORD.findall((text or "").lower()) if len(w) <= _LONGEST)
            if len(counts) > 200_000:
                yield counted()
        yield counted()

    words = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"] for r in most_frequent(staged(words, "dictionary_counts"), size, "word").collect()}


def covered(value: str, words: set[str]) -> float:
    """Share of ``value`` that dictionary words fill, taking the longest word at each place."""
    value, at, total = value.lower(), 0, 0
    while at < len(value):
        step = next((n for n in range(_LONGEST, _SHORTEST - 1, -1) if value[at: at + n] in words), 0)
        total += step
        at += step or 1
    return total / len(value)


def _kind(char: str) -> int:
    return char.isdigit() + 2 * char.isupper() + 4 * char.islower()


def describe(text: str, start: int, end: int, path: str | None, words: set[str]) -> list[float]:
    """``FEATURES`` of the candidate at ``text[start:end]``."""
    value, size = text[start:end], end - start
    before = text[max(0, start - 60): start]
    near = {w.lower() for w in _NAME.findall(before)[-3:]}
    lead = before.rstrip("\"'` ")
    kinds = [_kind(c) for c in value]
    return [float(x) for x in (
        size, sum(a != b for a, b in zip(kinds, kinds[1:])) / (size - 1), sum(map(str.isdigit, value)) / size,
        sum(map(str.isupper, value)) / size, len(set(value)) / min(size, 64), covered(value, words),
        value.count("/") > 1 or before.endswith(("/", ".", "\\", "@")), bool(path and EXAMPLE_PATH.search(path)),
        bool(near & CREDENTIAL_WORDS), bool(near & IDENTIFIER_WORDS), lead.endswith(("=", ":")),
        before.endswith(("\"", "'", "`")))]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in ``text``: long runs of key characters, and values assigned to a
    credential's name, which take in the runs that they overlap."""
    spans = [m.span(1) for m in ASSIGNED.finditer(text)]
    out, at = [], 0
    for start, end in sorted(spans + [m.span() for m in CANDIDATE.finditer(text)], key=lambda s: (s[0], -s[1])):
        if start >= at:
            out.append((start, end))
            at = end
        elif end > at:
            out[-1] = out[-1][0], end
            at = end
    return out


def candidates(docs: DataFrame, words: set[str]) -> DataFrame:
    """(doc_id, start, end, value, features) of every candidate in ``docs`` (doc_id, text, path).

    Positions count characters.  Null texts have no candidates; a null path is no path.  Repeated
    rows give the same candidates each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                        ("features", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = [(doc_id, start, end, text[start:end], describe(text, start, end, path, shared.value))
                    for doc_id, text, path in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "path")))
                    for start, end in candidate_spans(text or "")]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text", "path").mapInArrow(
        run, "doc_id long, start long, end long, value string, features array<double>")


def clear_cases(found: DataFrame) -> DataFrame:
    """``found`` with ``label``, for the candidates whose surroundings leave no doubt.

    A value of mixed characters that is assigned to a credential's name is a
    secret.  A value of one kind of characters, or one assigned to an identifier's
    or checksum's name, is none.  Each labelled finding comes a second time with
    nothing known of its surroundings, so that the forest also learns to tell
    values that stand alone.
    """
    at = {name: F.col("features")[i] for i, name in enumerate(FEATURES)}
    plain = at["changes"] < 0.05
    label = (F.when(plain | ((at["identifier_word"] == 1) & (at["credential_word"] == 0)), 0.0)
             .when((at["credential_word"] == 1) & (at["assigned"] == 1), 1.0))
    alone = F.transform("features", lambda x, i: F.when(i < FEATURES.index("in_path"), x).otherwise(0.0))
    return found.withColumn("label", label).where("label is not null").withColumn(
        "features", F.explode(F.array("features", alone)))


def made_up_findings(number: int = 1000) -> list[tuple[list[float], float]]:
    """(features, label) of ``number`` random keys and as many look-alikes; none of them is a real credential.

    Look-alikes are numbers, long and joined words, names, paths, dates, rules, and checksums named as such.
    Half of either kind stand alone.
    """
    rng = random.Random(3)
    words = ("about after again answer between business change children company country different example family "
             "government history important international language morning mountain number people question report "
             "responsibility river science section several system through understanding water window without").split()

    def drawn(letters: str, *sizes: int) -> str:
        return "".join(rng.choices(letters, k=rng.choice(sizes)))

    def joined(mark: str) -> str:
        return mark.join(rng.choices(words, k=rng.randint(3, 6)))

    def key() -> str:
        return rng.choice([drawn("0123456789abcdef", 32, 40, 64), drawn(string.ascii_letters + string.digits, 20, 32, 40, 64),
                           drawn(string.ascii_letters + string.digits + "+/", 24, 44, 88)])

    def look_alike() -> str:
        return rng.choice([
            drawn(string.digits, 16, 20, 30), drawn(string.ascii_lowercase, 16, 18, 24), drawn("-_=/", 1)[0] * rng.randint(16, 80),
            joined(""), joined("-"), joined("_"), joined("/"), joined("_").upper(), joined(" ").title().replace(" ", ""),
            f"{joined('-')}-{rng.randint(1, 2030)}", f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}-{joined('-')}",
            "-".join(drawn(string.digits, 3, 4) for _ in range(5))])

    found = []
    for i in range(number):
        lead = rng.choice(['token = "', "password: ", "api key=", "secret='", "bearer "]) if i % 2 else ""
        named = rng.choice(["commit ", "sha256: ", "checksum=", 'etag: "']) if i % 2 else ""
        for before, value, label in ((lead, key(), 1.0), (named, key() if named else look_alike(), 0.0)):
            known = set(words) if rng.random() < 0.5 else set()
            found.append((describe(before + value, len(before), len(before + value), None, known), label))
    return found


def train_forest(labelled: DataFrame, rows: int = 20_000) -> RandomForestClassificationModel:
    """A random forest from ``labelled`` (value, features, label 0 or 1).

    At most ``rows`` findings of each label are used, chosen by a hash of the value.  Where one of the labels
    does not occur, made-up findings of both are added to as many of the other.
    """
    def chosen(number: int) -> DataFrame:
        parts = [labelled.where(F.col("label") == k).orderBy(F.xxhash64("value"), "features").limit(number) for k in (0, 1)]
        return parts[0].union(parts[1]).select("features", F.col("label").cast("double").alias("label"))

    used = staged(chosen(rows), "labelled_findings")
    if used.select("label").distinct().count() < 2:
        made_up = made_up_findings()
        used = staged(chosen(len(made_up) // 2).union(
            labelled.sparkSession.createDataFrame(made_up, "features array<double>, label double")), "labelled_findings")
    return RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=20, maxDepth=6, seed=1).fit(
        used.select(array_to_vector("features").alias("vector"), "label"))


def judged(found: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """``found`` with ``probability`` and ``is_secret`` (at least one half) instead of its features."""
    # The copy leaves behind the training summary, which holds the session and cannot be sent to tasks.
    scored = forest.copy().setProbabilityCol("shares").setRawPredictionCol("").setPredictionCol("").transform(
        found.withColumn("vector", array_to_vector("features"))).withColumn(
        "probability", vector_to_array("shares")[1]).drop("vector", "shares")
    return scored.drop("features").withColumn("is_secret", F.col("probability") >= 0.5)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, start, end, value, probability, is_secret) of all candidates in ``docs`` (doc_id, text, path).

    ``labelled`` holds reviewed findings as (value, features, label); without it, the clear cases among the
    candidates themselves are learned from.
    """
    found = staged(candidates(docs, dictionary(docs)), "secret_candidates")
    return judged(found, train_forest(clear_cases(found) if labelled is None else labelled))


def mask_secrets(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every occurrence of a document's own secrets in ``text`` replaced by ``MASK``.

    An ``n_chars`` column follows the text's new length; documents without secrets stay as they are.
    """
    longest_first = F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a))
    values = staged(found.where("is_secret").groupBy("doc_id").agg(longest_first.alias("__secrets")), "secrets")
    joined = docs.join(values, "doc_id", "left")
    masked = F.aggregate("__secrets", F.col("text"), lambda text, value: F.replace(text, value, F.lit(MASK)))
    new = {"text": F.coalesce(masked, "text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.coalesce(F.char_length(masked).cast(kind), "n_chars")
    return joined.withColumns(new).select(docs.columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Judged findings of all documents, with a digest in place of each value."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", F.col("source").alias("path"))
    return find_secrets(docs).withColumn("value", F.sha2("value", 256)).withColumnRenamed("value", "value_sha256")
