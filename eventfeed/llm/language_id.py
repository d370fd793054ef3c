"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds its
letters' vectors by multiplication, each permuted by its place in the n-gram.  A
text's vector bundles, that is adds, the vectors of its n-grams, and a
language's profile bundles its training texts.  A text gets the language whose
profile has the largest cosine with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.textbatch import pieces
from eventfeed.tables import read_table

UNDETERMINED = "und"
DIMENSIONS = 1024
_WORD = re.compile(r"[^\W\d_]+")
#: Cells of a count matrix of texts by n-grams that are held at a time.
_CELLS = 4 << 20
#: Distinct n-grams whose vectors are held at a time.
_GRAMS = 1 << 14


@lru_cache(maxsize=1 << 14)
def letter_vector(code: int) -> np.ndarray:
    """The letter's vector; it depends on the code point alone, so every task draws the same."""
    return np.random.default_rng([7, code]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def letter_runs(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case."""
    words = _WORD.findall((text or "").lower())
    if all(map(str.isalpha, words)):
        return words
    # Fractions, superscripts and the like belong to words for ``re``, but are no letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def _distinct(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of ``codes`` (all under ``size``) and each code's place among them."""
    if size > 1 << 24:
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(size, bool)
    seen[codes] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]


class Trigrams:
    """The letter trigrams of some texts, word boundaries included."""

    def __init__(self, texts: list[str | None]):
        spaced = [f" {' '.join(words)} " if (words := letter_runs(t)) else "" for t in texts]
        letters = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), np.uint32)
        #: Number of trigrams of each text; zero means that it has no letter.
        self.counts = np.array([max(len(t) - 2, 0) for t in spaced])
        ends = np.cumsum([len(t) for t in spaced])
        alphabet, letter = _distinct(letters, 0x110000) if len(letters) else (np.zeros(0, int), letters)
        first = np.repeat(ends - [len(t) for t in spaced], self.counts)
        at = first + np.arange(len(first)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        n = max(len(alphabet), 1)
        codes, self._gram = _distinct((letter[at] * n + letter[at + 1]) * n + letter[at + 2], n**3)
        self._parts = alphabet[codes // (n * n)], alphabet[codes // n % n], alphabet[codes % n]

    def vectors(self, low: int, high: int) -> np.ndarray:
        """The bound vectors of the distinct trigrams from ``low`` to ``high``."""
        parts = [p[low:high] for p in self._parts]
        bound = np.ones((len(parts[0]), DIMENSIONS), np.float32)
        for shift, part in enumerate(parts):
            letters, place = np.unique(part, return_inverse=True)
            bound *= np.stack([np.roll(letter_vector(int(c)), shift) for c in letters])[place]
        return bound

    def bundles(self, groups: np.ndarray, number: int) -> np.ndarray:
        """The sum of the trigram vectors of each group; ``groups`` ascends and assigns every text to one.

        Texts with many different trigrams, as in Chinese, are worked through in blocks of these.
        """
        out, all_groups, distinct = np.zeros((number, DIMENSIONS), np.float32), np.repeat(groups, self.counts), len(self._parts[0])
        for begin in range(0, distinct if len(all_groups) else 0, _GRAMS):
            vectors, group, gram = self.vectors(begin, begin + _GRAMS), all_groups, self._gram
            if distinct > _GRAMS:
                here = (gram >= begin) & (gram < begin + _GRAMS)
                group, gram = group[here], gram[here] - begin
            width = len(vectors)
            rows = min(number, max(1, _CELLS // max(width, DIMENSIONS)))
            for start in range(0, number, rows):
                low, high = np.searchsorted(group, [start, start + rows])
                counts = np.bincount((group[low:high] - start) * width + gram[low:high], minlength=rows * width)
                out[start: start + rows] += (counts.reshape(rows, width).astype(np.float32) @ vectors)[: number - start]
        return out


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit profile vectors by language, from the rows of ``docs`` (text, lang) that have both.

    Each task adds up its own texts, and Spark adds the tasks' vectors; the driver
    gets one vector of ``DIMENSIONS`` numbers a language, however many texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in pieces(batches, "text"):
            batch = batch.sort_by("lang")
            names, group = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            for name, vector in zip(names, Trigrams(batch.column("text").to_pylist()).bundles(group, len(names))):
                sums[name] = sums.get(name, 0.0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "vector"])

    partial = docs.select("lang", "text").where("lang is not null and text is not null").mapInArrow(
        run, "lang string, vector array<double>")
    totals = partial.select("lang", F.posexplode("vector").alias("place", "value")).groupBy("lang", "place").agg(
        F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for lang, place, value in totals.toLocalIterator():
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if v.any()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``score`` is the cosine with the chosen profile, at least 0.  A text that is
    null or has no letter, and any text where there are no profiles, is ``und``
    with score 0.  Of equally near languages the first by name is taken.  Repeated rows get
    the same answer each, and texts of any length are read whole.
    """
    names = np.array([UNDETERMINED, *profiles], object)
    matrix = np.array(list(profiles.values()), np.float32).reshape(len(profiles), DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            grams = Trigrams(batch.column("text").to_pylist())
            bundles = grams.bundles(np.arange(batch.num_rows), batch.num_rows)
            cosines = np.zeros((batch.num_rows, len(names)))
            cosines[:, 1:] = bundles @ matrix.T / np.maximum(np.linalg.norm(bundles, axis=1), 1e-9)[:, None]
            cosines[:, 0] = np.where(grams.counts > 0, -2, 2)
            best = cosines.argmax(axis=1)
            score = np.where(best > 0, cosines[np.arange(len(best)), best].clip(0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Languages of all documents, with profiles learned from about three quarters of them.

    Documents are held out where crc32 of the doc_id's text leaves 2 when divided by 4.
    """
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
