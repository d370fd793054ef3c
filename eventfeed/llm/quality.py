"""Document quality scores from a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics.  Each class is a
normal distribution over these vectors.  A class's covariance is shrunk towards
the covariance pooled over both classes, and then towards a multiple of the
identity, so that a class with few labelled rows still has a usable one.  The
score compares the two log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.staging import staged
from eventfeed.llm.textbatch import pieces, text_bytes, word_bounds
from eventfeed.tables import read_table

#: Byte classes: lower-case letters and bytes of non-ASCII letters, capitals,
#: digits, white space, punctuation of prose, and other symbols.
_CLASSES = [set(range(97, 123)) | set(range(128, 256)), set(range(65, 91)), set(range(48, 58)),
            {32, *range(9, 14)}, set(b".,;:!?'\"()-"), set()]
_CLASS = np.full(256, len(_CLASSES) - 1, np.int64)
for _i, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _i

FEATURES = ["letters", "capitals", "digits", "spaces", "punctuation", "symbols", "lines", "length",
            "word_length", "word_length_spread", "symbol_ends", "lone_symbols"]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; shares are taken as logarithms.
    Null and empty texts have the same row."""
    data, bounds = text_bytes(texts)
    rows, size = len(texts), np.diff(bounds)
    kinds = _CLASS[data]
    counts = np.bincount(np.repeat(np.arange(rows) * len(_CLASSES), size) + kinds,
                         minlength=rows * len(_CLASSES)).reshape(rows, -1)
    lines = np.diff(np.searchsorted(np.flatnonzero(data == 10), bounds))
    starts, ends, first = word_bounds(data, bounds)
    words, length = np.diff(first), ends - starts
    odd_end = kinds[ends - 1] == len(_CLASSES) - 1 if len(ends) else np.zeros(0, bool)

    def total(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[first])

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (whole + 1.0))

    mean = total(length) / np.maximum(words, 1)
    spread = np.sqrt(np.maximum(total(length * length) / np.maximum(words, 1) - mean * mean, 0))
    return np.column_stack([
        share(counts, size[:, None]), share(lines, size), np.log1p(size), np.log1p(mean), np.log1p(spread),
        share(total(odd_end & (length > 1)), words), share(total(odd_end & (length == 1)), words)])


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        rows = statistics(batch.column("text"))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "features"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every text of ``docs`` (doc_id, text)."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _statistics_batches, "doc_id long, features array<double>")


@dataclass
class Discriminant:
    """Means, whitening factors (inverse Cholesky factors of the covariances)
    and log-offsets of the classes 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray
    default: float | None = None

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 of each row."""
        if self.default is not None:
            return np.full(len(rows), self.default)
        density = [offset - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.whiten, self.offsets)]
        return 0.5 * (1 + np.tanh((density[1] - density[0]) / 2))


def fit(rows: DataFrame, pool: float = 0.3, ridge: float = 0.02) -> Discriminant:
    """Learn from ``rows`` (features, label); labels other than 0 and 1 are left out.

    Counts, sums and products are added up over all rows by Spark, and only these
    totals reach the driver.  ``pool`` and ``ridge`` are the weights of the pooled
    covariance and of the identity.  With fewer than two classes, every score is
    the share of label 1, or one half without labels.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col("features")[i] for i in range(d)]
    totals = {r["label"]: r for r in rows.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*(F.sum(c) for c in x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")).collect()}
    if len(totals) < 2:
        return Discriminant(np.zeros(0), np.zeros(0), np.zeros(0), float(next(iter(totals), 0.5)))
    counts = np.array([totals[k]["n"] for k in (0, 1)], float)
    means = np.array([totals[k]["sums"] for k in (0, 1)]) / counts[:, None]
    scatter = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), value in zip(pairs, totals[k]["products"]):
            scatter[k, i, j] = scatter[k, j, i] = value
        scatter[k] -= counts[k] * np.outer(means[k], means[k])
    pooled = scatter.sum(axis=0) / counts.sum()
    scale = np.sqrt(np.maximum(np.diag(pooled), 1e-6))
    whiten, offsets = [], []
    for k in (0, 1):
        covariance = (1 - pool) * scatter[k] / counts[k] + pool * pooled
        covariance = (1 - ridge) * covariance / np.outer(scale, scale) + ridge * np.eye(d)
        factor = np.linalg.cholesky(covariance)
        whiten.append(np.linalg.inv(factor) / scale)
        offsets.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(offsets))


def score(rows: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score) for every row of ``rows`` (doc_id, features)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(values))],
                                             ["doc_id", "score"])
    return rows.select("doc_id", "features").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labelled ones.

    Documents are held out where crc32 of the doc_id's text is divisible by 5.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    rows = staged(document_statistics(read_table(spark, base, "documents")), "document_statistics")
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(rows.where(~held_out).join(labels, "doc_id"))
    return score(rows, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))
