"""A hidden Markov language model trained and applied on Spark.

A text is a sequence of words and one end token.  Each latent state emits word
classes: a frequent word is a class of its own, all other words fall into classes
by their last letters, and a class emits its words in proportion to their counts.
So a few thousand emission numbers a state cover a vocabulary of any size.

Training is Baum-Welch: every task computes the expected transitions and emissions
of its texts, Spark adds them up, and the driver turns the totals into the next
model.  A text's likelihood comes from the scaled forward recursion over all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.frequent import most_frequent
from eventfeed.llm.staging import staged
from eventfeed.llm.textbatch import LOWER, mixed, pieces, span_hashes, text_bytes, word_bounds
from eventfeed.tables import read_table

STATES = 8
#: Words with a class of their own, and classes for the endings of all others.
OWN_CLASSES, ENDING_CLASSES = 8192, 2048
END = OWN_CLASSES + ENDING_CLASSES
CLASSES = END + 1
#: Words whose counts are sent to every task; the counts of all others are joined.
FREQUENT = 100_000
#: Tokens of a stretch in training, and of a block in the forward recursion.
STRETCH, BLOCK = 1024, 32
#: Sixteenths of the training texts that each round of Baum-Welch reads.  The
#: first, small part settles the states, and larger ones refine them.  A round's
#: model holds its own texts' counts alone, so the last round reads all of them.
ROUNDS = [(0, 1)] * 5 + [(1, 4), (4, 8), (8, 16), (0, 16)]


class Words:
    """The words of some texts: hashes, ending classes, and the first word of each text (``len + 1`` offsets)."""

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        data = LOWER[data]
        starts, ends, self.first = word_bounds(data, bounds)
        self.hashes = span_hashes(data, starts, ends).view(np.int64)
        tail = np.zeros(len(starts), np.uint64)
        for back in (1, 2, 3):
            at = np.maximum(ends - back, starts)
            tail = tail * np.uint64(256) + data[at]
        self.endings = OWN_CLASSES + (mixed(tail) % np.uint64(ENDING_CLASSES)).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n) for every distinct word of ``docs`` (text): its 64-bit hash, class and count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            distinct, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(words.endings[at]), pa.array(counts)],
                                             ["word", "ending", "n"])
    return docs.select("text").mapInArrow(run, "word long, ending long, n long").groupBy("word", "ending").agg(
        F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words in order of their hashes, and totals over all training tokens."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray  # the word's own class, or -1
    class_tokens: np.ndarray
    class_words: np.ndarray
    texts: int
    tokens: int
    distinct: int

    def classes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's class, and its count where it is among the frequent ones, else -1."""
        if not len(self.words):
            return words.endings, np.full(len(words.hashes), -1)
        at = np.searchsorted(self.words, words.hashes).clip(max=len(self.words) - 1)
        known = self.words[at] == words.hashes
        own = np.where(known, self.own[at], -1)
        return np.where(own >= 0, own, words.endings), np.where(known, self.counts[at], -1)


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    top = sorted(most_frequent(counts, FREQUENT).collect(), key=lambda r: (-r["n"], r["word"]))
    words, endings, n = (np.array([r[i] for r in top], np.int64) for i in range(3))
    own = np.where(np.arange(len(top)) < OWN_CLASSES, np.arange(len(top)), -1)
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for ending, total, number in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).toLocalIterator():
        tokens[ending], distinct[ending] = total, number
    all_tokens, all_distinct = int(tokens.sum()) + texts, int(distinct.sum()) + (texts > 0)
    alone = own >= 0
    np.subtract.at(tokens, endings[alone], n[alone])
    np.subtract.at(distinct, endings[alone], 1)
    tokens[own[alone]], distinct[own[alone]] = n[alone], 1
    tokens[END], distinct[END] = texts, 1
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], own[order], tokens, distinct, texts, all_tokens, all_distinct)


@dataclass
class Model:
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # classes x states


def first_model(vocabulary: Vocabulary) -> Model:
    """Class shares with random differences between the states, and states that tend to last."""
    share = (vocabulary.class_tokens + 1)[:, None] * np.random.default_rng(5).uniform(0.5, 1.5, (CLASSES, STATES))
    return Model(np.full(STATES, 1 / STATES), 0.8 * np.eye(STATES) + 0.2 / STATES, share / share.sum(axis=0))


def token_classes(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all tokens, end tokens included, the first token of each text, and the words' known counts."""
    classes, counts = vocabulary.classes(words)
    return np.insert(classes, words.first[1:], END), words.first + np.arange(len(words.first)), counts


def _blocks(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text into blocks of up to ``size`` tokens: their first token, length and text."""
    lengths = np.diff(first)
    number = -(-lengths // size)
    text = np.repeat(np.arange(len(lengths)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return first[text] + nth * size, np.minimum(lengths[text] - nth * size, size), text


def _products(classes: np.ndarray, begin: np.ndarray, length: np.ndarray, leading: np.ndarray,
              model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each block's rescaled product of moves and emissions, and the scale's logarithm.  ``leading`` blocks begin a text."""
    order = np.argsort(-length, kind="stable")
    product = np.tile(np.eye(STATES), (len(begin), 1, 1))
    logs = np.zeros(len(begin))
    for t in range(int(length.max(initial=0))):
        m = int(np.searchsorted(-length[order], -t))
        moved = (product[:m].reshape(-1, STATES) @ model.move).reshape(-1, STATES, STATES)
        if t == 0:
            moved[leading[order]] = np.eye(STATES)
        moved *= model.emit[classes[begin[order[:m]] + t]][:, None, :]
        scale = moved.max(axis=(1, 2))
        product[:m] = moved / scale[:, None, None]
        logs[:m] += np.log(scale)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return product[place], logs[place]


def _messages(classes: np.ndarray, begin: np.ndarray, length: np.ndarray, leading: np.ndarray,
              model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch, the states before it given the text so far, and the weight that the rest gives to its last state."""
    enter, leave = np.tile(model.start, (len(begin), 1)), np.ones((len(begin), STATES))
    later = np.flatnonzero(~leading)
    several = np.union1d(later, later - 1)
    product = dict(zip(several.tolist(), _products(classes, begin[several], length[several], leading[several], model)[0]))
    for i in later.tolist():
        state = enter[i - 1] @ product[i - 1]
        enter[i] = state / state.sum()
    for i in later[::-1].tolist():
        weight = product[i] @ leave[i]
        leave[i - 1] = weight / weight.sum()
    return enter, leave


def expected_counts(classes: np.ndarray, first: np.ndarray, model: Model) -> Model:
    """Baum-Welch's expected starts, transitions and emissions of whole texts.

    Long texts are cut into stretches of ``STRETCH`` tokens that are worked on side
    by side; each takes up what the text before and after it says about its states.
    """
    begin, length, text = _blocks(first, STRETCH)
    leading = np.diff(text, prepend=-1) > 0
    enter, leave = _messages(classes, begin, length, leading, model)
    order = np.argsort(-length, kind="stable")
    begin, length, leading, enter, backward = begin[order], length[order], leading[order], enter[order], leave[order]
    steps = int(length[0]) if len(length) else 0
    live = [int(np.searchsorted(-length, -t)) for t in range(steps)]  # stretches with more than t tokens come first
    forward, scales, emissions = [], [], []
    for t, m in enumerate(live):
        emission = model.emit[classes[begin[:m] + t]]
        state = (forward[-1][:m] @ model.move if t else np.where(leading[:, None], enter, enter @ model.move)) * emission
        scale = state.sum(axis=1, keepdims=True)
        forward.append(state / scale)
        scales.append(scale)
        emissions.append(emission)
    if steps:  # only stretches of full length are followed by others
        backward[: live[-1]] /= (forward[-1] * backward[: live[-1]]).sum(axis=1, keepdims=True)
    move, seen = np.zeros((STATES, STATES)), np.zeros((len(classes), STATES))
    for t in range(steps - 1, -1, -1):
        m = live[t]
        seen[begin[:m] + t] = forward[t] * backward[:m]
        ahead = emissions[t] * backward[:m] / scales[t]
        if t:
            move += model.move * (forward[t - 1][:m].T @ ahead)
            backward[:m] = ahead @ model.move.T
        else:
            move += model.move * (enter[~leading].T @ ahead[~leading])
    emit = np.column_stack([np.bincount(classes, seen[:, s], CLASSES) for s in range(STATES)])
    return Model(seen[begin[leading]].sum(axis=0), move, emit)


def train(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    """Fit a model to ``docs`` (doc_id, text).  Only totals of expected counts reach the driver."""
    model = first_model(vocabulary)
    names = [f"s{s}" for s in range(STATES)]
    schema = "item long, " + ", ".join(f"{n} double" for n in names)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    for low, high in ROUNDS:
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + STATES + 1, STATES))
            known, current = shared.value
            for batch in pieces(batches, "text"):
                classes, first, _ = token_classes(Words(batch.column("text")), known)
                found = expected_counts(classes, first, current)
                total += np.vstack([found.emit, found.move, found.start])
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, s]) for s in range(STATES))],
                                             ["item", *names])

        found = docs.where((part >= low) & (part < high)).select("text").mapInArrow(run, schema)
        total = np.zeros((CLASSES + STATES + 1, STATES))
        for row in found.groupBy("item").agg(*(F.sum(n).alias(n) for n in names)).toLocalIterator():
            total[row[0]] = row[1:]
        # A class that a state did not meet keeps a small part of its overall share.
        prior = (vocabulary.class_tokens + 1) / (vocabulary.class_tokens + 1).sum()
        emit = total[:CLASSES] + 100 * prior[:, None]
        move = total[CLASSES:-1] + 1 / STATES
        start = total[-1] + 1
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def log_likelihoods(classes: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """The natural logarithm of each text's exact probability as a sequence of classes.

    The forward recursion is a product of matrices.  Blocks of all texts are
    multiplied out side by side, and then each text's blocks in order; every
    product is rescaled, and the scales' logarithms are added up.
    """
    begin, length, text = _blocks(first, BLOCK)
    product, logs = _products(classes, begin, length, np.diff(text, prepend=-1) > 0, model)
    rows = len(first) - 1
    total = np.bincount(text, logs, rows)
    number = np.bincount(text, minlength=rows)
    head = np.cumsum(number) - number
    state = np.tile(model.start, (rows, 1))
    by_number = np.argsort(-number, kind="stable")
    for j in range(int(number.max(initial=0))):
        live = by_number[: np.searchsorted(-number[by_number], -j)]
        moved = (state[live, None, :] @ product[head[live] + j])[:, 0]
        scale = moved.sum(axis=1)
        state[live] = moved / scale[:, None]
        total[live] += np.log(scale)
    return total


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    single words by their counts plus one.  A null text is an empty one: its end
    token alone.  Repeated rows are scored each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    sizes = np.log10(vocabulary.class_tokens + vocabulary.class_words + 1)
    sizes[:OWN_CLASSES], sizes[END] = 0, 0
    texts = vocabulary.texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, current = shared.value
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            classes, first, n = token_classes(words, known)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            weight = np.log10(np.maximum(n, 0) + 1.0)
            within = np.where(np.delete(classes, first[1:] - 1) < OWN_CLASSES, 0.0, weight)
            rare = n < 0
            offsets = np.concatenate([[0], np.cumsum(rare)])[words.first]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(first)),
                pa.array(np.bincount(text, ~rare, batch.num_rows).astype(np.int64) + (texts > 0)),
                pa.array(np.bincount(text, weight, batch.num_rows) + np.log10(texts + 1.0)),
                pa.array(log_likelihoods(classes, first, current) / np.log(10)
                         + np.bincount(text, within, batch.num_rows) - np.add.reduceat(sizes[classes], first[:-1])),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words.hashes[rare]))],
                ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>")
    found = staged(found.withColumn("row", F.monotonically_increasing_id()), "text_scores")
    # The counts of rare words join by word; each text then gets the sums over its own.
    rare = (found.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_weight")))
    weight = F.coalesce("rare_weight", F.lit(0.0))
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + weight - F.col("n_tokens") * F.lit(float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))))
        .alias("base_score"), (F.col("score") + weight).alias("score"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log-likelihoods of all documents under a model learned from six sevenths of them.

    Documents are held out where crc32 of the doc_id's text leaves 2 when divided by 7.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    learned = docs.where(~held_out)
    counts = staged(word_counts(learned), "word_counts")
    vocabulary = learn_vocabulary(counts, learned.count())
    return score_texts(docs, counts, vocabulary, train(learned, vocabulary)).withColumn("held_out", held_out)
