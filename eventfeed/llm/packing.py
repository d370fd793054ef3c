"""Batches of documents of similar length, with as little padding as possible.

Every batch is padded to one length.  Documents are dealt to a few length
buckets whose upper bounds are chosen from the histogram of all lengths, by
dynamic programming, so that the total padding is the least that this number of
buckets allows.  Within a bucket, batches hold as many documents as a token
budget admits.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfeed.tables import read_table

#: Batches that one numbering group holds on average; its last batch may stay part-filled.
GROUP_BATCHES = 64


def bucket_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least total padding.

    ``histogram`` maps a length to its number of documents.  With ``n`` documents
    up to a length, a range from after length i to length x adds
    ``x * (n(x) - n(i))`` padded tokens.  As a function of x each i is a straight
    line, and both slopes and queries move one way, so the best i comes off the
    front of a queue of lines: work grows with lengths times buckets.
    """
    lengths = sorted(histogram)
    if not lengths:
        return []
    below = [0]
    for length in lengths:
        below.append(below[-1] + histogram[length])
    best: list[float] = [0, *[float("inf")] * len(lengths)]
    choices = []
    for _ in range(min(buckets, len(lengths))):
        lines: deque[tuple[int, int, int]] = deque()  # slope, value at 0, i
        now: list[float] = [float("inf")]
        choice = [0]
        for j, length in enumerate(lengths):
            if best[j] != float("inf"):
                slope, value = -below[j], best[j]
                while len(lines) > 1:
                    (s1, v1, _), (s2, v2, _) = lines[-2], lines[-1]
                    if (value - v1) * (s1 - s2) > (v2 - v1) * (s1 - slope):
                        break
                    lines.pop()
                lines.append((slope, value, j))
            while len(lines) > 1 and lines[1][0] * length + lines[1][1] <= lines[0][0] * length + lines[0][1]:
                lines.popleft()
            if lines:
                now.append(length * below[j + 1] + lines[0][0] * length + lines[0][1])
                choice.append(lines[0][2])
            else:
                now.append(float("inf"))
                choice.append(0)
        best = now
        choices.append(choice)
    bounds, j = [], len(lengths)
    for choice in reversed(choices):
        bounds.append(lengths[j - 1])
        j = choice[j]
    return bounds[::-1]


def pack(docs: DataFrame, length: str = "n_tokens", order: str = "doc_id", buckets: int = 16,
         budget: int = 65_536, multiple: int = 8) -> DataFrame:
    """``docs`` with ``bucket`` (from 0), ``padded_tokens``, ``batch_id`` and ``batch_rows``.

    ``length`` names a column with each row's tokens; null or negative counts as
    none, and every row takes at least one ``multiple``, to which padded lengths
    are rounded up.  All rows of a batch share a padded length, and their padded
    tokens stay within ``budget``; a row longer than the budget is a batch of its
    own, never cut.  Columns of ``docs`` named like a new one are replaced.

    The histogram holds one row per distinct rounded length, however many rows
    there are.  A bucket's rows are dealt to groups of about ``GROUP_BATCHES``
    batches, and each group is numbered by itself, so that a bucket with most of
    the rows is no single task's work.  At most one batch a group is part-filled.
    """
    steps = F.greatest(F.ceil(F.coalesce(F.col(length), F.lit(0)) / multiple), F.lit(1)).cast("long")
    counts = {r[0] * multiple: r[1] for r in docs.groupBy(steps.alias("steps")).count().collect()}
    bounds = bucket_bounds(counts, buckets) or [multiple]
    table = []
    for i, bound in enumerate(bounds):
        rows = sum(n for size, n in counts.items() if (bounds[i - 1] if i else 0) < size <= bound)
        per_batch = max(1, budget // bound)
        table.append(F.struct(F.lit(i).alias("bucket"), F.lit(bound).cast("long").alias("padded"),
                              F.lit(per_batch).alias("rows"),
                              F.lit(-(-rows // (per_batch * GROUP_BATCHES)) or 1).alias("groups")))
    fitting = F.filter(F.array(*table), lambda b: b["padded"] >= steps * multiple)[0]
    new = ["bucket", "padded_tokens", "batch_id", "batch_rows"]
    kept = [c for c in docs.columns if c.lower() not in new]
    dealt = docs.select(*(F.col(f"`{c}`") for c in kept), fitting.alias("__fit")).select(
        "*", F.pmod(F.xxhash64(order), F.col("__fit.groups")).alias("__group"))
    group = Window.partitionBy("__fit.bucket", "__group")
    nth = F.row_number().over(group.orderBy(F.col(length).desc(), order)) - 1
    numbered = dealt.withColumn("__batch", F.floor(nth / F.col("__fit.rows")))
    rows = F.count("*").over(Window.partitionBy("__fit.bucket", "__group", "__batch"))
    return numbered.select(
        *(F.col(f"`{c}`") for c in kept), F.col("__fit.bucket").alias("bucket"),
        F.col("__fit.padded").alias("padded_tokens"),
        F.concat_ws("-", "__fit.bucket", "__group", "__batch").alias("batch_id"), rows.alias("batch_rows"))


def word_tokens(text: str = "text") -> Column:
    """Number of words between white space in the column ``text``, and one end-of-text token."""
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long")


def with_word_tokens(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens) of every row."""
    return docs.select("doc_id", word_tokens().alias("n_tokens"))


def document_batches(spark: SparkSession, base: str) -> DataFrame:
    """Training batches of all documents: 16 length buckets, 65,536 tokens a batch."""
    return pack(with_word_tokens(read_table(spark, base, "documents")))
