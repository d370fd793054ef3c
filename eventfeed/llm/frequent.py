"""The most frequent items of a count table, without moving more than those."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, number: int, ties: str | None = None) -> DataFrame:
    """Rows of ``counts`` (with ``n``) that are among the ``number`` most frequent.

    The least count to keep comes from the number of rows with each count, so that
    no task sorts or sends more than what is kept.  Rows that tie at the border are
    all left out, which keeps the result within ``number``, unless ``ties`` names a column:
    a hash of it then picks as many of them as there is room for.  ``counts`` is read
    twice, so it should be a stored table.
    """
    held, least, border = 0, None, None
    for n, rows in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += rows
        if held > number:
            border = n, number - held + rows
            break
        least = n
    kept = counts.where(F.lit(False) if least is None else F.col("n") >= least)
    if ties is None or border is None:
        return kept
    return kept.union(counts.where(F.col("n") == border[0]).orderBy(F.xxhash64(ties), ties).limit(border[1]))
