"""Running computations along an ordered key without one task per key.

A window function partitioned only by a feed or index sends every row of
that feed to one task; a feed holding a third of the archive would then
sort a third of the data in one place.  These helpers split the order
into *buckets* (for example the hour or day of the ordering time) that
must be non-decreasing along the order:

1. aggregate each (key, bucket) to one row (a partial aggregation, so hot
   keys are combined before the shuffle);
2. run the window over those per-bucket rows, which are few per key;
3. join the result back on (key, bucket) and finish inside each bucket
   with a window partitioned by (key, bucket).

The join and the final window share the (key, bucket) partitioning, so the
rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: list[str]) -> list[Column]:
    return [F.col(n) for n in names]


def number_rows(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                out: str = "row_no") -> DataFrame:
    """Number rows from 0 within each key in ``order``, continuing across buckets."""
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    counts = with_bucket.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    joined = with_bucket.join(offsets, on=[*keys, b], how="inner")
    inside = Window.partitionBy(*keys, b).orderBy(*order)
    return (joined.withColumn(out, (F.col("__offset") + F.row_number().over(inside) - 1).cast("bigint"))
            .drop(b, "__offset"))


def running_max_before(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                       value: Column, out: str) -> DataFrame:
    """For each row, the greatest ``value`` over the rows before it in ``order``
    within its key (null for the first row)."""
    b, v = "__bucket", "__value"
    with_bucket = df.withColumn(b, bucket).withColumn(v, value)
    per_bucket = with_bucket.groupBy(*keys, b).agg(F.max(v).alias("__bmax"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*keys, b, F.max("__bmax").over(before).alias("__prefix"))
    joined = with_bucket.join(prefix, on=[*keys, b], how="inner")
    inside = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (joined.withColumn(out, F.greatest(F.col("__prefix"), F.max(v).over(inside)))
            .drop(b, v, "__prefix"))


def previous_row(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                 values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<value>`` columns from the row just before each row in
    ``order`` within its key (null for the first row).  ``order`` names
    columns whose values are unique within a key."""
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    row = F.struct(*_cols(order), *[F.col(v).alias(f"v_{v}") for v in values])
    per_bucket = with_bucket.groupBy(*keys, b).agg(F.max(row).alias("__last"))
    prev_bucket = per_bucket.select(
        *keys, b, F.lag("__last").over(Window.partitionBy(*keys).orderBy(b)).alias("__prev_last"))
    joined = with_bucket.join(prev_bucket, on=[*keys, b], how="inner")
    inside = Window.partitionBy(*keys, b).orderBy(*_cols(order))
    prev = F.coalesce(F.lag(row).over(inside), F.col("__prev_last"))
    out = joined.withColumn("__prev", prev)
    for v in values:
        out = out.withColumn(prefix + v, F.col(f"__prev.v_{v}"))
    return out.drop(b, "__prev_last", "__prev")
