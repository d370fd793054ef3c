"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeed.llm.staging import staged


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``low``, the smallest of u and its neighbours.  The
    smallest neighbour is aggregated before the join, so a node with many
    neighbours is never gathered in one task."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low, "u").withColumn("low", F.least("u", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id it is linked with.

    Each round links the larger neighbours of every node, and then its smaller
    ones, to the smallest node around it.  The rounds end when every node hangs
    on its component's smallest id.  Links of an id with itself, and repeated
    links, do no harm.
    """
    # Edges are kept with u > v.
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _to_smallest(large)
        pairs = small.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                               F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = staged(pairs.select("e.u", "e.v").where("u <> v").distinct(), "links")
