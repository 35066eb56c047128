"""Connected components with DataFrame joins.

Links are contracted by the alternating large-star and small-star steps
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): each
step re-links the neighbours of a node to the smallest of them, so a chain of
any length shrinks by a constant factor and the number of steps grows with the
logarithm of the longest one.  Links stay fewer than the input's throughout.

Each step is written to the shared checkpoint folder, so that the lineage stays
short and a lost executor repeats one step, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root


def component_labels(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, label`` for each value in the columns ``a`` and ``b``, which link pairs of nodes.

    ``label`` is the smallest node that can be reached.  Rows with a null and
    nodes linked only to themselves do not appear.
    """
    checkpoint_root(links.sparkSession)
    low, high = F.least(a, b).alias("v"), F.greatest(a, b).alias("u")
    edges = links.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """``node, group_id`` where ``group_id`` is the smallest node of its component.

    ``edges`` holds ``(node, via)`` pairs; nodes sharing a ``via`` value are
    in one component, transitively.  Nulls in either column are ignored.  Each
    node is linked to the smallest one of its ``via`` value, never to all of them.
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.where(F.col(node).isNotNull() & F.col(via).isNotNull())
         .select(F.col(node).alias("node"), F.col(via).alias("via")).distinct().checkpoint())
    first = e.groupBy("via").agg(F.min("node").alias("first"))
    labels = component_labels(e.join(first, "via"), "node", "first")
    return (e.select("node").distinct().join(labels, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("label", "node").alias("group_id")))
