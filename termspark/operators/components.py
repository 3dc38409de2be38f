"""Connected components of an undirected graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termspark.sources import storage


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (smaller end u, larger end v), without loops."""
    return (
        edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .where(F.col("u") < F.col("v"))
        .distinct()
    )


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add ``m``: the smallest ``v`` among the edges of the same ``u``.

    The minima get a computed key (the same value), so Spark shuffles them for
    the join on their own instead of reusing the aggregation's partitions. Both
    sides are then plain shuffles, in which adaptive execution splits the
    partition of a node that holds most of the edges.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest.select(F.col("u").bitwiseXOR(F.lit(0)).alias("u"), "m"), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node on an edge ``(u, v)``; component is the smallest id reachable.

    Alternates the large-star and small-star operations of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014) until the
    edge list stops changing; each component is then a star around its
    smallest node. The number of rounds grows with the logarithm of the
    component size. Each round checkpoints its edge list to the shared
    folder, so a lost executor costs one round at most. Edges with a null
    end and loops are ignored.
    """
    storage.checkpoint_root(edges.sparkSession)
    current, before = _canonical(edges).checkpoint(), None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("v", "u"))
        ).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            _with_smallest(both)
            .where(F.col("v") > F.col("u"))
            .select("v", F.least("m", "u").alias("u"))
        )
        lower = _canonical(large).select(F.col("v").alias("u"), F.col("u").alias("v"))
        small = _with_smallest(lower).select(
            F.explode(F.array(F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e")
        )
        current = _canonical(small.select("e.u", "e.v")).checkpoint()
    centers = current.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()
    return centers.unionByName(current.select(F.col("v").alias("id"), F.col("u").alias("component")))
