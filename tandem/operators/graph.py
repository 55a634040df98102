"""Connected components of an undirected graph with DataFrame joins.

Alternates the Large-Star and Small-Star rounds of Kiveris et al.,
"Connecting Connected Components in MapReduce and Beyond" (SoCC 2014), which
turns every component into a star around its smallest node in O(log^2 n)
rounds. Each round is two aggregations and two joins; there is no
per-component collection. The centre of a giant component has very many
neighbours, so the joins deal the neighbours of a node over ``SPREAD`` keys
instead of sending them all to one task. Rounds are checkpointed to keep plans
flat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.storage import cut_lineage

#: Join keys that the neighbours of one node are dealt over.
SPREAD = 8


def _with_smallest(neighbours: DataFrame, smallest: Column) -> DataFrame:
    """``(node, nb, m)``: every neighbour row with ``smallest``, an aggregate over the rows of its node."""
    mins = neighbours.groupBy("node").agg(smallest.alias("m"))
    dealt = mins.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return neighbours.withColumn("salt", F.pmod(F.hash("nb"), F.lit(SPREAD))).join(dealt, ["node", "salt"]).drop("salt")


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("u").alias("node"), F.col("v").alias("nb")).unionByName(
        e.select(F.col("v").alias("node"), F.col("u").alias("nb"))
    )
    return (
        _with_smallest(both, F.least(F.min("nb"), F.first("node")))
        .where("nb > node")
        .select(F.least("nb", "m").alias("u"), F.greatest("nb", "m").alias("v"))
        .where("u != v")
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    # Edges are (u smaller, v larger); a node counts as its own neighbour, so it links to the smallest too.
    up = e.select(F.col("v").alias("node"), F.col("u").alias("nb"))
    selves = up.select("node", F.col("node").alias("nb")).distinct()
    return (
        _with_smallest(up.unionByName(selves), F.min("nb"))
        .where("nb != m")
        .select(F.least("nb", "m").alias("u"), F.greatest("nb", "m").alias("v"))
        .distinct()
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on some edge; ``component`` is the smallest node id.

    Self-loops and repeated edges are ignored. Isolated nodes do not appear.
    Rounds go on until one changes nothing, seen by the number of edges and a
    hash over them.
    """

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    e = cut_lineage(
        edges.select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )
    before, now = None, state(e)
    while now[0] and now != before:
        e = cut_lineage(_small_star(_large_star(e)))
        before, now = now, state(e)
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("component"))
    leaves = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return roots.unionByName(leaves).groupBy("node").agg(F.min("component").alias("component"))
