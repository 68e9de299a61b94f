"""Connected components of large graphs.

Edges are rewired in alternating steps.  In one, every node hands its larger
neighbours to its smallest neighbour; in the other, its smaller ones.  Paths
shorten with every step, so the number of steps grows with the logarithm of the
longest chain of links, not with its length.  Each step is written to the shared
work folder, which keeps the lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.session import fresh_path, work_dir


def _rewired(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or the other) neighbours of every node ``u`` at its smallest neighbour."""
    around = (edges.union(edges.select("v", "u")) if larger
              else edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    pointed = around.join(least, "u")
    if larger:
        moved = pointed.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = pointed.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.toDF("u", "v"))
    return moved.where(F.col("u") != F.col("v")).distinct()


def _written(edges: DataFrame) -> DataFrame:
    path = fresh_path(edges.sparkSession, "edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def components_of_pairs(pairs: DataFrame, left: str, right: str, node: str = "node",
                        label: str = "component") -> DataFrame:
    """``(node, label)`` for every node that ``pairs`` links to another one.

    The label is the smallest node of the component.  Nodes must be orderable;
    pairs with a null or with two equal nodes are ignored.
    """
    edges = _written(pairs.select(F.col(left).alias("u"), F.col(right).alias("v"))
                     .where(F.col("u") != F.col("v")).distinct())
    seen = None
    while True:
        edges = _written(_rewired(_rewired(edges, larger=True), larger=False))
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias(node), F.col("v").alias(label)).union(
        edges.select("v", "v").distinct())


def connected_components(memberships: DataFrame, node: str, group: str,
                         label: str = "component") -> DataFrame:
    """``(node, label)`` for every node of ``memberships``; the label is the smallest node id
    of its connected component.  ``memberships`` holds ``(node, group)`` pairs; node ids
    must be orderable and non-null.

    Nodes are linked when they share a group.  Each is linked to the smallest
    member only, so a group of n nodes costs n links.
    """
    work_dir(memberships.sparkSession)
    links = memberships.select(node, group).distinct().checkpoint()
    first = links.groupBy(group).agg(F.min(node).alias("_first"))
    found = components_of_pairs(links.join(first, group), node, "_first", "_node", "_label")
    every = links.select(node).distinct()
    return (every.join(found, F.col(node) == F.col("_node"), "left")
            .select(node, F.coalesce("_label", node).alias(label)))
