"""Connected components as iterated DataFrame joins, in few rounds for any shape.

Each round applies two steps to the edge list. *Large star*: every node links
its larger neighbours to its smallest neighbour. *Small star*: every node
links its smaller neighbours, and itself, to the smallest of them. Both keep
the components as they are and shorten paths by a factor, so a chain of n
nodes collapses in about log n rounds; the rounds end when every node links
straight to the smallest of its component.

The minimum of a node's neighbours is an aggregate that Spark combines before
the shuffle, and the joins on a node with many neighbours are split by
adaptive execution. Each round's edges are checkpointed to the cluster's
shared checkpoint folder, so a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.session import shared_dir


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's shared folder for checkpoints unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def _to_smallest(edges: DataFrame) -> DataFrame:
    """One round over edges (node, other) with other < node; returns such edges again."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    large = (both.where(F.col("other") > F.col("node")).join(least, "node")
             .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
    least = large.groupBy("node").agg(F.min("other").alias("least"))
    moved = (large.join(least, "node").where(F.col("other") != F.col("least"))
             .select(F.col("other").alias("node"), F.col("least").alias("other")))
    return moved.unionByName(least.withColumnRenamed("least", "other")).distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with an edge to another one.

    ``component`` is the smallest node reachable. Edges with a null end or
    between a node and itself are ignored; repeats and either direction are fine.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .distinct().checkpoint())
    while True:
        ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("other").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        open_ends = (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                     .where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))))
        if open_ends.isEmpty():
            break
        links = _to_smallest(links).checkpoint()
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.withColumnRenamed("other", "component").unionByName(
        roots.withColumn("component", F.col("node")))


def bipartite_components(edges: DataFrame, node: str, hub: str) -> DataFrame:
    """(node, component) for nodes that link through hubs; component is the smallest node id.

    Every node of a hub is linked to the hub's smallest node only, never to
    each other node of it, so the edges stay as many as the links given.
    """
    links = edges.select(node, hub).where(F.col(node).isNotNull() & F.col(hub).isNotNull()).distinct()
    least = links.groupBy(hub).agg(F.min(node).alias("_least"))
    found = components(links.join(least, hub).select(node, "_least"), node, "_least")
    alone = links.select(node).distinct()
    return (alone.join(found.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("component", node).alias("component")))


def sized_components(labels: DataFrame, node: str, min_size: int = 2) -> DataFrame:
    """Adds component_size and keeps components of at least ``min_size`` nodes."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component").where(F.col("component_size") >= min_size)
            .select(node, F.col("component").alias("component_id"), "component_size"))
