"""Connected components of large graphs, by alternating star operations.

Each round links every node's larger neighbours to its smallest one, then every
node and its smaller neighbours to the smallest of them.  The number of rounds
grows with the logarithm of the longest chain, and rounds go on until each
component is one star around its smallest node.  The edge table is checkpointed
every round into the session's checkpoint folder, which cuts the lineage and
survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.withColumnRenamed("low", "b")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has one parent at most, and no parent has a parent."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    counts = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of undirected edges ``(a, b)``.

    ``component`` is the smallest node reachable.  Repeated edges, loops and
    edges with a NULL end change nothing; a node with loops only has no row.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    while not _all_stars(edges):
        edges = _small_star(_large_star(edges)).checkpoint()
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def communities(edges: DataFrame, rounds: int = 12) -> DataFrame:
    """``(node, community)``: groups of nodes with heavier edges inside than to others.

    Labels spread along weighted edges ``(a, b, weight)``: a node takes the label with the
    most weight among its neighbours.  Half of the nodes move each round, so that
    neighbours don't trade labels for ever.  Ties go to the smaller label, which makes
    the result independent of partitioning.
    """
    checkpoint_root(edges.sparkSession)
    votes = edges.select("a", "b", "weight").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")).checkpoint()
    labels = votes.select(F.col("a").alias("node"), F.col("a").alias("community")).distinct().checkpoint()
    for turn in range(rounds):
        moving = votes.where(F.pmod(F.xxhash64("a"), F.lit(2)) == turn % 2)
        weights = moving.join(labels, moving.b == labels.node).groupBy("a", "community").agg(F.sum("weight").alias("weight"))
        chosen = weights.groupBy("a").agg(F.min_by("community", F.struct(-F.col("weight"), "community")).alias("chosen"))
        labels = labels.join(chosen, labels.node == chosen.a, "left").select(
            "node", F.coalesce("chosen", "community").alias("community")).checkpoint()
    return labels


def url_name_components(edges: DataFrame) -> DataFrame:
    """``(url, component, urls, names)``: component is the smallest URL reachable.

    ``edges`` has columns ``url`` and ``name``; URLs and names compare exactly.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("url", "name").distinct().checkpoint()
    hubs = edges.groupBy("name").agg(F.min("url").alias("hub"))
    linked = connected_components(edges.join(hubs, "name").select(F.col("url").alias("a"), F.col("hub").alias("b")))
    labels = (
        edges.select("url").distinct().join(linked.withColumnRenamed("node", "url"), "url", "left")
        .select("url", F.coalesce("component", "url").alias("component"))
    )
    names = hubs.join(labels, hubs.hub == labels.url).groupBy("component").agg(F.count(F.lit(1)).alias("names"))
    urls = labels.groupBy("component").agg(F.count(F.lit(1)).alias("urls"))
    return (
        labels.join(urls, "component").join(names, "component", "left")
        .select("url", "component", "urls", F.coalesce("names", F.lit(0)).cast("long").alias("names"))
    )
