"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both iterate joins of an edge table with a per-node table until nothing
changes.  Results are checkpointed to the shared checkpoint folder on the way,
which cuts the lineage and lets a lost executor be recovered without replaying
every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import checkpoint_root


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of ``nodes`` (column ``id``) over weighted ``edges`` (src, dst, weight).

    r(b) = (1 - d)/N + d * (sum_a r(a) w(a,b) / W(a) + sum over nodes without
    out-edges r(a) / N), iterated from the uniform vector until no rank moves
    by more than ``tol``.  Edges must join nodes; the ranks sum to 1.

    What nodes without out-edges pass on is the same for every node, as is
    (1 - d)/N, so it only scales the ranks: the steps leave it out, and the
    result is divided by its sum.  A step is one join and one aggregation.
    """
    checkpoint_root(nodes.sparkSession)
    n = nodes.count()
    if not n:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    # An edge of no weight from each node to itself gives every node a row.
    shares = (edges.join(out, "src").select("src", "dst", (F.col("weight").cast("double") / F.col("out")).alias("share"))
              .unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("share")))
              .checkpoint())

    def step(ranks: DataFrame) -> DataFrame:
        sent = shares.join(ranks.withColumnRenamed("id", "src"), "src")
        received = sent.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("received"))
        return received.select("id", (F.lit((1 - damping) / n) + F.lit(damping) * F.col("received")).alias("rank"))

    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    while True:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        before = ranks.checkpoint()
        ranks = step(before).checkpoint()
        moved, total = (ranks.join(before.withColumnRenamed("rank", "before"), "id")
                        .agg(F.max(F.abs(F.col("rank") - F.col("before"))), F.sum("rank")).first())
        if moved <= tol * total:
            return ranks.select("id", (F.col("rank") / total).alias("rank"))


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest id (``label``) that each node (``id``) reaches over undirected ``edges`` (a, b).

    Nodes without an edge to another node are left out.  Every step hangs the
    larger neighbours of a node below its smallest neighbour, then the smaller
    ones, until each component is a star around its smallest id.  Paths halve
    as they are rehung, so a chain takes about log2(length) steps, and the
    joins are plain equi-joins that adaptive execution can split where one
    node has most of the edges.
    """
    checkpoint_root(edges.sparkSession)
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = ordered.where("a > b").distinct().checkpoint()
    state = None
    while (new_state := tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % 2**31)).first())) != state:
        state = new_state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        upper = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        links = lower.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    centres = links.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(centres)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node of ``nodes`` (column ``id``) with the smallest id in its
    connected component over undirected ``edges`` (a, b), and give the component's size.
    """
    labels = (nodes.select("id").join(component_labels(edges), "id", "left")
              .select("id", F.coalesce("label", "id").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("id", "component", "component_size")
