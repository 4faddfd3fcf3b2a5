"""Iterative graph algorithms written as DataFrame joins and aggregations.

Each iteration is a few shuffles over edge and label tables; the loop on
the Spark driver only decides whether to go on (from one aggregated number), and
lineage is cut every few iterations with ``checkpoint()`` into the shared
checkpoint folder, so a lost executor recomputes at most those iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir, stored


def link_components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as links ``(a, b)``.

    Returns ``(node, component)`` for every node with a link to another one,
    where the component is named by its smallest node.  Each round first
    connects the larger neighbours of every node to its smallest neighbour,
    then does the same for the smaller ones, which shortens all paths at once:
    the number of rounds grows with the logarithm of the longest path.  The
    loop ends when a round changes nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .where(F.col("node") != F.col("to"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        new_state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if new_state == state:
            return edges.withColumnRenamed("to", "component")
        state = new_state
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = stored(both.groupBy("node").agg(F.min("to").alias("low")))
        large = (
            both.join(smallest, "node")
            .where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("low", "node").alias("to"))
            .distinct()
            .checkpoint()
        )
        smallest = stored(large.groupBy("node").agg(F.min("to").alias("low")))
        small = large.join(smallest, "node").where(F.col("to") != F.col("low"))
        edges = (
            small.select(F.col("to").alias("node"), F.col("low").alias("to"))
            .unionByName(smallest.withColumnRenamed("low", "to"))
            .distinct()
            .checkpoint()
        )


def connected_components(memberships: DataFrame) -> DataFrame:
    """Components of items linked by sharing a group.

    ``memberships`` holds ``(g, i)`` rows and is read once.  Returns
    ``(i, component)`` with the component's smallest item id for every item.
    """
    ensure_checkpoint_dir(memberships.sparkSession)
    memberships = memberships.select("g", "i").checkpoint()
    first = stored(memberships.groupBy("g").agg(F.min("i").alias("a")))
    links = memberships.join(first, "g").select("a", F.col("i").alias("b"))
    found = link_components(links).withColumnRenamed("node", "i")
    items = memberships.select("i").distinct()
    return items.join(found, "i", "left").select("i", F.coalesce("component", "i").alias("component"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    max_iterations: int = 500,
) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``edges`` holds ``(src, dst, w)``.  Mass of nodes without out-edges is
    spread evenly over all nodes.  Iterates until no rank changes by more
    than ``tolerance`` of itself, whatever the number of nodes, and fails if
    that takes more than ``max_iterations``.  Returns ``(node, pr)``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    norm = norm.checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
    nodes = nodes.select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", "has_out", F.lit(1.0 / max(n, 1)).alias("pr"))
    for _ in range(max_iterations):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("pr"), F.lit(0.0))).scalar()
        contrib = (
            ranks.join(norm, ranks["node"] == norm["src"])
            .groupBy("dst")
            .agg(F.sum(F.col("pr") * F.col("p")).alias("c"))
        )
        new = (
            ranks.select("node", "has_out", F.col("pr").alias("old"))
            .join(contrib, F.col("node") == F.col("dst"), "left")
            .select(
                "node",
                "has_out",
                "old",
                (
                    (1 - damping) / n
                    + damping * (F.coalesce("c", F.lit(0.0)) + dangling / n)
                ).alias("pr"),
            )
        )
        new = new.checkpoint()
        change = new.agg(F.max(F.abs(F.col("pr") / F.col("old") - 1))).first()[0]
        ranks = new.select("node", "has_out", "pr")
        if change is None or change < tolerance:
            return ranks.select("node", "pr")
    raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations")
