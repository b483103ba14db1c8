"""Connected components of a large graph by alternating large-star and small-star steps.

Each step rewires every node's neighbours to the smallest node it knows: the large-star step moves
the neighbours above a node, the small-star step those below it. After a few alternations each
component is a star around its smallest node. Both steps are an aggregation and a join, so the
neighbours of one node are never gathered, and adaptive execution can split a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from firmpanel.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .where("u != v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("least"))
    return (down.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
            .where("u != v").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(u, v)``: the smallest node it can reach.

    Links with a null end and links from a node to itself join nothing and are left out; direction
    and repeats do not matter. An empty table gives an empty result.
    """
    edges = saved(links.where("u != v").select(F.col("u").cast("long"), F.col("v").cast("long")).distinct(), "edges")
    before = None
    while True:
        # The step's own write counts and sums up its links, so that no second job reads them.
        seen = Observation()
        edges = saved(_small_star(_large_star(edges)).observe(
            seen, F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")), "edges")
        state = seen.get
        if state == before or not state["n"]:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def extended_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` of a graph, as ``connected_components`` gives them, after more ``links(u, v)`` are added to it.

    Only the former components that the new links touch are searched again, each as a single node.
    """
    links = links.select("u", "v")
    for end in ("u", "v"):
        own = components.select(F.col("node").alias(end), F.col("component").alias("_c"))
        links = links.join(own, end, "left").withColumn(end, F.coalesce("_c", end)).drop("_c")
    joined = saved(connected_components(links), "joined")
    nodes = components.select("node", "component").union(joined.select("node", F.col("node").alias("component"))).distinct()
    return (nodes.join(joined.select(F.col("node").alias("component"), F.col("component").alias("_joined")), "component", "left")
            .select("node", F.coalesce("_joined", "component").alias("component")))
