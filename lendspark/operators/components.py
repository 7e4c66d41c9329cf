"""Connected components of a link table, computed by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.session import checkpoint_root

# Links per task. A small table dealt over all shuffle partitions would write a file for each of them in every step.
LINKS_PER_TASK = 50_000


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``); the component is its smallest node.

    Rounds of large-star and small-star steps: each node hands its neighbours to
    the smallest of them, until every component is a star around its smallest
    node. Each round is written to the checkpoint folder, which cuts the plan.
    Groups are reduced to a minimum and joined back, so a node with millions of
    links isn't gathered in one place. Links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("least"))

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct().checkpoint()
    tasks = 2 + edges.count() // LINKS_PER_TASK
    before = None
    for _ in range(max_rounds):
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: larger neighbours of a node are linked to its smallest neighbour, or to itself.
        large = both.filter("v > u").join(smallest(both), "u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        # Small star: a node and its smaller neighbours are linked to the smallest of them.
        low = smallest(large)
        joined = large.join(low, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u > v")
        edges = joined.unionAll(low.select("u", F.col("least").alias("v"))).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
