"""Connected components of a graph whose links lie in a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: bigint) with its component's smallest node.

    Returns node and component. Each round, a node takes the smallest label among its
    own and its neighbours', and then that label's own label; so labels travel twice as
    far each round. Rounds are stored, nothing is gathered in one place.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        offered = both.join(labels, both.a == labels.node).groupBy(F.col("b").alias("node")).agg(F.min("component").alias("offer"))
        nearer = labels.join(offered, "node").select("node", F.col("component").alias("old"), F.least("component", "offer").alias("near"))
        onward = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = stored(nearer.join(onward, "near").select("node", "old", F.least("near", "far").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels


def united(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Unite groups (node, component) by further ``links`` (a, b) between their nodes.

    Only links between different groups count, each pair of groups once, so a large group
    that is complete already costs nothing. Nodes outside any group are groups of their own.
    """
    own = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    ends = links.select("a", "b").join(own("a"), "a", "left").join(own("b"), "b", "left")
    between = ends.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")).where("a <> b").distinct()
    moved = components(between).select(F.col("node").alias("old"), F.col("component").alias("new"))
    renamed = groups.join(moved, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))
    alone = moved.join(groups, F.col("old") == F.col("node"), "left_anti").select(F.col("old").alias("node"), F.col("new").alias("component"))
    return stored(renamed.union(alone))
