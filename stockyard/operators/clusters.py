"""Connected components of a link graph, by iterative minimum-label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import stored


def group_links(groups: DataFrame, members_col: str = "tickers") -> DataFrame:
    """Links (node, root) joining each member of a group to the group's smallest member:
    a star per group, so a group of ``k`` members gives ``k`` links, not all k^2 pairs."""
    return groups.select(
        F.explode(members_col).alias("node"), F.array_min(members_col).alias("root")
    ).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``links`` has columns (node, root), read as undirected edges.  Each round every node
    takes the smallest label among itself and its neighbours, then the label that this one
    had before the round, so long chains of links settle in a number of rounds that grows with
    the log of their length.  Rounds repeat until no label changes.  Returns (node, component).

    Links and labels are written to the shared work folder in each round.  That keeps the plan
    short and survives lost executors.  Read back as plain tables, they let Spark split the
    partition of a node with very many links or of a label that very many nodes have.
    """
    both_ways = links.select(F.col("node").alias("src"), F.col("root").alias("dst")).unionByName(
        links.select(F.col("root").alias("src"), F.col("node").alias("dst"))
    )
    edges = stored(both_ways.where("src is not null and dst is not null").distinct(), "component_links")
    first = edges.groupBy(F.col("src").alias("node")).agg(F.least("src", F.min("dst")).alias("component"))
    labels = stored(first.withColumn("changed", F.lit(True)), "component_labels")
    while not labels.where("changed").isEmpty():
        offered = (
            edges.join(labels.select(F.col("node").alias("dst"), "component"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("component").alias("offer"))
        )
        spread = labels.join(offered, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("component")
        )
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("grand"))
        settled = F.least("component", "grand")
        labels = stored(
            spread.join(parents, "component").select(
                "node", settled.alias("component"), (settled != F.col("before")).alias("changed")
            ),
            "component_labels",
        )
    return labels.select("node", "component")


def components_with_size(labels: DataFrame) -> DataFrame:
    """(node, component) -> (node, component, size)."""
    sizes = stored(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component_sizes")
    return labels.join(sizes, "component").select("node", "component", "size")
