"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyroute.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; root is the least node reachable.

    In every round a node hears the least label among its neighbours, and so does
    the node that gave it its own label.  Both take what they hear if it is less, so whole
    groups join at once, and then every node takes its label's own label.  Labels
    are stored between rounds, so the joins read plain tables and Spark can split
    the rows of a label that many nodes share.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a != b")
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                    .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "labels")
    while True:
        heard = (both.join(labels, both["b"] == labels["node"])
                 .groupBy("a").agg(F.min("root").alias("heard")))
        told = (labels.join(heard, labels["node"] == heard["a"])
                .select(F.explode(F.array("node", "root")).alias("a"), "heard")
                .groupBy("a").agg(F.min("heard").alias("heard")))
        lower = stored(labels.join(told, labels["node"] == told["a"])
                       .select("node", F.col("root").alias("was"), F.least("root", "heard").alias("root")), "labels")
        above = lower.select(F.col("node").alias("above"), F.col("root").alias("top"))
        new = stored(lower.join(above, lower["root"] == above["above"])
                     .select("node", "was", F.col("top").alias("root")), "labels")
        labels = new.select("node", "root")
        if new.filter("root != was").isEmpty():
            return labels
