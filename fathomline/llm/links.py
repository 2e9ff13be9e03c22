"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    In every pass a node takes the smallest label among its neighbours and itself, then
    the label of the node so named, so distances to the smallest node halve. Labels are
    written to the checkpoint folder after each pass. They only fall, so their sum tells
    when nothing changes any more.
    """
    once = links.select("a", "b")
    around = cut_lineage(once.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b")).distinct())
    labels = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    total = None
    while True:
        labels = cut_lineage(labels)
        last, total = total, labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == last:
            return labels
        near = around.join(labels, around["b"] == labels["node"]).groupBy(F.col("a").alias("from")).agg(F.min("component").alias("via"))
        labels = near.join(labels, near["via"] == labels["node"]).select(F.col("from").alias("node"), "component")
