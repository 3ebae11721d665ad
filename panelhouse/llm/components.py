"""Connected components of a graph given as a table of links, by alternating star contraction.

Each round joins and groups the links on their nodes; no component is ever gathered in one place.  The number of
rounds grows with the logarithm of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.tables import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Move links to each node's smallest neighbour: those of larger neighbours, or of smaller ones and the node."""
    if larger:
        near = links.union(links.select("b", "a")).toDF("u", "v")
    else:
        near = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    if larger:
        moved = near.where("v > u").join(least, "u").select("v", "m")
    else:
        moved = near.join(least, "u").select("v", "m").union(least.select("u", "m"))
    return moved.toDF("a", "b").where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``(a, b)`` to ``(node, component)``, the smallest node of each component being its name.

    Links from a node to itself or with a null end are ignored; nodes without other links are not returned.
    """
    current, seen = written(links.toDF("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        current = written(_star(_star(current, True), False), "links")
    nodes = current.toDF("node", "component")
    return nodes.union(nodes.select("component", "component").distinct())
