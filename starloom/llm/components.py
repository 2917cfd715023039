"""Connected components of a graph given as edges, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node reachable.

    Each round links all neighbours of a node to the smallest of them, so that a path
    shrinks by about half, and writes the remaining edges to the shared folder. Minima
    combine before they are shuffled; no component is gathered in one place.
    """
    turned = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    links, before = stored(turned, "links"), None
    while True:
        both = links.union(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        smallest = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(smallest, "node").where("component > node AND component <> low").select(F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        own = larger.union(links.groupBy("node").agg(F.min("component").alias("component"))).distinct()
        lowest = own.groupBy("node").agg(F.min("component").alias("low"))
        pairs = F.explode(F.array(F.struct("node", F.col("low").alias("component")), F.struct(F.col("component").alias("node"), F.col("low").alias("component"))))
        smaller = own.join(lowest, "node").select(pairs.alias("x")).select("x.*").where("node > component").distinct()
        links = stored(smaller, "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first())
        if now == before:
            break
        before = now
    roots = links.select(F.col("component").alias("node"), "component").distinct()
    return links.union(roots)
