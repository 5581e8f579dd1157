"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node that is not the smallest of its component.

    links has the numeric columns a and b in any order, repeats allowed; the
    component is the smallest node reachable. Alternating star operations link
    every node to the smallest neighbour until only stars are left, which takes
    a number of steps that grows with the logarithm of the graph. Each step is
    written to the shared folder. No node's neighbours are ever gathered:
    minima are aggregated before the shuffle.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        # every larger neighbour of a node moves to the smallest one around it
        around = links.union(links.select("b", "a"))
        least = stored(around.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
        large = stored(around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .distinct(), "large-stars")
        # then every node and its smaller neighbours move to the smallest of these
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        links = stored(large.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(least).distinct(), "small-stars")
