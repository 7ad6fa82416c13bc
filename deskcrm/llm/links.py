"""Connected components of a graph given by its links, without gathering any component.

Each round points every node's larger neighbours, then every node and its smaller
neighbours, to the smallest node in sight. Links only ever move towards smaller nodes, so
the rounds end with a star around the smallest node of each component, after about as many
rounds as the logarithm of the longest path. A node with any number of links is never
gathered in one task: there are only minimum aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcrm.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) of long ids → (node, root), root the smallest node reachable.

    Null ends and links of a node to itself are left out; so are nodes without links.
    Repeated links count once.
    """
    stars = settle(links.filter(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = _to_smallest(both).filter("other > node")
        larger = larger.select(F.col("other").alias("node"), F.least("node", "low").alias("root")).distinct()
        smaller = _to_smallest(larger)
        stars = settle(smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("root"))
                       .filter("node != root").distinct(), "links")
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (node, other) with ``low``, the smallest that ``node`` is linked to."""
    low = links.groupBy("node").agg(F.min("root").alias("low"))
    return links.withColumnRenamed("root", "other").join(low, "node")
