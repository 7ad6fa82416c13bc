"""Connected components of an edge list by minimum-label propagation.

Every node starts labelled with its own text and type; each round a node takes the
smallest label among itself and its neighbours. Labels only decrease, so the
loop ends when a round changes nothing, with every node labelled by the
smallest node text of its component after at most diameter + 1 rounds. Each
round is two shuffles (edges joined to labels, minimum per node); the labels
are checkpointed to the shared checkpoint folder so the plan does not grow
with the number of rounds and a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcrm.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges (src_type, src, dst_type, dst) → one row per node (node_type, node, cluster, cluster_type).

    The smallest node by text, then by type, names a component: nodes of different types may
    have the same text in different components.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    both = edges.select(F.col("src_type").alias("a_type"), F.col("src").alias("a"),
                        F.col("dst_type").alias("b_type"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst_type").alias("a_type"), F.col("dst").alias("a"),
                     F.col("src_type").alias("b_type"), F.col("src").alias("b"))).distinct()
    both = both.checkpoint()
    labels = (both.select(F.col("a_type").alias("node_type"), F.col("a").alias("node"))
              .distinct().withColumn("cluster", F.struct("node", "node_type"))).checkpoint()
    while True:
        sent = both.join(labels.select(F.col("node_type").alias("a_type"), F.col("node").alias("a"),
                                       F.col("cluster").alias("_from")), ["a_type", "a"])
        best = sent.groupBy(F.col("b_type").alias("node_type"), F.col("b").alias("node")).agg(
            F.min("_from").alias("_best"))
        updated = (labels.join(best, ["node_type", "node"], "left")
                   .select("node_type", "node", "cluster",
                           F.least("cluster", F.coalesce("_best", "cluster")).alias("_new")))
        updated = updated.checkpoint()
        changed = updated.filter(F.col("_new") < F.col("cluster")).count()
        labels = updated.select("node_type", "node", F.col("_new").alias("cluster"))
        if changed == 0:
            return labels.select("node_type", "node", F.col("cluster.node").alias("cluster"),
                                 F.col("cluster.node_type").alias("cluster_type"))
