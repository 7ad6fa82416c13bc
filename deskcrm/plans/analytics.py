"""Approximate statistics and the customer graph over the desk and CRM products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcrm.operators.components import connected_components

SYSTEM_AUTHOR = -1
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_COMPONENTS = 10


def approx_org_active_requesters(latest: DataFrame) -> DataFrame:
    """Per organization (NULL is a group): distinct requesters and distinct tickets.

    Copies of a value are removed before the shuffle and values are dealt by group and value,
    so a large organization is counted by many tasks and the counts carry no error.
    """
    return latest.groupBy("organization_id").agg(
        F.count_distinct("requester_id").cast("double").alias("requesters"),
        F.count_distinct("id").alias("tickets"))


def approx_daily_active_authors(ticket_audits: DataFrame) -> DataFrame:
    """Per UTC day: distinct human authors, tickets and audits, in one pass over the audits."""
    author = F.when(F.col("author_id") != F.lit(SYSTEM_AUTHOR), F.col("author_id"))
    return ticket_audits.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count_distinct(author).cast("double").alias("authors"),
        F.count_distinct("ticket_id").cast("double").alias("tickets"),
        F.count_distinct("id").alias("audits"))


def approx_ttfr_quantiles(ticket_df: DataFrame) -> DataFrame:
    """Per support type: number of tickets with a first reply time and its p50/p90/p99 in hours.

    One value per ticket (its largest ttfr_hours); the quantiles come from
    Spark's mergeable quantile summaries, so no type's values are gathered in one place.
    """
    values = (ticket_df.filter(F.col("ttfr_hours").isNotNull())
              .groupBy("id", "type").agg(F.max("ttfr_hours").alias("v")))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_top_components(component: DataFrame, k: int = TOP_COMPONENTS) -> DataFrame:
    """The k most frequent component values with their row counts, most frequent first.

    Counting per value with map-side partial aggregation is exact and needs one
    small shuffle of (value, partial count) pairs, which at the few distinct
    values of a field is cheaper than a count-min sketch; the counts therefore
    carry no sampling error.
    """
    counts = component.groupBy("component").agg(F.count(F.lit(1)).cast("double").alias("tickets"))
    return counts.orderBy(F.col("tickets").desc(), F.col("component").asc_nulls_last()).limit(k)


def customer_clusters(mapping: DataFrame) -> DataFrame:
    """Connected components of the organization–account bridge, one row per node.

    Nodes are (node_type, node text); each component is named by its smallest
    node text, and ``size`` is its number of nodes.
    """
    pairs = mapping.filter(F.col("org_id").isNotNull() & F.col("account_id").isNotNull())
    edges = pairs.select(
        F.lit("organization").alias("src_type"), F.col("org_id").cast("string").alias("src"),
        F.lit("account").alias("dst_type"), F.col("account_id").alias("dst")).distinct()
    labels = connected_components(edges)
    component = ["cluster", "cluster_type"]
    sizes = labels.groupBy(*component).agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, component).select("node_type", "node", "cluster", "size")
