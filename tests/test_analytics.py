"""Approximate products stay within their error bounds; graph and gap products match brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from support import data_dir

from deskcrm import products
from deskcrm.operators.components import connected_components
from deskcrm.plans.analytics import customer_clusters
from deskcrm.operators.sessions import gap_sessions

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_requester_estimates_within_five_percent(spark, scale):
    src = data_dir(scale)
    latest = products.ticket_latest(spark, src)
    exact = {r[0]: (r[1], r[2]) for r in latest.groupBy("organization_id").agg(
        F.count_distinct("requester_id"), F.count_distinct("id")).collect()}
    got = products.approx_org_active_requesters(spark, src).collect()
    assert {r["organization_id"] for r in got} == set(exact)
    for r in got:
        n, tickets = exact[r["organization_id"]]
        assert r["tickets"] == tickets
        if n <= 100:
            assert r["requesters"] == n
        assert abs(r["requesters"] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_daily_author_estimates_within_five_percent(spark, scale):
    src = data_dir(scale)
    audits = spark.read.parquet(f"{src}/ticket_audits.parquet")
    exact = {r[0]: r[1:] for r in audits.groupBy(F.to_date("created_at")).agg(
        F.count_distinct(F.when(F.col("author_id") != -1, F.col("author_id"))),
        F.count_distinct("ticket_id"), F.count_distinct("id")).collect()}
    got = products.approx_daily_active_authors(spark, src).collect()
    assert len(got) == len(exact)
    for r in got:
        authors, tickets, ids = exact[r["date"]]
        assert abs(r["authors"] - authors) <= 0.05 * authors
        assert abs(r["tickets"] - tickets) <= 0.05 * tickets
        assert r["audits"] == ids


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_are_values_within_rank_bound(spark, scale):
    src = data_dir(scale)
    values = defaultdict(list)
    for r in (products.ticket(spark, src).filter(F.col("ttfr_hours").isNotNull())
              .groupBy("id", "type").agg(F.max("ttfr_hours").alias("v")).collect()):
        values[r["type"]].append(r["v"])
    for r in products.approx_ttfr_quantiles(spark, src).collect():
        vs = sorted(values[r["type"]])
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_top_components_are_the_most_frequent(spark, scale):
    src = data_dir(scale)
    comp = products.ticket_component(spark, src)
    exact = {r[0]: r[1] for r in comp.groupBy("component").count().collect()}
    got = products.approx_top_components(spark, src).collect()
    assert len(got) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[len(got) - 1]
    for r in got:
        assert r["tickets"] == exact[r["component"]]
    returned = {r["component"] for r in got}
    assert all(c in returned for c, k in exact.items() if k > tenth)
    assert [r["tickets"] for r in got] == sorted((r["tickets"] for r in got), reverse=True)


def union_find_clusters(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda n: n[1])] = min(ra, rb, key=lambda n: n[1])
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        label = min(n[1] for n in nodes)
        for n in nodes:
            out[n] = (label, len(nodes))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_customer_clusters_match_union_find(spark, scale):
    src = data_dir(scale)
    mapping = products.org_account_mapping(spark, src).filter(
        F.col("org_id").isNotNull() & F.col("account_id").isNotNull()).collect()
    expected = union_find_clusters(
        [(("organization", str(r["org_id"])), ("account", r["account_id"])) for r in mapping])
    got = {(r["node_type"], r["node"]): (r["cluster"], r["size"])
           for r in products.customer_clusters(spark, src).collect()}
    assert got == expected


def test_clusters_of_the_same_name_keep_their_own_sizes(spark):
    # Made-up ids: organization 5 and account 5 belong to different customers.
    mapping = spark.createDataFrame([(5, "7"), (5, "8"), (6, "5")], "org_id long, account_id string")
    got = {(r.node_type, r.node): (r.cluster, r["size"]) for r in customer_clusters(mapping).collect()}
    assert got == {("organization", "5"): ("5", 3), ("account", "7"): ("5", 3), ("account", "8"): ("5", 3),
                   ("organization", "6"): ("5", 2), ("account", "5"): ("5", 2)}


def test_connected_components_on_a_chain_and_a_star(spark):
    edges = [("o", "1", "a", "X"), ("o", "2", "a", "X"), ("o", "2", "a", "Y"), ("o", "3", "a", "Y"),
             ("o", "9", "a", "Z")]
    df = spark.createDataFrame(edges, "src_type string, src string, dst_type string, dst string")
    got = {(r["node_type"], r["node"]): r["cluster"] for r in connected_components(df).collect()}
    assert got == {("o", "1"): "1", ("o", "2"): "1", ("o", "3"): "1", ("a", "X"): "1", ("a", "Y"): "1",
                   ("o", "9"): "9", ("a", "Z"): "9"}


def test_gap_sessions_split_on_long_gaps(spark):
    # Made-up audit times of two authors; author 1 has a tie at 10:05.
    rows = [(1, 1, "2026-01-01 10:00:00"), (2, 1, "2026-01-01 10:05:00"), (3, 1, "2026-01-01 10:05:00"),
            (4, 1, "2026-01-01 10:35:00"), (5, 1, "2026-01-01 11:06:00"), (6, 2, "2026-01-01 10:00:00")]
    df = spark.createDataFrame(rows, "id bigint, author_id bigint, t string").select(
        "id", "author_id", F.to_timestamp("t").alias("created_at"))
    got = {r["id"]: r["session"] for r in gap_sessions(df, "author_id", "created_at", 1800, ["id"]).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 1}


@pytest.mark.parametrize("scale", SCALES)
def test_unmapped_organizations_are_live_and_unbridged(spark, scale):
    src = data_dir(scale)
    got = {r["organization_id"]: r["tickets"] for r in products.unmapped_live_organizations(spark, src).collect()}
    org = products.organization(spark, src)
    live = {r[0] for r in org.filter(F.col("deleted_at").isNull()).select("id").distinct().collect()}
    mapped = {r[0] for r in products.org_account_mapping(spark, src).filter(
        F.col("account_id").isNotNull()).select("org_id").collect()}
    assert set(got) == live - mapped
    latest = products.ticket_latest(spark, src)
    for oid, n in got.items():
        assert n == latest.filter(F.col("organization_id") == oid).select("id").distinct().count()


def test_late_audits_of_one_crowded_hour(spark):
    from deskcrm.plans.reports import late_audit_report

    # Made-up audits that all arrive within one hour, three at a time; seconds since its beginning.
    created = [(i, i // 3, (i * 7919) % 1000 - 1000) for i in range(300)]
    audits = spark.createDataFrame([(i, 1, c, a) for i, a, c in created], "id long, ticket_id long, c long, a long").selectExpr(
        "id", "ticket_id", "timestamp_seconds(1767225600 + c) as created_at", "timestamp_seconds(1767225600 + a) as _sdc_batched_at")
    report = late_audit_report(audits)
    late = {i for i, a, c in created if any(b < a and d > c for _, b, d in created)}
    assert sorted(r.id for r in report.collect()) == sorted(late)
    assert 0 < len(late) < 300


def test_results_do_not_depend_on_the_time_zone_of_the_session(spark, sf0001):
    expected = sorted(products.organization_monthly_tickets(spark, sf0001).collect(), key=str)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert sorted(products.organization_monthly_tickets(spark, sf0001).collect(), key=str) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
