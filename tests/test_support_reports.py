"""Handovers, support before deals close, and expected tickets: on rows made up for the tests, and by other ways to count."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from support import as_multiset, data_dir

from deskcrm import products
from deskcrm.plans import support
from deskcrm.sources.schemas import schema_of

START = dt.datetime(2026, 3, 10, 12)


def test_handovers_before_the_first_solution(spark):
    def audit(i, ticket, hour, *events):
        return (i, ticket, START + dt.timedelta(hours=hour), 5, "web", [(e, "Change", f, v, p) for e, f, v, p in events], START, i)

    rows = [
        audit(1, 7, 0, (10, "group_id", "A", None)), audit(2, 7, 1, (12, "group_id", "C", "B"), (11, "group_id", "B", "A")),
        audit(2, 7, 1, (12, "group_id", "C", "B"), (11, "group_id", "B", "A")), audit(3, 7, 2, (13, "group_id", "", "C")),
        audit(4, 7, 3, (14, "group_id", "C", "")), audit(5, 7, 4, (15, "status", "solved", "open")),
        audit(6, 7, 5, (16, "group_id", "D", "C"), (17, "status", "open", "solved")), audit(7, 7, 6, (18, "status", "solved", "open")),
        audit(8, 8, 0, (20, "group_id", "B", "A"), (21, "status", "Solved", None)),
        audit(9, 9, 0, (22, "status", "solved", None), (23, "group_id", "B", "A")),
        audit(10, 10, 0, (24, "group_id", "A", "B")), audit(11, 10, 1, (25, "group_id", "B", "A"), (26, None, "text", None)),
        audit(12, 10, 2, (27, "status", "solved", None)), (13, 11, START, 5, None, None, START, 1)]
    audits = spark.createDataFrame(rows, schema_of("ticket_audits"))
    got = {r.ticket_id: (r.solved_at, r.groups, r.handovers) for r in support.ticket_handover_chains(audits).collect()}
    assert got == {7: (START + dt.timedelta(hours=4), ["A", "B", "C"], 2), 9: (START, [], 0),
                   10: (START + dt.timedelta(hours=2), ["B", "A", "B"], 2)}
    assert support.ticket_handover_chains(audits.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_handovers_agree_with_the_status_history(spark, scale):
    history = products.ticket_status_history(spark, data_dir(scale))
    solved = history.filter("to_status = 'solved'").groupBy("ticket_id").agg(F.min("changed_at").alias("solved_at"))
    got = products.ticket_handover_chains(spark, data_dir(scale)).select("ticket_id", "solved_at")
    assert as_multiset(got.collect()) == as_multiset(solved.collect())


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_support_before_close_agrees_with_plain_joins(spark, scale):
    folder = data_dir(scale)
    deals = products.opportunity_fact(spark, folder).filter("stagename in ('Closed Won', 'Closed Lost')")
    pairs = products.org_account_mapping(spark, folder).select("account_id", "org_id").dropna().distinct()
    tickets = products.ticket_latest(spark, folder).select("id", F.col("organization_id").alias("org_id"), "created_at")
    csat = products.ticket_csat(spark, folder).filter("bad = 1").select("id", F.col("organization_id").alias("org_id"), "created_at")
    window = "to_date(created_at) between date_sub(closedate, 90) and date_sub(closedate, 1)"
    linked = deals.select(F.col("id").alias("deal"), "account_id", "closedate").join(pairs, "account_id")
    wanted = {r.id: [0, 0, 0] for r in deals.collect()}
    for i, counted in enumerate((linked.groupBy("deal").agg(F.count_distinct("org_id").alias("n")),
                                 *(linked.join(t, "org_id").filter(window).groupBy("deal").agg(F.count_distinct("id").alias("n")) for t in (tickets, csat)))):
        for r in counted.collect():
            wanted[r.deal][i] = r.n
    found = products.closed_deal_support_history(spark, folder).collect()
    assert {r.opportunity_id: [r.organizations, r.tickets, r.bad_ratings] for r in found} == wanted
    assert len(found) == len(wanted) and any(n[1] for n in wanted.values())


def test_a_ticket_of_two_organizations_counts_once(spark):
    make, close = spark.createDataFrame, dt.date(2026, 3, 11)
    deals = make([("d", "A", "Acme", "Closed Won", close), ("e", "A", "Acme", "Closed Lost", close), ("f", None, None, "Closed Lost", close),
                  ("g", "A", "Acme", "Open", close), ("h", "A", "Acme", "Closed Won", None)],
                 "id string, account_id string, account_name string, stagename string, closedate date")
    mapping = make([(1, "A"), (1, "A"), (2, "A"), (None, "A"), (3, None)], "org_id long, account_id string")
    latest = make([(10, 1, START), (10, 2, START), (11, 1, START + dt.timedelta(days=1)), (12, 2, START - dt.timedelta(days=89)),
                   (13, 2, START - dt.timedelta(days=90)), (14, None, START)], "id long, organization_id long, created_at timestamp")
    csat = latest.withColumn("bad", (F.col("id") == 10).cast("int"))
    got = {r.opportunity_id: (r.organizations, r.tickets, r.bad_ratings) for r in support.closed_deal_support_history(deals, mapping, latest, csat).collect()}
    assert got == {"d": (2, 2, 1), "e": (2, 2, 1), "f": (0, 0, 0), "h": (2, 0, 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_expected_tickets_are_closer_than_a_three_month_mean(spark, scale):
    month = dt.date(2027, 1, 1)
    number = lambda d: d.year * 12 + d.month
    counts = {(r.organization_id, number(r.month)): r.tickets for r in products.organization_monthly_tickets(spark, data_dir(scale)).collect()}
    first = {}
    for org, m in counts:
        first[org] = min(m, first.get(org, m))
    rows = products.organization_support_load_forecast(spark, data_dir(scale), month).collect()
    last = number(month)
    assert sorted((str(r.organization_id), number(r.month)) for r in rows) == sorted(
        (str(org), t) for org, begun in first.items() for t in range(last - 12, last + 1) if begun < t)
    assert all(r.expected >= 0 for r in rows) and all((r.actual is None) == (r.month == month) for r in rows)
    ours = plain = 0.0
    for r in rows:
        if r.month < month:
            t = number(r.month)
            assert r.actual == counts.get((r.organization_id, t), 0)
            ours += (r.expected - r.actual) ** 2
            plain += (sum(counts.get((r.organization_id, t - k), 0) for k in (1, 2, 3)) / 3 - r.actual) ** 2
    assert ours <= plain
