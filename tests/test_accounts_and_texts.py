"""Account reports and text reports, on rows made up for the tests with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from deskcrm import products
from deskcrm.plans import accounts, reports

DAY = dt.datetime(2026, 3, 10, 12)


def test_support_cost_counts_a_ticket_once_per_account(spark):
    make = spark.createDataFrame
    mapping = make([(1, "A"), (1, "A"), (2, "A"), (2, "B"), (3, "C"), (None, "D"), (4, None)], "org_id long, account_id string")
    latest = make([(10, 1), (10, 2), (11, 2), (12, 2), (12, 2), (13, None), (14, 9)], "id long, organization_id long")
    spent = make([(10, 30), (11, 5), (14, 99)], "ticket_id long, time_spent long")
    won = make([("A", "Closed Won", 700.0), ("A", "Closed Won", None), ("A", "closed won", 9.0), ("B", "Open", 5.0)],
               "account_id string, stagename string, amount double")
    got = {tuple(r) for r in accounts.account_support_cost(mapping, latest, spent, won).collect()}
    assert got == {("A", 2, 3, 35, 700.0, 50.0), ("B", 1, 3, 35, 0.0, None), ("C", 1, 0, 0, 0.0, None)}


def test_new_accounts_have_a_row_for_every_role(spark):
    make = spark.createDataFrame
    live = make([("A",), ("B",), ("C",)], "id string")
    created = make([("A", DAY), ("A", DAY), ("B", DAY), ("C", None), ("Z", DAY)], "id string, createddate timestamp")
    people = make([("Ann", "SE", "A"), ("Bob", "SE", "A"), (None, "EAM", "A"), ("Cy", "SE", "Z")], "user string, role string, account_id string")
    got = {r.role: (r.month, r.new_accounts, r.covered, r.coverage) for r in accounts.new_account_coverage(live, created, people).collect()}
    month = dt.date(2026, 3, 1)
    assert got == {role: (month, 2, 1, 0.5) if role == "SE" else (month, 2, 0, 0.0) for role in accounts.COVERAGE_ROLES}


def test_a_returning_organization_starts_anew(spark):
    make = spark.createDataFrame
    day = [dt.date(2026, 3, d) for d in range(1, 8)]
    key = "0068d0000000001"
    # Day 3 has no copy of the opportunities; on day 5 the organization belongs to nobody.
    orgs = make([(d, 1, "One", None if d == day[4] else key) for d in [*day, day[0]]], "snapshot_date date, id long, name string, customer_id string")
    opps = make([(d, key + "AAA", "deal", "A", "Acme") for d in day if d != day[2]],
                "snapshot_date date, id string, name string, account_id string, account_name string")
    by_hand = make([("Hand", None, None, "Two", 2, "B"), ("Hand", None, None, "Three", 3, None)],
                   "account_name string, name string, opportunity_id string, org_name string, org_id long, account_id string")
    rows = accounts.org_account_mapping_history(orgs, opps, by_hand).collect()
    since = {(r.org_id, r.snapshot_date): r.account_since for r in rows}
    days = [d for d in day if d != day[2]]
    assert len(rows) == len(since) == 5 + 6 + 6
    assert {k[1]: v for k, v in since.items() if k[0] == 1} == {d: day[0] if d < day[4] else day[5] for d in days if d != day[4]}
    assert all(since[2, d] == day[0] and since[3, d] is None for d in days)


def test_only_times_above_their_target_breach(spark):
    make = spark.createDataFrame
    latest = make([(i, 5, None) for i in (1, 2, 3, 4)], "id long, organization_id long, recipient string")
    priority = make([(1, "p1"), (2, "p1"), (3, "P1"), (4, "p4")], "ticket_id long, priority string")
    metric = make([(1, 60, 101), (2, 60, 100), (3, 999, 999), (4, 61, 9999)], "ticket_id long, ttfr long, ttr long")
    sheet = make([("enterprise", "p1", 60, 100), ("enterprise", "p1", 60, 100), ("enterprise", "p4", 60, None)],
                 "type string, priority string, first_reply_minutes long, resolution_minutes long")
    got = {(r.id, r.late_reply, r.late_resolution) for r in reports.ticket_sla_breaches(latest, priority, metric, sheet).collect()}
    assert got == {(1, False, True), (4, True, False)}


def plain_words(text: str) -> set[str]:
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return {w.lower() for w in re.split(" +", kept) if w}


def test_similar_tickets_match_an_exhaustive_comparison(spark, sf001):
    found = products.similar_solved_tickets(spark, sf001).toPandas()
    words, status = {}, {}
    for r in products.ticket_latest(spark, sf001).select("id", "status", "subject", "description").collect():
        words.setdefault(r.id, set()).update(plain_words(r.subject or ""), plain_words(r.description or ""))
        status.setdefault(r.id, set()).add(r.status)
    solved = [i for i in words if status[i] <= {"solved", "closed"}]
    due = {}
    for i in (i for i in words if status[i] - {"solved", "closed"}):
        close = sorted((len(words[i] & words[j]) / len(words[i] | words[j]) for j in solved if words[i] | words[j]), reverse=True)
        due |= {(i, rank): s for rank, s in enumerate(close[:5], 1) if s >= 0.5}
    got = {(r.ticket_id, r.rank): r.similarity for r in found.itertuples()}
    for r in found.itertuples():
        a, b = words[r.ticket_id], words[r.similar_ticket_id]
        assert r.similarity == len(a & b) / len(a | b)
    assert len(due) > 100 and set(got) <= set(due)
    assert sum(got.get(k, 0) >= s for k, s in due.items()) >= 0.98 * len(due)
