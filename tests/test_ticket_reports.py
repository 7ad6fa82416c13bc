"""The ticket fact and the reports on top of it, on rows made up for the tests with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from support import as_multiset, data_dir

from deskcrm import products
from deskcrm.plans import crm, desk, reports
from deskcrm.plans.catalog import Products

DAY = dt.datetime(2026, 3, 10, 12)
CLOUD, OTHER = "cloud-support@desk.example.com", "someone@else.example"


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    latest = make([
        (1, 10, 7, CLOUD, "open", "s", DAY, DAY), (1, 10, 7, CLOUD, "solved", "s", DAY, DAY),  # tied versions
        (2, 11, None, OTHER, "solved", "t", DAY - dt.timedelta(days=40), DAY), (3, None, 9, None, "new", None, DAY, DAY)],
        "id long, organization_id long, assignee_id long, recipient string, status string, subject string, created_at timestamp, updated_at timestamp")
    organization = make([(10, "Ten", True, None), (11, "Eleven", True, DAY)], "id long, name string, critical_customer boolean, deleted_at timestamp")
    users = make([(7, "Ada")], "id long, name string")
    fields = make([(1, 33471847, "p1", None), (1, 33020448, "my-broker-x", None), (1, 33020448, "other", None), (2, 360000036206, "true", True)],
                  "ticket_id long, field_id long, value string, value_binary boolean")
    facts = make([(1, "p3", None), (2, None, 45)], "ticket_id long, initial_priority string, time_spent long")
    metric = make([(1, 90, 600, 0), (2, 30, None, 2)], "ticket_id long, ttfr long, ttr long, reopens long").selectExpr(
        "*", "timestamp'2026-03-12 00:00:00' as solved_at", "1 as agent_wait_time", "2 as requester_wait_time")
    return {"ticket": desk.ticket(latest, organization, users, fields, metric, facts).cache(),
            "summary": desk.ticket_summary(latest, organization, metric), "organization": organization, "metric": metric}


def test_ticket_has_a_row_for_each_tied_version_and_value(tables):
    rows = {(r.id, r.status, r.component_group): r for r in tables["ticket"].collect()}
    assert set(rows) == {(1, "open", "broker"), (1, "solved", "broker"), (1, "open", "other"), (1, "solved", "other"), (2, "solved", None), (3, "new", None)}
    one, two, three = rows[1, "open", "broker"], rows[2, "solved", None], rows[3, "new", None]
    assert (one.id2, one.organization, one.assignee, one.type, one.priority, one.initial_priority) == (1, "Ten", "Ada", "cloud-professional", "p1", "p3")
    assert (one.ttfr, one.ttfr_hours, one.ttr_hours, one.time_spent) == (90, 1.5, 10.0, None)
    assert (two.type, two.assignee, two.time_spent, two.bundle_usage, two.initial_priority) == ("enterprise", None, 45, True, None)
    assert (three.organization, three.assignee, three.ttfr, three.type) == (None, None, None, "enterprise")


def ratings(spark):
    return spark.createDataFrame([(1, "bad", DAY), (2, "good", DAY - dt.timedelta(days=35)), (3, "bad", DAY)],
                                 "ticket_id long, score string, created_at timestamp").selectExpr("*", "'c' as comment", "'r' as reason", "created_at as updated_at")


def test_ratings_meet_every_row_of_their_ticket(spark, tables):
    excluded = desk.ticket_csat(ratings(spark), tables["ticket"]).select("id").collect()
    assert [r.id for r in excluded] == [2]  # ratings of the cloud type don't count
    csat = desk.ticket_csat(ratings(spark), tables["ticket"].withColumn("type", F.lit("enterprise")))
    found = sorted((r.id, r.organization, r.bad, r.good, r.offered) for r in csat.collect())
    assert found == [(1, "Ten", 1, 0, 0)] * 4 + [(2, "Eleven", 0, 1, 0)]  # ticket 3 has no organization
    groups = {(str(r.month), r.component_group): (r.ratings, r.csat) for r in reports.csat_by_component_group(csat, tables["ticket"]).collect()}
    assert groups == {("2026-03-01", "broker"): (8, 0.0), ("2026-03-01", "other"): (8, 0.0), ("2026-02-01", None): (1, 100.0)}


def test_trailing_windows(spark):
    day = lambda n: dt.datetime(2026, 1, 1, 23) + dt.timedelta(days=n)
    csat = spark.createDataFrame([("a", day(0), 1, 0), ("a", day(0), 0, 1), ("b", day(40), 1, 0)], "type string, created_at timestamp, good int, bad int")
    end = day(60).date()
    trend = {r.date: r for r in desk.csat_trend(csat, end, start=day(0).date()).collect()}
    assert (trend[day(0).date()].csat_l30d, trend[day(40).date()].csat_l30d) == (50.0, 100.0)
    assert (trend[day(40).date()].good_l90d, trend[day(40).date()].bad_l90d) == (2, 1)
    assert day(35).date() not in trend and end not in trend  # no rating within 30 days; reports end the day before
    by_type = {(r.type, r.date): r.good_l90d for r in desk.csat_trend(csat, end, start=day(0).date(), by_type=True).collect()}
    assert by_type["b", day(40).date()] == 1 and by_type["a", day(0).date()] == 1 and ("a", day(40).date()) not in by_type


def test_counts_per_organization_and_type(tables):
    rates = {r.organization_id: (r.tickets, r.reopened, r.reopen_rate) for r in reports.reopen_rate_by_organization(tables["summary"], tables["metric"]).collect()}
    assert rates == {10: (1, 0, 0.0), 11: (1, 1, 1.0)}
    months = {(r.type, str(r.month)): (r.tickets, r.with_reply, r.median_ttfr_hours) for r in reports.ticket_type_monthly_response(tables["summary"]).collect()}
    assert months == {("cloud-professional", "2026-03-01"): (1, 1, 1.5), ("enterprise", "2026-01-01"): (1, 1, 0.5), ("enterprise", "2026-03-01"): (1, 0, None)}
    urgent = reports.critical_customer_open_tickets(tables["ticket"], tables["organization"], dt.date(2026, 3, 20)).collect()
    assert sorted((r.id, r.status, r.component_group, r.age_days) for r in urgent) == [(1, "open", "broker", 10), (1, "open", "other", 10)]


def test_organization_metrics(spark, tables):
    make = spark.createDataFrame
    organization = tables["organization"].selectExpr("*", "'2026-01-01' as effective_date", "'t' as organization_type", "'s' as subscription_type", "date'2027-01-01' as renewal_date")
    accounts = make([("A", "Acme", "Tam", None, True, "gold", "U1", "U9")],
                    "id string, name string, technical_account_manager__c string, renewal_risk_status__c string, uses_our_ip__c boolean, "
                    "subscription_tier__c string, sales_engineer_se__c string, account_manager_c string")
    csat = desk.ticket_csat(ratings(spark), tables["summary"].withColumn("type", F.lit("enterprise")))
    found = crm.organization_metrics(organization, tables["summary"], csat, make([(10, "A"), (11, "A")], "org_id long, account_id string"),
                                     accounts, make([("U1", "Sam")], "id string, name string"), dt.date(2026, 3, 20)).collect()
    assert len(found) == 1  # organization 11 is deleted
    r = found[0]
    assert (r.organization, r.account, r.SE, r.CAM, r.renewal_risk) == ("Ten", "Acme", "Sam", None, "4. N/A")
    assert (r.tickets_l90d, r.bad_csat_l90d, r.last_ticket_submitted) == (1, 1, DAY.date())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_facts_of_audits_equal_the_products_of_their_own(spark, scale):
    p = Products.over(spark, data_dir(scale))
    single = p["ticket_initial_priority"].join(p["ticket_time_spent"], "ticket_id", "full").select("ticket_id", "time_spent", "initial_priority")
    events = desk.audit_events(p.raw.ticket_audits)
    assert as_multiset(desk.ticket_audit_facts(events, p["audit"]).collect()) == as_multiset(single.collect())


def test_tickets_read_the_audits_at_most_three_times(spark):
    def scans(df) -> int:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        return sum("ticket_audits.parquet" in leaves.apply(i).toString() for i in range(leaves.size()))

    folder = data_dir("sf0.001")
    assert 0 < scans(products.ticket(spark, folder)) <= 3
    assert scans(products.critical_customer_open_tickets(spark, folder)) == 0
    assert scans(products.csat_trend(spark, folder)) == 0  # its daily counts are written first


def test_critical_tickets_need_no_audits(spark):
    p = Products.over(spark, data_dir("odd"))
    with_audits = reports.critical_customer_open_tickets(p["ticket"], p["organization"], dt.date(2027, 1, 1))
    assert as_multiset(products.critical_customer_open_tickets(spark, data_dir("odd")).collect()) == as_multiset(with_audits.collect())
