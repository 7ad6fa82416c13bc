"""The learned products recover a planted signal on held-out tickets.

Every ticket, subject and rating below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskcrm.plans import models

COMPONENT_WORDS = {"broker": "partition leader election stalls",
                   "client": "producer retries timeout callback",
                   "connect": "sink connector task config worker"}


def test_component_classifier_learns_words(spark):
    tickets, labels = [], []
    for i in range(600):
        comp = list(COMPONENT_WORDS)[i % 3]
        text = COMPONENT_WORDS[comp] + f" case {i}"
        tickets.append((i, f"Issue {i}", text))
        labels.append((i, comp))
    # Two tied versions of one ticket, one with NULL text, and a ticket with two components.
    tickets += [(10_000, None, "sink connector"), (10_000, "Issue", None)]
    labels += [(10_000, "connect"), (10_001, "broker"), (10_001, "client")]
    latest = spark.createDataFrame(tickets, "id bigint, subject string, description string")
    component = spark.createDataFrame(labels, "ticket_id bigint, component string")
    out = models.component_classifier(latest, component).cache()
    held = out.count()
    right = out.filter(F.col("component") == F.col("suggested_component")).count()
    assert held > 60
    assert right / held > 0.9
    assert out.filter(F.col("ticket_id") == 10_001).count() == 0


def test_component_classifier_reads_all_scripts_and_suggests_for_unlabelled_tickets(spark):
    words = {"broker": "раздел лидер", "client": "größe überlauf"}
    latest = [(i, "", f"{words['broker' if i % 2 else 'client']} {i}") for i in range(400)]
    labels = [(i, "broker" if i % 2 else "client") for i in range(300)]
    out = models.component_classifier(spark.createDataFrame(latest, "id bigint, subject string, description string"),
                                      spark.createDataFrame(labels, "ticket_id bigint, component string")).collect()
    unlabelled = {r.ticket_id: r.suggested_component for r in out if r.component is None}
    assert unlabelled == {i: "broker" if i % 2 else "client" for i in range(300, 400)}


def test_a_new_type_is_forecast_at_its_own_level(spark):
    as_of = dt.date(2026, 6, 1)
    rows = [(d * 10 + i, "new", dt.datetime.combine(as_of - dt.timedelta(days=d + 1), dt.time(9))) for d in range(28) for i in range(10)]
    out = models.ticket_volume_forecast(spark.createDataFrame(rows, "id bigint, type string, created_at timestamp"), as_of).collect()
    assert len(out) == 28 and all(abs(r.forecast - 10) < 1e-9 for r in out)


def test_bad_csat_model_ranks_slow_tickets_as_risky(spark):
    rows = []
    for i in range(800):
        slow = i % 2 == 0
        score = "bad" if (slow and i % 10 != 0) or (not slow and i % 10 == 1) else "good"
        rows.append((i, "enterprise", "p1" if i % 3 else "", "broker", 40.0 if slow else 1.0,
                     10.0, None if i % 7 == 0 else 30, score))
    df = spark.createDataFrame(rows, "id bigint, type string, priority string, component_group string, "
                                     "ttfr_hours double, ttr_hours double, time_spent bigint, score string")
    csat = df.select("id", "score", (F.col("score") == "bad").cast("int").alias("bad"))
    ticket = df.drop("score")
    metric = df.select(F.col("id").alias("ticket_id"), F.lit(0).cast("bigint").alias("reopens"),
                       F.lit(2).cast("bigint").alias("replies"))
    out = models.bad_csat_model(csat, ticket, metric).cache()
    assert out.count() > 100
    pos = out.filter("label = 1").agg(F.avg("p_bad")).first()[0]
    neg = out.filter("label = 0").agg(F.avg("p_bad")).first()[0]
    assert pos > neg + 0.3


def test_forecast_follows_weekday_pattern(spark):
    start = dt.date(2026, 1, 5)
    rows = []
    tid = 0
    for d in range(140):
        day = start + dt.timedelta(days=d)
        for _ in range(10 if day.weekday() < 5 else 2):
            rows.append((tid, "enterprise", dt.datetime.combine(day, dt.time(9))))
            tid += 1
    ticket = spark.createDataFrame(rows, "id bigint, type string, created_at timestamp")
    as_of = start + dt.timedelta(days=140)
    out = {r["date"]: r["forecast"] for r in models.ticket_volume_forecast(ticket, as_of).collect()}
    assert len(out) == 28
    for day, value in out.items():
        assert abs(value - (10 if day.weekday() < 5 else 2)) < 1e-6
