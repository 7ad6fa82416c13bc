"""Loads shuffle the long texts of audit events only where rows may repeat."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from support import physical_plan, plan_nodes

from deskcrm.jobs import dates
from deskcrm.jobs.tables import BUCKET_COLUMN
from deskcrm.operators import joins
from deskcrm.sources.schemas import schema_of

EVENTS = "audit_id long, event_id long, field_name string, value string, previous_value string"


def test_events_by_date_are_distinct_without_a_shuffle_of_all(spark):
    """A copy and a repeated event add nothing; an audit sent again with another date stands in both months."""
    day, later = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
    said = [(1, "Comment", None, "hello", None), (1, "Comment", None, "hello", None), (2, "Change", "status", "open", "new")]
    rows = [(i, 1, at, 5, "web", said, at, i) for i, at in ((1, day), (2, day), (2, day), (3, day), (3, later))]
    audits = spark.createDataFrame(rows, schema_of("ticket_audits"))
    events = dates._by_date(audits, dates._first_day("month"))[dates.EVENTS]
    found = sorted((r["audit_id"], r["event_id"], r[BUCKET_COLUMN]) for r in events.collect())
    assert found == sorted((i, e, m) for i, m in ((1, "2026-01-01"), (2, "2026-01-01"), (3, "2026-01-01"), (3, "2026-02-01")) for e in (1, 2))
    assert events.filter(F.col("value") == "hello").count() == 4
    assert any(n.nodeName() == "Generate" for n in plan_nodes(physical_plan(events), through_exchanges=False))


def test_rows_of_many_keys_are_picked_without_a_shuffle(spark, monkeypatch):
    """Keys in both lists are wanted; rows without a key, and keys only in the other list, are not."""
    rows = spark.range(5000).selectExpr("if(id = 0, null, id * 7919) AS id", "cast(id AS string) AS text")
    wanted, others = rows.filter("text % 10 < 7").select("id"), rows.filter("text % 10 >= 6").select("id")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    found = joins.rows_of_keys(rows, "id", wanted, others)
    assert found.columns == rows.columns
    assert sorted(int(r["text"]) for r in found.collect()) == [i for i in range(1, 5000) if i % 10 < 7]
    assert not [n for n in plan_nodes(physical_plan(found)) if n.nodeName() == "Exchange"]
