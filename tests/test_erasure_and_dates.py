"""Erasure of people from the raw tables, and audit tables laid out by date."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from support import as_multiset, data_dir

from deskcrm import products
from deskcrm.jobs import dates, erasure
from deskcrm.jobs.erasure import erase_people
from deskcrm.jobs.tables import BUCKET_COLUMN, TableStore
from deskcrm.operators.joins import planned_size
from deskcrm.session import scratch_dir
from deskcrm.sources.raw import RawTables
from deskcrm.sources.schemas import schema_of

NOW = dt.datetime(2026, 3, 10, 12)


def rows(df):
    return as_multiset(df.collect())


def test_few_people_are_planned_as_few(spark, monkeypatch):
    """However many tickets there are, those of one person are few enough to broadcast."""
    def table(name, n=0):
        given = {"id": F.col("id"), "requester_id": F.col("id")}
        return spark.range(n).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema_of(name)])

    sizes = []
    monkeypatch.setattr(erasure, "broadcast_if_small", lambda df: sizes.append(planned_size(df)) or df)
    raw = {"tickets": table("tickets", 50_000), **{t: table(t) for t in ("users", "ticket_audits", "satisfaction_ratings")}}
    erase_people(SimpleNamespace(read=raw.get), spark.createDataFrame([(7,)], "id long"), TableStore(spark, scratch_dir(spark, "erased")))
    assert max(sizes) < 50_000


def test_people_and_their_texts_go(spark):
    """User 1 is to go; all people and texts are made up."""
    def table(name, *given):
        schema = schema_of(name)
        return spark.createDataFrame([tuple(g.get(f.name) for f in schema) for g in given], schema)

    comment, change = (1, "Comment", None, "hello", None), (2, "Change", "status", "open", "new")
    raw = {
        "users": table("users", {"id": 1, "name": "Ann"}, {"id": 1, "name": "Anne"}, {"id": 2, "name": "Bo"}, {"id": 2, "name": "Bo"}),
        "tickets": table("tickets", {"id": 10, "requester_id": 1, "subject": "a", "status": "new"}, {"id": 10, "requester_id": 2, "description": ""},
                         {"id": 10, "requester_id": 2}, {"id": 11, "requester_id": 2, "subject": "b"}),
        "ticket_audits": table("ticket_audits", {"id": 1, "ticket_id": 10, "author_id": 2, "events": [comment, change]},
                               {"id": 2, "ticket_id": 11, "author_id": 1, "events": [change]}, {"id": 3, "ticket_id": 11, "author_id": 1, "events": [comment]},
                               {"id": 4, "ticket_id": 11, "author_id": 2, "events": [comment]}, {"id": 5, "ticket_id": 10, "author_id": 1}),
        "satisfaction_ratings": table("satisfaction_ratings", {"id": 1, "ticket_id": 10, "requester_id": 2, "comment": "x"},
                                      {"id": 2, "ticket_id": 11, "requester_id": 1, "comment": "y"}, {"id": 3, "ticket_id": 11, "requester_id": 2, "comment": "z"}),
    }
    people = spark.createDataFrame([(1,), (1,), (None,), (99,)], "id long")
    copies = TableStore(spark, scratch_dir(spark, "erased"))
    report = erase_people(SimpleNamespace(read=raw.get), people, copies)
    assert {tuple(r) for r in report.collect()} == {("users", 2, 2, 0), ("tickets", 4, 0, 2), ("ticket_audits", 5, 0, 2), ("satisfaction_ratings", 3, 0, 2)}
    assert [r.name for r in copies.read("users").collect()] == ["Bo", "Bo"]
    assert {(r.id, r.subject, r.description, r.status) for r in copies.read("tickets").collect()} == {
        (10, None, None, "new"), (10, None, None, None), (11, "b", None, None)}
    events = {r.id: r.events and [tuple(e) for e in r.events] for r in copies.read("ticket_audits").collect()}
    assert events == {1: [(1, "Comment", None, None, None), change], 2: [change], 3: [(1, "Comment", None, None, None)], 4: [comment], 5: None}
    assert {r.id: r.comment for r in copies.read("satisfaction_ratings").collect()} == {1: None, 2: None, 3: "z"}
    assert all(copies.read(name).schema == df.schema for name, df in raw.items())


def test_a_second_erasure_finds_nothing(spark):
    raw = RawTables(spark, data_dir("odd"))
    people = products.desk_user(spark, data_dir("odd")).filter("role = 'end-user' and suspended").select("id")
    first, second = (TableStore(spark, scratch_dir(spark, "erased")) for _ in range(2))
    assert sum(r.removed + r.blanked for r in erase_people(raw, people, first).collect()) > 0
    assert all(r.removed == r.blanked == 0 for r in erase_people(first, people, second).collect())
    for name in ("users", "tickets", "ticket_audits", "satisfaction_ratings"):
        assert rows(first.read(name)) == rows(second.read(name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loads_by_date_equal_the_whole_tables(spark, scale):
    """Arrivals come in three loads, the last one twice."""
    audits = RawTables(spark, data_dir(scale)).ticket_audits
    store = TableStore(spark, scratch_dir(spark, "dates"))
    load = F.pmod(F.xxhash64("_sdc_sequence"), F.lit(3))
    for i in (0, 1, 2, 2):
        dates.load_arrivals(audits.filter(load == i), store, "month")
    assert rows(store.read(dates.AUDITS)) == rows(products.audit(spark, data_dir(scale)))
    assert rows(store.read(dates.EVENTS).select("audit_id", "event_id", "field_name", "value", "previous_value")) == rows(
        products.change_event(spark, data_dir(scale)))


def test_a_load_reads_and_writes_only_its_dates(spark):
    audits = spark.createDataFrame(
        [(i, i, NOW + dt.timedelta(days=i % 3), 5, None, [(i, "Change", "status", "open", None)], NOW, i) for i in range(9)], schema_of("ticket_audits"))
    store = TableStore(spark, scratch_dir(spark, "dates"))
    assert [r.dates for r in dates.load_arrivals(audits.limit(0), store).collect()] == [0, 0]
    dates.load_arrivals(audits, store)
    files = set(store.read(dates.AUDITS).inputFiles())
    late = audits.limit(1).withColumns({"id": F.lit(50).cast("long"), "created_at": F.lit(NOW)})
    assert [tuple(r) for r in dates.load_arrivals(late, store).collect()] == [(dates.EVENTS, 1, 4), (dates.AUDITS, 1, 4)]
    untouched = files & set(store.read(dates.AUDITS).inputFiles())
    assert {f.split(f"{BUCKET_COLUMN}=")[1].split("/")[0] for f in untouched} == {"2026-03-11", "2026-03-12"}
