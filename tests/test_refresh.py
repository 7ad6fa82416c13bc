"""The ticket table after a refresh equals one built anew, and what didn't change isn't written."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from support import as_multiset, data_dir

from deskcrm.jobs.refresh import SOURCES, refresh_tickets
from deskcrm.jobs.tables import TableStore
from deskcrm.plans.catalog import Products
from deskcrm.session import scratch_dir
from deskcrm.sources.raw import RawTables


class Tables(SimpleNamespace):
    """Raw tables given as frames."""

    def read(self, table: str):
        return getattr(self, table)


def files(store: TableStore) -> set[str]:
    return {os.path.join(at, n) for at, _, names in os.walk(store.current("ticket").removeprefix("file:")) for n in names if n.endswith(".parquet")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_equals_a_full_rebuild(spark, scale):
    raw = RawTables(spark, data_dir(scale))
    cut = F.lit(dt.datetime(2026, 12, 20))
    new = {t: F.col("updated_at" if t in ("users", "ticket_metrics") else "_sdc_batched_at") >= cut for t in SOURCES}
    before = Tables(spark=spark, **{t: raw.read(t).filter(~rows) for t, rows in new.items()})
    store = TableStore(spark, scratch_dir(spark, "refresh-test"))
    store.overwrite_bucketed("ticket", Products(before)["ticket"], ["id"])
    old = as_multiset(store.read("ticket").collect())
    changes = {r["id"]: r for r in refresh_tickets(raw, new, store).collect()}
    now, columns = store.read("ticket"), Products(raw)["ticket"].columns
    rebuilt = as_multiset(Products(raw)["ticket"].collect())
    assert as_multiset(now.select(*columns).collect()) == rebuilt
    assert changes.keys() == {row[0] for row in (old - rebuilt) + (rebuilt - old)}
    for i, change in changes.items():
        counts = [sum(row[0] == i for row in rows) for rows in (old, rebuilt)]
        assert [change["rows_before"], change["rows_after"]] == counts
        assert change["change"] == ("changed" if counts[0] else "added")
    written = files(store)
    assert refresh_tickets(raw, new, store).collect() == []
    assert files(store) == written


def test_a_renamed_organization_renews_its_tickets_only(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    store = TableStore(spark, scratch_dir(spark, "renamed"))
    store.overwrite_bucketed("ticket", Products(raw)["ticket"], ["id"])
    tickets = store.read("ticket").filter("organization is not null").groupBy("organization_id").agg(F.collect_set("id").alias("ids"))
    few = tickets.orderBy(F.size("ids"), "organization_id").first()
    late = raw.organizations.filter(F.col("id") == few["organization_id"]).limit(1).withColumns(
        {"name": F.lit("Another name"), "_sdc_sequence": F.lit(2**62), "_sdc_batched_at": F.lit(dt.datetime(2030, 1, 1))})
    with_late = Tables(spark=spark, **{t: raw.read(t) for t in SOURCES})
    with_late.organizations = raw.organizations.union(late)
    none = {t: F.lit(False) for t in SOURCES}
    before = files(store)
    changed = refresh_tickets(with_late, none | {"organizations": F.col("_sdc_batched_at") >= F.lit(dt.datetime(2029, 1, 1))}, store).collect()
    assert {r["id"] for r in changed} == set(few["ids"])
    assert len(before - files(store)) <= len(few["ids"])
    renamed = store.read("ticket").filter("organization = 'Another name'")
    assert {r["id"] for r in renamed.collect()} == set(few["ids"])
