"""Keep the ticket table current by renewing only the tickets that newly arrived rows affect."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcrm.jobs.merge import grow_buckets
from deskcrm.jobs.tables import BUCKET_COLUMN, TableStore, key_bucket
from deskcrm.operators.joins import broadcast_if_small
from deskcrm.operators.versions import latest_versions
from deskcrm.plans import desk
from deskcrm.session import scratch_dir
from deskcrm.sources.raw import RawTables

SOURCES = ("tickets", "ticket_audits", "ticket_metrics", "users", "organizations")


def _written(df: DataFrame, folder: str) -> DataFrame:
    """``df`` computed once; read back, its planned size is that of its files."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _only(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``ids``."""
    return df.join(broadcast_if_small(ids.select(F.col("id").alias(column))), column, "left_semi")


def _renamed(entities: DataFrame, new: Column) -> DataFrame:
    """Ids whose newest versions have other names with the new rows than without them."""
    touched = _only(entities, entities.filter(new).select("id").distinct(), "id")

    def names(rows: DataFrame) -> DataFrame:
        return latest_versions(rows, "id").select("id", "name").distinct()

    now, before = names(touched), names(touched.filter(~new))
    return now.subtract(before).union(before.subtract(now)).select("id").distinct()


def affected_tickets(raw: RawTables, new: Mapping[str, Column]) -> DataFrame:
    """Ids of the tickets whose row in the ticket table may differ with the new rows.

    New ticket versions, metrics and audits affect their own ticket; a new name of an organization
    or an assignee affects the tickets that refer to it.
    """
    own = [raw.read(table).filter(new[table]).select(F.col(key).alias("id"))
           for table, key in (("tickets", "id"), ("ticket_metrics", "ticket_id"), ("ticket_audits", "ticket_id"))]
    named = [_only(raw.tickets.select("id", column), _renamed(raw.read(table), new[table]), column).select("id")
             for table, column in (("users", "assignee_id"), ("organizations", "organization_id"))]
    return reduce(DataFrame.union, own + named).distinct()


def ticket_rows(raw: RawTables, ids: DataFrame) -> DataFrame:
    """Rows of the ticket table for the tickets ``ids``, from all their raw rows."""
    tickets, audits = _only(raw.tickets, ids, "id"), _only(raw.ticket_audits, ids, "ticket_id")
    return desk.ticket(
        desk.ticket_latest(tickets.select(*desk.TICKET_COLUMNS)), desk.organization(raw.organizations), desk.desk_user(raw.users),
        desk.ticket_data(tickets), desk.ticket_metric(_only(raw.ticket_metrics, ids, "ticket_id")),
        desk.ticket_audit_facts(desk.audit_events(audits), desk.audit(audits)))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids whose distinct rows differ, with what became of them."""
    sides = before.withColumn("_old", F.lit(1)).withColumn("_new", F.lit(0)).unionByName(
        after.withColumn("_old", F.lit(0)).withColumn("_new", F.lit(1)))
    rows = sides.groupBy(*after.columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    counted = rows.groupBy("id").agg(
        F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after"), F.max(F.col("_old") != F.col("_new")).alias("differs"))
    return counted.filter("differs").select(
        "id", F.when(F.col("rows_before") == 0, "added").otherwise("changed").alias("change"), "rows_before", "rows_after")


def refresh_tickets(raw: RawTables, new: Mapping[str, Column], store: TableStore, table: str = "ticket") -> DataFrame:
    """Bring ``table`` up to date with ``raw`` and return the tickets whose rows changed.

    The table is bucketed by ``id`` and holds the ticket fact without the new rows; ``new`` tells by
    a condition, never null, which rows of each of SOURCES those are. Only affected tickets are
    computed, and only buckets in which a ticket really changed are written. Audit and event
    ids are taken to belong to one ticket each. A run that stopped is simply run again.
    Returns id, change ('added' or 'changed'), rows_before and rows_after.
    """
    work = scratch_dir(raw.spark, "ticket-refresh")
    grow_buckets(store, table, ["id"])
    buckets = store.buckets(table)
    ids = _written(affected_tickets(raw, new), f"{work}/ids")
    after = _written(ticket_rows(raw, ids), f"{work}/rows")
    changed = _written(_changes(_only(store.read(table), ids, "id").select(*after.columns), after), f"{work}/changes")
    bucket = key_bucket(["id"], buckets)
    touched = [r[0] for r in changed.select(bucket).distinct().collect()]
    if touched:
        old = store.read_bucketed(table).filter(F.col(BUCKET_COLUMN).isin(touched))
        kept = old.join(broadcast_if_small(changed.select("id")), "id", "left_anti").select(*after.columns)
        store.replace_buckets(table, kept.unionByName(_only(after, changed, "id").select(*after.columns)).withColumn(BUCKET_COLUMN, bucket))
    return changed
