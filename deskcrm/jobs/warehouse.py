"""The whole day's work on named tables: CRM snapshots, then the desk's append and rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskcrm.jobs import crm as crm_jobs
from deskcrm.jobs import desk as desk_jobs
from deskcrm.jobs.publish import ensure_database, location, publish, quoted
from deskcrm.jobs.tables import TableStore
from deskcrm.plans.catalog import DESK_REFRESH_ORDER
from deskcrm.sources.raw import CatalogTables

APPENDED = {"change_event": desk_jobs.CHANGE_EVENT_SCHEMA, "audit": desk_jobs.AUDIT_SCHEMA}


def _take_over(store: TableStore, database: str, table: str, schema: StructType) -> None:
    """Let the store's table hold the rows of ``database.table``, none if there is no such table."""
    spark, name = store.spark, quoted(database, table)
    if not spark.catalog.tableExists(name):
        store.overwrite(table, spark.createDataFrame([], schema))
    elif not store.exists(table) or location(spark, name) != store.current(table).removeprefix("file:").rstrip("/"):
        store.overwrite(table, spark.table(name).select(*schema.names))


def daily_run(spark: SparkSession, as_of: dt.date | None = None, source: str = "raw", crm: str = "crm", desk: str = "desk") -> DataFrame:
    """Renew the CRM's and the desk's tables from the raw tables of database ``source``.

    First the four CRM snapshots are replaced; then new audits are appended; then the desk's
    derived tables are rebuilt, which read the snapshots just written. Each name stands for
    its old table until the new one is complete, also if the run fails. Reports are as of
    ``as_of``, by default the current UTC date. Returns position, name, mode and rows of every
    table written; a second run appends nothing.
    """
    raw = CatalogTables(spark, source)
    accounts = TableStore(spark, f"{ensure_database(spark, crm).rstrip('/')}/tables")
    products = TableStore(spark, f"{ensure_database(spark, desk).rstrip('/')}/tables")
    for table, (raw_table, current) in crm_jobs.SNAPSHOTS.items():
        accounts.overwrite(table, current(raw.read(raw_table)))
    written = publish(accounts, crm, list(crm_jobs.SNAPSHOTS)).collect()
    for table, schema in APPENDED.items():
        _take_over(products, desk, table, schema)
    desk_jobs.incremental_append(raw, products)
    written += publish(products, desk, list(APPENDED)).collect()
    snapshots = {f"crm_{table}_snapshot": spark.table(quoted(crm, table)) for table in crm_jobs.SNAPSHOTS}
    desk_jobs.full_refresh(raw, products, as_of, given=snapshots)
    written += publish(products, desk, DESK_REFRESH_ORDER).collect()
    appended = {f"{desk}.{table}" for table in APPENDED}
    rows = [(i, r["name"], "append" if r["name"] in appended else "overwrite", r["rows"]) for i, r in enumerate(written, 1)]
    return spark.createDataFrame(rows, "position int, name string, mode string, rows bigint")
