"""Keep the table of latest ticket versions current from batches of new versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskcrm.jobs.merge import merge_current
from deskcrm.jobs.tables import TableStore
from deskcrm.plans import desk


def merge_ticket_batch(store: TableStore, batch: DataFrame, table: str = "ticket_latest") -> DataFrame:
    """Upsert ticket versions by id: newer sequences replace, tied ones join, older are ignored."""
    merge_current(store, table, batch, ["id"], desk.ticket_latest)
    return store.read(table)
