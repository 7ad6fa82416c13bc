"""CRM jobs: the snapshot batch and the merge that keeps the account snapshot current."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from deskcrm.jobs.merge import merge_current
from deskcrm.jobs.tables import TableStore
from deskcrm.operators.versions import snapshot
from deskcrm.plans import crm
from deskcrm.sources.raw import RawTables

# Snapshot table → (raw table, snapshot function), in the order the batch writes them.
SNAPSHOTS = {
    "account": ("crm_accounts", crm.account_snapshot),
    "opportunity": ("crm_opportunities", crm.opportunity_snapshot),
    "user": ("crm_users", crm.user_snapshot),
    "user_role": ("crm_user_roles", crm.user_role_snapshot),
}


# Objects of the daily batch in the order they are written: name, raw table, snapshot table.
DAILY_OBJECTS = [
    ("campaign member", "CampaignMember", "campaign_member"),
    ("opportunity", "Opportunity", "opportunity"),
    ("account", "Account", "account"),
    ("opportunity line item", "OpportunityLineItem", "opportunity_line_item"),
    ("campaign", "Campaign", "campaign"),
    ("lead", "Lead", "lead"),
    ("pricebook entry", "PricebookEntry", "pricebook_entry"),
    ("product2", "Product2", "product2"),
    ("user", "User", "user"),
    ("opportunity field history", "OpportunityFieldHistory", "opportunity_field_history"),
]


def daily_run(raw: Mapping[str, DataFrame], store: TableStore,
              objects: Sequence[tuple[str, str, str]] = tuple(DAILY_OBJECTS)) -> DataFrame:
    """Replace the snapshot table of every object, in order; ``raw`` holds the raw tables by name.

    A raw table with a delete flag (``isdeleted``) loses its deleted rows before the newest row
    per id is chosen. All columns pass through, so schema drift reaches the snapshot. A missing
    raw table fails the job before anything is written.
    """
    missing = [source for _, source, _ in objects if source not in raw]
    if missing:
        raise KeyError(f"no raw table for {', '.join(missing)}")
    report = []
    for position, (name, source, table) in enumerate(objects, 1):
        flagged = "isdeleted" in map(str.lower, raw[source].columns)
        rows = store.overwrite_bucketed(table, snapshot(raw[source], live_only=flagged), ["id"])
        report.append((position, name, source, table, rows))
    return store.spark.createDataFrame(report, "position int, object string, source string, table string, rows bigint")


def snapshot_run(raw: RawTables, store: TableStore) -> DataFrame:
    """Replace each snapshot table with the current rows of its raw object table."""
    counts = []
    for table, (source, build) in SNAPSHOTS.items():
        rows = store.overwrite_bucketed(table, build(raw.read(source)), ["id"])
        counts.append((table, source, rows))
    return raw.spark.createDataFrame(counts, "table string, source string, rows bigint")


def merge_account_batch(store: TableStore, batch: DataFrame, table: str = "account") -> DataFrame:
    """Merge newly arrived account versions into the account snapshot table, by id.

    Deleted or NULL-flagged batch rows are dropped before choosing, so they never
    replace or remove a live row; ids new in the batch are inserted.
    """
    merge_current(store, table, batch, ["id"], crm.account_snapshot)
    return store.read(table).select(*crm.ACCOUNT_COLUMNS)
