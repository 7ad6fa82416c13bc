"""Wiring of all products over one set of raw tables.

``Products`` builds each product lazily from the raw extracts and from the
products it depends on, once per instance, so a plan that reads a product twice
reuses one logical subplan (Spark then reuses its shuffle). A job that writes
products as tables calls ``use`` to hand the written table to later products,
exactly as tables are handed over in a warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskcrm.plans import crm, desk
from deskcrm.sources.raw import RawTables

# Reporting date used when none is given, so that reruns reproduce their output;
# a daily job passes its run date.
DEFAULT_AS_OF = dt.date(2027, 1, 1)


AUDIT_FACTS = "ticket_id bigint, time_spent bigint, initial_priority string"


class Products:
    def __init__(self, raw: RawTables, as_of: dt.date = DEFAULT_AS_OF,
                 audit_mark=None):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self.as_of = as_of
        self.audit_mark = audit_mark
        self._built: dict[str, DataFrame] = {}
        self._given: set[str] = set()

    @classmethod
    def over(cls, spark: SparkSession, source_dir: str, **kwargs) -> Products:
        return cls(RawTables(spark, source_dir), **kwargs)

    def use(self, name: str, df: DataFrame) -> None:
        """Make later products read ``df`` (e.g. a written table) as product ``name``."""
        self._built[name] = df
        self._given.add(name)

    def given(self, *names: str) -> bool:
        """Whether ``use`` has named a frame for each of these products."""
        return self._given.issuperset(names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            builder = BUILDERS.get(name)
            if builder is None:
                raise KeyError(f"unknown product {name!r}")
            self._built[name] = builder(self)
        return self._built[name]


def _audit_facts(p: Products) -> DataFrame:
    """From the tables of both products if they are written already, otherwise from the audits."""
    if p.given("ticket_initial_priority", "ticket_time_spent"):
        return p["ticket_initial_priority"].join(p["ticket_time_spent"], "ticket_id", "full")
    events = p["change_event"] if p.given("change_event") else desk.audit_events(p.raw.ticket_audits, p.audit_mark)
    return desk.ticket_audit_facts(events, p["audit"])


def _ticket(p: Products, audit_facts: DataFrame) -> DataFrame:
    return desk.ticket(p["ticket_rows"], p["organization"], p["desk_user"], p["ticket_data"], p["ticket_metric"], audit_facts)


def _field(name: str) -> Callable[[Products], DataFrame]:
    return lambda p: desk.custom_field(p["ticket_data"], name)


BUILDERS: dict[str, Callable[[Products], DataFrame]] = {
    "change_event": lambda p: desk.change_event(p.raw.ticket_audits, p.audit_mark),
    "audit": lambda p: desk.audit(p.raw.ticket_audits, p.audit_mark),
    "ticket_latest": lambda p: desk.ticket_latest(p.raw.tickets),
    "ticket_data": lambda p: desk.ticket_data(p.raw.tickets),
    "ticket_priority": _field("priority"),
    "ticket_component": _field("component"),
    "ticket_cause": _field("cause"),
    "ticket_kafka_version": _field("kafka_version"),
    "ticket_java_version": _field("java_version"),
    "ticket_operating_system": _field("operating_system"),
    "bundle_usage": lambda p: desk.bundle_usage(p["ticket_data"]),
    "ticket_time_spent": lambda p: desk.ticket_time_spent(p["change_event"], p["audit"]),
    "ticket_initial_priority": lambda p: desk.ticket_initial_priority(p["change_event"], p["audit"]),
    "desk_user": lambda p: desk.desk_user(p.raw.users),
    "ticket_metric": lambda p: desk.ticket_metric(p.raw.ticket_metrics),
    "organization": lambda p: desk.organization(p.raw.organizations),
    "satisfaction_rating": lambda p: desk.satisfaction_rating(p.raw.satisfaction_ratings),
    "ticket_rows": lambda p: desk.ticket_latest(p.raw.tickets.select(*desk.TICKET_COLUMNS)),
    "ticket_summary": lambda p: desk.ticket_summary(p["ticket_rows"], p["organization"], p["ticket_metric"]),
    "ticket": lambda p: _ticket(p, _audit_facts(p)),
    # For reports that use nothing of the audits: both of their columns are as for tickets without any.
    "ticket_without_audits": lambda p: _ticket(p, p.spark.createDataFrame([], AUDIT_FACTS)),
    "ticket_csat": lambda p: desk.ticket_csat(p["satisfaction_rating"], p["ticket"]),
    "csat_trend": lambda p: desk.csat_trend(p["ticket_csat"], p.as_of),
    "csat_trend_by_type": lambda p: desk.csat_trend(p["ticket_csat"], p.as_of, by_type=True),
    "crm_account_snapshot": lambda p: crm.account_snapshot(p.raw.crm_accounts),
    "crm_opportunity_snapshot": lambda p: crm.opportunity_snapshot(p.raw.crm_opportunities),
    "crm_user_snapshot": lambda p: crm.user_snapshot(p.raw.crm_users),
    "crm_user_role_snapshot": lambda p: crm.user_role_snapshot(p.raw.crm_user_roles),
    "opportunity_fact": lambda p: crm.opportunity_fact(
        p["crm_opportunity_snapshot"], p["crm_account_snapshot"]),
    "org_account_mapping": lambda p: crm.org_account_mapping(
        p["organization"], p["opportunity_fact"], p.raw.org_account_overrides),
    "rep_account_map": lambda p: crm.rep_account_map(
        p["crm_account_snapshot"], p["crm_user_snapshot"], p["crm_user_role_snapshot"],
        p.raw.role_mappings),
    "rep_organization_mapping": lambda p: crm.rep_organization_mapping(
        p["rep_account_map"], p["crm_user_snapshot"], p["org_account_mapping"]),
    "organization_metrics": lambda p: crm.organization_metrics(
        p["organization"], p["ticket_summary"], desk.ticket_csat(p["satisfaction_rating"], p["ticket_summary"]),
        p["org_account_mapping"],
        p["crm_account_snapshot"], p["crm_user_snapshot"], p.as_of),
}

# The 21 derived tables of the daily support-desk rebuild, in dependency order.
DESK_REFRESH_ORDER = [
    "desk_user", "organization", "ticket_metric", "ticket_data", "ticket_priority",
    "ticket_initial_priority", "ticket_time_spent", "ticket_component", "ticket_cause",
    "bundle_usage", "ticket_kafka_version", "ticket_java_version", "ticket_operating_system",
    "ticket", "satisfaction_rating", "ticket_csat", "csat_trend", "org_account_mapping",
    "organization_metrics", "rep_organization_mapping", "rep_account_map",
]
