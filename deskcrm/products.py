"""One function per data product, each taking a Spark session and the folder of raw extracts.

``products.ticket(spark, "/data/extracts")`` returns the wide ticket fact as a lazy
DataFrame over ``/data/extracts/tickets.parquet`` and the other raw tables. The
functions differ only in the product they ask ``Products`` for, plus the
parameters a product takes (``as_of``, ``mark``, ``ids``); jobs that write tables
live in ``deskcrm.jobs``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskcrm.plans import accounts, analytics, crm, desk, models, reports, support, texts
from deskcrm.plans.catalog import DEFAULT_AS_OF, Products
from deskcrm.sources.raw import RawTables

# Start of the day of DEFAULT_AS_OF, for products measured up to a point in time.
DEFAULT_AS_OF_TIME = dt.datetime.combine(DEFAULT_AS_OF, dt.time())


def _p(spark: SparkSession, source_dir: str, **kwargs) -> Products:
    return Products.over(spark, source_dir, **kwargs)


def change_event(spark: SparkSession, source_dir: str, mark=None) -> DataFrame:
    return _p(spark, source_dir, audit_mark=mark)["change_event"]


def audit(spark: SparkSession, source_dir: str, mark=None) -> DataFrame:
    return _p(spark, source_dir, audit_mark=mark)["audit"]


def ticket_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_latest"]


def ticket_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_data"]


def ticket_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_priority"]


def ticket_component(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_component"]


def ticket_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_cause"]


def ticket_kafka_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_kafka_version"]


def ticket_java_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_java_version"]


def ticket_operating_system(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_operating_system"]


def bundle_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["bundle_usage"]


def ticket_time_spent(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_time_spent"]


def ticket_initial_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_initial_priority"]


def desk_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["desk_user"]


def ticket_metric(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_metric"]


def organization(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["organization"]


def satisfaction_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["satisfaction_rating"]


def ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket"]


def ticket_csat(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["ticket_csat"]


def csat_trend(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _p(spark, source_dir, as_of=as_of)["csat_trend"]


def csat_trend_by_type(spark: SparkSession, source_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _p(spark, source_dir, as_of=as_of)["csat_trend_by_type"]


def crm_account_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["crm_account_snapshot"]


def crm_opportunity_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["crm_opportunity_snapshot"]


def crm_user_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["crm_user_snapshot"]


def crm_user_role_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["crm_user_role_snapshot"]


def crm_snapshot_deleted_after(spark: SparkSession, source_dir: str) -> DataFrame:
    return crm.account_snapshot(RawTables(spark, source_dir).crm_accounts, deleted="after")


def opportunity_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["opportunity_fact"]


def org_account_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["org_account_mapping"]


def rep_account_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["rep_account_map"]


def rep_organization_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir)["rep_organization_mapping"]


def organization_metrics(spark: SparkSession, source_dir: str,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _p(spark, source_dir, as_of=as_of)["organization_metrics"]


# Reports and analytics over the products.

def bundle_usage_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.bundle_usage_histogram(_p(spark, source_dir)["bundle_usage"])


def ticket_fields_by_update(spark: SparkSession, source_dir: str,
                            ids: Sequence[int] = (1,)) -> DataFrame:
    return reports.ticket_fields_by_update(RawTables(spark, source_dir).tickets, ids)


def audit_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.audit_duplicate_report(RawTables(spark, source_dir).ticket_audits)


def late_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_audit_report(RawTables(spark, source_dir).ticket_audits)


def version_tie_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return reports.version_tie_report({name: raw.read(name) for name in reports.VERSIONED_TABLES})


def ticket_orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    names = {t for ref in reports.REFERENCES for t in (ref[0], ref[2])}
    return reports.ticket_orphan_report({name: raw.read(name) for name in names})


def organization_monthly_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.organization_monthly_tickets(_p(spark, source_dir)["ticket_latest"])


def ticket_type_monthly_response(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ticket_type_monthly_response(_p(spark, source_dir)["ticket_summary"])


def reopen_rate_by_organization(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return reports.reopen_rate_by_organization(p["ticket_summary"], p["ticket_metric"])


def time_spent_by_organization(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return reports.time_spent_by_organization(p["ticket_time_spent"], p["ticket_latest"])


def ticket_field_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return reports.ticket_field_change_counts(p["change_event"], p["audit"])


def ticket_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return reports.ticket_status_history(p["change_event"], p["audit"])


def ticket_time_in_status(spark: SparkSession, source_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF_TIME) -> DataFrame:
    return reports.ticket_time_in_status(ticket_status_history(spark, source_dir), as_of)


def daily_open_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_open_backlog(ticket_status_history(spark, source_dir))


def custom_field_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.custom_field_pivot(_p(spark, source_dir)["ticket_data"])


def critical_customer_open_tickets(spark: SparkSession, source_dir: str,
                                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    p = _p(spark, source_dir)
    return reports.critical_customer_open_tickets(p["ticket_without_audits"], p["organization"], as_of)


def rep_account_coverage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rep_account_coverage_counts(_p(spark, source_dir)["rep_account_map"])


def org_account_mapping_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.org_account_mapping_conflicts(_p(spark, source_dir)["org_account_mapping"])


def unmapped_live_organizations(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return reports.unmapped_live_organizations(p["organization"], p["org_account_mapping"],
                                               p["ticket_latest"])


def agent_csat_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return reports.agent_csat_summary(p["satisfaction_rating"], p["desk_user"])


def csat_by_component_group(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return reports.csat_by_component_group(p["ticket_csat"], p["ticket"])


def author_work_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.author_work_sessions(_p(spark, source_dir)["audit"])


def approx_org_active_requesters(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_org_active_requesters(_p(spark, source_dir)["ticket_latest"])


def approx_daily_active_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_daily_active_authors(RawTables(spark, source_dir).ticket_audits)


def approx_ttfr_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_ttfr_quantiles(_p(spark, source_dir)["ticket_summary"])


def approx_top_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_components(_p(spark, source_dir)["ticket_component"])


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_clusters(_p(spark, source_dir)["org_account_mapping"])


def bad_csat_model(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return models.bad_csat_model(p["ticket_csat"], p["ticket"], p["ticket_metric"])


def component_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return models.component_classifier(p["ticket_latest"], p["ticket_component"])


def ticket_volume_forecast(spark: SparkSession, source_dir: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return models.ticket_volume_forecast(_p(spark, source_dir)["ticket_summary"], as_of)


def account_support_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return accounts.account_support_cost(p["org_account_mapping"], p["ticket_rows"], p["ticket_time_spent"], p["opportunity_fact"])


def new_account_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return accounts.new_account_coverage(p["crm_account_snapshot"], p.raw.crm_account_created, p["rep_account_map"])


def org_account_mapping_history(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return accounts.org_account_mapping_history(raw.organization_snapshots, raw.opportunity_snapshots, raw.org_account_overrides)


def ticket_sla_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return reports.ticket_sla_breaches(p["ticket_rows"], p["ticket_priority"], p["ticket_metric"], p.raw.sla_targets)


def csat_comment_themes(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return texts.csat_comment_themes(desk.ticket_csat(p["satisfaction_rating"], p["ticket_summary"]), p["ticket_component"])


def similar_solved_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return texts.similar_solved_tickets(_p(spark, source_dir)["ticket_latest"])


def ticket_handover_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    return support.ticket_handover_chains(RawTables(spark, source_dir).ticket_audits)


def closed_deal_support_history(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return support.closed_deal_support_history(
        p["opportunity_fact"], p["org_account_mapping"], p["ticket_rows"],
        desk.ticket_csat(p["satisfaction_rating"], p["ticket_summary"]))


def organization_support_load_forecast(spark: SparkSession, source_dir: str, month: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return support.organization_support_load_forecast(_p(spark, source_dir)["ticket_rows"], month)
