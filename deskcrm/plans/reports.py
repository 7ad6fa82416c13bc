"""Operational reports and analytics over the desk and CRM products."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskcrm.functions.lookups import OPEN_STATUSES, month_start, share_pct, support_type
from deskcrm.plans.desk import CUSTOM_FIELDS, STATUS_FIELD, ticket_data
from deskcrm.operators.ordering import highest_before, position, with_next
from deskcrm.operators.sessions import gap_sessions
from deskcrm.operators.versions import latest_versions

MICROS_PER_HOUR = 3_600_000_000.0


def bundle_usage_histogram(bundle_usage_df: DataFrame) -> DataFrame:
    """Tickets per bundle-usage answer (NULL is an answer), most frequent first."""
    return (bundle_usage_df.groupBy("bundle_usage").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc()))


def ticket_fields_by_update(tickets: DataFrame, ids: Sequence[int] = (1,)) -> DataFrame:
    """Custom fields of chosen tickets, from the versions with the latest updated_at."""
    chosen = tickets.filter(F.col("id").isin(list(ids)))
    return ticket_data(chosen, order="updated_at").orderBy("ticket_id", "field_id")


def audit_duplicate_report(ticket_audits: DataFrame) -> DataFrame:
    """Audit ids present in more than one raw row: copies, exact copies, re-send span.

    Only the rows of repeated ids (a small share) are shuffled in full for the
    exact distinct-row counts; the first pass shuffles just (id, batched_at).
    """
    arrival = ["_sdc_batched_at", "_sdc_sequence"]
    repeated = (ticket_audits.groupBy("id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("_sdc_batched_at").alias("first_batched_at"),
                     F.max("_sdc_batched_at").alias("last_batched_at"))
                .filter(F.col("copies") > 1))
    rows = ticket_audits.join(repeated.select("id"), "id", "left_semi")
    distinct_rows = rows.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("_distinct"))
    content = [c for c in ticket_audits.columns if c not in arrival]
    distinct_content = (rows.select(*content).distinct().groupBy("id")
                        .agg(F.count(F.lit(1)).alias("_content")))
    return (repeated.join(distinct_rows, "id").join(distinct_content, "id")
            .select("id", "copies", (F.col("copies") - F.col("_distinct")).alias("exact_copies"),
                    "first_batched_at", "last_batched_at", (F.col("_content") > 1).alias("differs")))


def late_audit_report(ticket_audits: DataFrame) -> DataFrame:
    """Audits whose created_at lies below that of an audit that arrived strictly earlier."""
    audits = (ticket_audits.groupBy("id")
              .agg(F.min("ticket_id").alias("ticket_id"), F.min("created_at").alias("created_at"),
                   F.min("_sdc_batched_at").alias("arrival")))
    prior = highest_before(audits, "arrival", "created_at", "_prior")
    return audits.join(prior, "arrival").filter(F.col("_prior") > F.col("created_at")).select(
        "id", "ticket_id", "created_at", "arrival",
        ((F.unix_micros("arrival") - F.unix_micros("created_at")) / MICROS_PER_HOUR).alias("lag_hours"))


# Raw versioned tables: entity key and version column.
VERSIONED_TABLES = {
    "tickets": ("id", "_sdc_sequence"),
    "ticket_metrics": ("ticket_id", "_sdc_sequence"),
    "satisfaction_ratings": ("ticket_id", "_sdc_sequence"),
    "users": ("id", "_sdc_sequence"),
    "organizations": ("id", "_sdc_sequence"),
    "crm_accounts": ("id", "_sdc_batched_at"),
    "crm_opportunities": ("id", "_sdc_batched_at"),
    "crm_users": ("id", "_sdc_batched_at"),
    "crm_user_roles": ("id", "_sdc_batched_at"),
}


def version_ties(table: str, df: DataFrame, key: str, order: str) -> DataFrame:
    """Entities of one table whose newest versions are two or more distinct rows."""
    top = latest_versions(df, key, order=order, rn="_rn").drop("_rn").distinct()
    return (top.groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") >= 2)
            .select(F.lit(table).alias("table"), F.col(key).cast("string").alias("entity"), "versions"))


def version_tie_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [version_ties(name, tables[name], *VERSIONED_TABLES[name]) for name in VERSIONED_TABLES]
    return reduce(DataFrame.unionByName, parts)


# (source table, column, target table) references checked by the orphan report;
# the system author -1 is not a user.
REFERENCES = [
    ("ticket_audits", "ticket_id", "tickets"),
    ("ticket_metrics", "ticket_id", "tickets"),
    ("satisfaction_ratings", "ticket_id", "tickets"),
    ("tickets", "organization_id", "organizations"),
    ("users", "organization_id", "organizations"),
    ("tickets", "requester_id", "users"),
    ("tickets", "assignee_id", "users"),
    ("ticket_audits", "author_id", "users"),
]
SYSTEM_AUTHOR = -1


def orphan_check(source: DataFrame, column: str, target: DataFrame, name: str,
                 ignore: int | None = None) -> DataFrame:
    """Rows and distinct values of ``column`` that match no ``target.id``.

    Values are counted per value first (partial aggregation collapses a hot
    ticket), so the anti join sees each value once.
    """
    values = source.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    if ignore is not None:
        values = values.filter(F.col("v") != F.lit(ignore))
    per_value = values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    missing = per_value.join(target.select(F.col("id").alias("v")), "v", "left_anti")
    return missing.agg(
        F.lit(name).alias("check"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"))


def ticket_orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        orphan_check(tables[src], col, tables[tgt], f"{src}.{col}",
                     SYSTEM_AUTHOR if col == "author_id" else None)
        for src, col, tgt in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def organization_monthly_tickets(latest: DataFrame) -> DataFrame:
    solved = F.col("status").isin("solved", "closed")
    return (latest.groupBy("organization_id", month_start(F.col("created_at")).alias("month"))
            .agg(F.count_distinct("id").alias("tickets"),
                 F.count_distinct(F.when(solved, F.col("id"))).alias("solved")))


def lower_median(values: DataFrame, groups: Sequence[str], value: str, out: str) -> DataFrame:
    """Exact lower median per group: the value at position ceil(n/2) of the sorted non-NULL values.

    Values are first counted per (group, value), so repeated values collapse
    map-side and a large group is never gathered as a list; the running count
    then runs over the distinct values of each group only.
    """
    groups = list(groups)
    present = values.filter(F.col(value).isNotNull())
    hist = present.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(*groups)
    ordered = w.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.select(*groups, value, F.sum("_k").over(ordered).alias("_upto"),
                         F.sum("_k").over(w).alias("_n"))
    return (ranked.filter(F.col("_upto") >= F.ceil(F.col("_n") / 2))
            .groupBy(*groups).agg(F.min(value).alias(out)))


def ticket_type_monthly_response(ticket_df: DataFrame) -> DataFrame:
    """Per support type and month: tickets, tickets with a reply, lower median reply hours."""
    per_ticket = ticket_df.groupBy("id", "type").agg(
        F.max("ttfr_hours").alias("v"), month_start(F.min("created_at")).alias("month"))
    counts = per_ticket.groupBy("type", "month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("v").alias("with_reply"))
    median = lower_median(per_ticket, ["type", "month"], "v", "median_ttfr_hours")
    keys = [counts[k].eqNullSafe(median[k]) for k in ("type", "month")]
    return counts.join(median, keys, "left").select(
        counts["type"], counts["month"], "tickets", "with_reply", "median_ttfr_hours")


def reopen_rate_by_organization(ticket_df: DataFrame, metric: DataFrame) -> DataFrame:
    m = metric.select(F.col("ticket_id").alias("id"), "reopens")
    counted = (ticket_df.select("id", "organization_id", "organization").join(m, "id")
               .groupBy("organization_id", "organization")
               .agg(F.count_distinct("id").alias("tickets"),
                    F.count_distinct(F.when(F.col("reopens") > 0, F.col("id"))).alias("reopened")))
    return counted.withColumn("reopen_rate", F.col("reopened") / F.col("tickets"))


def time_spent_by_organization(time_spent: DataFrame, latest: DataFrame) -> DataFrame:
    orgs = latest.select(F.col("id").alias("ticket_id"), "organization_id").distinct()
    return (time_spent.join(orgs, "ticket_id").groupBy("organization_id")
            .agg(F.count_distinct("ticket_id").alias("tickets"),
                 F.sum("time_spent").cast("bigint").alias("minutes"))
            .withColumn("hours", F.col("minutes") / 60))


def _events_with_audits(change_event_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    a = audit_df.select(F.col("id").alias("audit_id"), "ticket_id", "created_at", "author_id")
    return change_event_df.join(a, "audit_id")


def ticket_field_change_counts(change_event_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    changed = change_event_df.filter(F.col("field_name").isNotNull())
    return (_events_with_audits(changed, audit_df)
            .groupBy("field_name", month_start(F.col("created_at")).alias("month"))
            .agg(F.count_distinct("audit_id", "event_id").alias("changes"),
                 F.count_distinct("ticket_id").alias("tickets")))


def ticket_status_history(change_event_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Each ticket's status changes in order of time (then event id), numbered from 1.

    Positions are running counts over range-partitioned rows, so a ticket with
    a large share of all changes is still numbered by many tasks.
    """
    changes = _events_with_audits(
        change_event_df.filter(F.col("field_name") == F.lit(STATUS_FIELD)), audit_df)
    rows = changes.select(
        "ticket_id", "audit_id", "event_id", F.col("created_at").alias("changed_at"), "author_id",
        F.col("previous_value").alias("from_status"), F.col("value").alias("to_status"))
    # One row per (ticket, audit, event): the smallest, should an audit's copies disagree.
    one = rows.groupBy("ticket_id", "audit_id", "event_id").agg(
        F.min(F.struct("changed_at", "author_id", "from_status", "to_status")).alias("_r"))
    flat = one.select("ticket_id", "audit_id", "event_id", "_r.*")
    numbered = position(flat, "ticket_id", ["changed_at", "event_id", "audit_id"], "seq")
    return numbered.select("ticket_id", "seq", "audit_id", "event_id", "changed_at", "author_id",
                           "from_status", "to_status")


def ticket_time_in_status(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Hours per ticket and status, each change lasting until the next one or ``as_of``."""
    end = F.lit(as_of).cast("timestamp")
    h = history.filter(F.col("changed_at") < end)
    spans = with_next(h, "ticket_id", "seq", ["changed_at"]).select(
        "ticket_id", F.col("to_status").alias("status"),
        ((F.unix_micros(F.coalesce("next_changed_at", end)) - F.unix_micros("changed_at"))
         / MICROS_PER_HOUR).alias("h"))
    return spans.groupBy("ticket_id", "status").agg(
        F.sum("h").alias("hours"), F.count(F.lit(1)).alias("entries"))


def daily_open_backlog(history: DataFrame) -> DataFrame:
    """Tickets open at the end of each day, tickets first seen and changes per day.

    Each change whose status is open adds +1 on its date and -1 on the date of
    the ticket's next change; a running sum over the (small) calendar gives the
    backlog. Nothing is expanded per ticket-day.
    """
    base = history.select("ticket_id", "seq", "changed_at", "to_status")
    h = with_next(base, "ticket_id", "seq", ["changed_at"]).select(
        "ticket_id", "seq", F.to_date("changed_at").alias("d"),
        F.to_date("next_changed_at").alias("next_d"),
        F.col("to_status").isin(*OPEN_STATUSES).alias("is_open"))
    opens = h.filter(F.col("is_open") & (F.col("next_d").isNull() | (F.col("next_d") > F.col("d"))))
    deltas = (opens.select(F.col("d").alias("date"), F.lit(1).alias("delta"))
              .unionByName(opens.filter(F.col("next_d").isNotNull())
                           .select(F.col("next_d").alias("date"), F.lit(-1).alias("delta"))))
    daily = (h.groupBy(F.col("d").alias("date"))
             .agg(F.count(F.lit(1)).alias("changes"),
                  F.sum(F.when(F.col("seq") == 1, 1).otherwise(0)).alias("opened")))
    bounds = h.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    delta_per_day = deltas.groupBy("date").agg(F.sum("delta").alias("delta"))
    days = calendar.join(delta_per_day, "date", "left").join(daily, "date", "left")
    running = F.sum(F.coalesce("delta", F.lit(0))).over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return days.select("date", running.cast("bigint").alias("open_tickets"),
                       F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
                       F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"))


# Custom fields shown side by side in the pivot, as (output column, field id).
PIVOT_FIELDS = ["priority", "component", "cause", "kafka_version", "java_version", "operating_system"]


def custom_field_pivot(ticket_data_df: DataFrame) -> DataFrame:
    has_text = F.col("value").isNotNull()

    def values(name: str, source: str = "value"):
        picked = F.when((F.col("field_id") == F.lit(CUSTOM_FIELDS[name])) & has_text, F.col(source))
        return F.array_sort(F.collect_set(picked)).alias(name)

    return ticket_data_df.groupBy("ticket_id").agg(
        *[values(n) for n in PIVOT_FIELDS], values("bundle_usage", "value_binary"),
        F.count_distinct("field_id").alias("fields"))


def critical_customer_open_tickets(ticket_df: DataFrame, organization_df: DataFrame,
                                   as_of: dt.date) -> DataFrame:
    critical = (organization_df.filter((F.col("critical_customer") == F.lit(True))
                                       & F.col("deleted_at").isNull())
                .select(F.col("id").alias("organization_id")).distinct())
    open_rows = ticket_df.filter(F.col("status").isin(*OPEN_STATUSES)).join(
        critical, "organization_id", "left_semi")
    return open_rows.select("id", "organization", "status", "priority", "component_group",
                            "created_at").distinct().withColumn(
        "age_days", F.date_diff(F.lit(as_of), F.to_date("created_at")).cast("int"))


def rep_account_coverage_counts(rep_map: DataFrame) -> DataFrame:
    return rep_map.groupBy("user", "role").agg(
        F.count_distinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("rows"))


def org_account_mapping_conflicts(mapping: DataFrame) -> DataFrame:
    pairs = mapping.filter(F.col("org_id").isNotNull() & F.col("account_id").isNotNull())
    return (pairs.groupBy("org_id")
            .agg(F.count_distinct("account_id").alias("accounts"),
                 F.array_sort(F.collect_set("account_id")).alias("account_ids"))
            .filter(F.col("accounts") >= 2))


def unmapped_live_organizations(organization_df: DataFrame, mapping: DataFrame,
                                latest: DataFrame) -> DataFrame:
    live = (organization_df.filter(F.col("deleted_at").isNull())
            .groupBy(F.col("id").alias("organization_id"))
            .agg(F.min(F.struct("name", "customer_id")).alias("_o")))
    mapped = mapping.filter(F.col("account_id").isNotNull()).select(
        F.col("org_id").alias("organization_id"))
    unmapped = live.join(mapped, "organization_id", "left_anti")
    tickets = latest.groupBy("organization_id").agg(F.count_distinct("id").alias("tickets"))
    return unmapped.join(tickets, "organization_id", "left").select(
        "organization_id", F.col("_o.name").alias("name"), F.col("_o.customer_id").alias("customer_id"),
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"))


def agent_csat_summary(rating: DataFrame, desk_user_df: DataFrame) -> DataFrame:
    counts = rating.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sum(F.when(F.col("score") == "good", 1).otherwise(0)).cast("bigint").alias("good"),
        F.sum(F.when(F.col("score") == "bad", 1).otherwise(0)).cast("bigint").alias("bad"))
    names = desk_user_df.select(F.col("id").alias("assignee_id"), F.col("name").alias("assignee")).distinct()
    return counts.join(names, "assignee_id", "left").select(
        "assignee_id", "assignee", "ratings", "good", "bad",
        share_pct(F.col("good"), F.col("bad")).alias("csat"))


def csat_by_component_group(csat: DataFrame, ticket_df: DataFrame) -> DataFrame:
    t = ticket_df.select("id", "component_group")
    return (csat.select("id", "created_at", "good", "bad").join(t, "id")
            .groupBy(month_start(F.col("created_at")).alias("month"), "component_group")
            .agg(F.count(F.lit(1)).alias("ratings"), F.sum("good").cast("bigint").alias("good"),
                 F.sum("bad").cast("bigint").alias("bad"))
            .withColumn("csat", share_pct(F.col("good"), F.col("bad"))))


def author_work_sessions(audit_df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each human author: audits no more than ``gap_minutes`` apart."""
    audits = audit_df.filter(F.col("author_id") != F.lit(SYSTEM_AUTHOR)).select(
        "id", "ticket_id", "created_at", "author_id").distinct()
    sessions = gap_sessions(audits, "author_id", "created_at", gap_minutes * 60, tie=["id", "ticket_id"])
    return sessions.groupBy("author_id", "session").agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("audits"), F.count_distinct("ticket_id").alias("tickets")).drop("session")


def ticket_sla_breaches(latest: DataFrame, priority: DataFrame, metric: DataFrame, targets: DataFrame) -> DataFrame:
    """Tickets whose first reply or resolution took longer than the sheet allows for their type and priority.

    A time or a target that is missing breaches nothing. Priorities must match the sheet's exactly.
    """
    rows = latest.select("id", "organization_id", support_type(F.col("recipient")).alias("type"))
    values = priority.filter(F.col("priority") != F.lit("")).select(F.col("ticket_id").alias("id"), "priority")
    times = metric.select(F.col("ticket_id").alias("id"), "ttfr", "ttr")
    late_reply = F.coalesce(F.col("ttfr") > F.col("first_reply_minutes"), F.lit(False))
    late_resolution = F.coalesce(F.col("ttr") > F.col("resolution_minutes"), F.lit(False))
    return (rows.join(values, "id").join(times, "id").join(targets.distinct(), ["type", "priority"])
            .select("id", "organization_id", "type", "priority", "ttfr", "ttr", "first_reply_minutes", "resolution_minutes",
                    late_reply.alias("late_reply"), late_resolution.alias("late_resolution"))
            .filter(F.col("late_reply") | F.col("late_resolution")).distinct())
