"""Support-desk products: audits, custom fields, dimensions, the ticket fact and CSAT.

Each function takes the DataFrames it reads and returns one DataFrame; only
``change_event`` and the trends run an action. Semantics follow the versioned raw extracts: "latest" keeps every row
tied at the highest ``_sdc_sequence``, and DISTINCT removes only exact copies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcrm.functions.lookups import component_group, support_type
from deskcrm.operators.joins import BROADCAST_LIMIT_BYTES, broadcast_if_small, planned_size, written
from deskcrm.operators.nested import flatten_struct_array
from deskcrm.operators.versions import latest_versions

# Custom field ids of the desk's ticket form, by product name.
CUSTOM_FIELDS = {
    "priority": 33471847,
    "component": 33020448,
    "cause": 47641647,
    "kafka_version": 24843497,
    "java_version": 26235617,
    "operating_system": 26235607,
    "bundle_usage": 360000036206,
}
# Audit change events name custom fields by their id as text.
TIME_SPENT_FIELD = "34347708"
PRIORITY_FIELD = "33471847"
STATUS_FIELD = "status"

# Organization the desk leaves out of satisfaction reporting.
EXCLUDED_ORGANIZATION = 360023063623
EXCLUDED_SUPPORT_TYPE = "cloud-professional"

# Longer lists of events are made distinct by a shuffle: within a row, each element is compared with all others.
LONG_LIST = 200

TREND_START = dt.date(2018, 1, 1)


def _since(audits: DataFrame, mark) -> DataFrame:
    """Audits created strictly after the watermark; every audit when there is none."""
    if mark is None:
        return audits
    mark_col = mark if isinstance(mark, Column) else F.lit(mark).cast("timestamp")
    return audits.filter(F.col("created_at") > mark_col)


def audit(ticket_audits: DataFrame, mark=None) -> DataFrame:
    """Distinct audit headers (id, ticket_id, created_at, author_id) newer than ``mark``."""
    return _since(ticket_audits, mark).select("id", "ticket_id", "created_at", "author_id").distinct()


def audit_events(ticket_audits: DataFrame, mark=None, distinct: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Every flattened audit event newer than ``mark``, copies included; ``distinct`` drops those within an audit's row.

    ``keep`` names further columns of the audit that its events carry.
    """
    return flatten_struct_array(
        _since(ticket_audits, mark), "events",
        fields={"event_id": "id", "field_name": "field_name", "value": "value",
                "previous_value": "previous_value"},
        keep={"audit_id": "id", **{c: c for c in keep}}, distinct=distinct,
    )


def change_event(ticket_audits: DataFrame, mark=None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct flattened audit event newer than ``mark``, with the audit's columns ``keep``.

    Copies and re-sends of an audit repeat the same events, so the DISTINCT
    removes them; values stay byte for byte. Equal events have the same audit id, so
    only audits whose id repeats are shuffled with their long texts, and those with
    long lists. The repeated ids are found first, in a job of their own.
    """
    audits = _since(ticket_audits, mark)
    repeated = written(audits.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("id"), "repeated-audits")
    if planned_size(repeated) > BROADCAST_LIMIT_BYTES:
        return audit_events(audits, keep=keep).distinct()
    marked = audits.join(F.broadcast(repeated.withColumn("_repeated", F.lit(True))), "id", "left")
    shuffled = F.col("_repeated").isNotNull() | F.col("id").isNull() | (F.size("events.id") > LONG_LIST)
    return audit_events(marked.filter(~shuffled), distinct=True, keep=keep).unionByName(
        audit_events(marked.filter(shuffled), keep=keep).distinct())


# Raw columns that the ticket fact uses.
TICKET_COLUMNS = ["id", "organization_id", "assignee_id", "recipient", "status", "subject", "created_at",
                  "updated_at", "_sdc_sequence"]


def ticket_latest(tickets: DataFrame) -> DataFrame:
    """All raw columns of each ticket's newest versions, tied versions kept, copies removed."""
    return latest_versions(tickets, "id").drop("rn").distinct()


def ticket_data(tickets: DataFrame, order: str = "_sdc_sequence") -> DataFrame:
    """Custom field values of each ticket's newest version that has any fields.

    Versions without fields are skipped before ranking, so an empty newest
    version exposes the latest one that has fields. Ranking whole rows first and
    flattening only the winners keeps the shuffle to one row per version.
    """
    with_fields = tickets.filter(F.size("custom_fields") > 0)
    latest = latest_versions(with_fields, "id", order=order)
    fields = latest.select(
        F.col("id").alias("ticket_id"), "updated_at", "rn", F.inline("custom_fields"))
    return fields.select(
        "ticket_id", F.col("id").alias("field_id"), "value",
        F.col("value__bo").alias("value_binary"), "updated_at", "rn",
    ).distinct()


def custom_field(ticket_data_df: DataFrame, name: str, field_id: int | None = None,
                 source: str = "value") -> DataFrame:
    """Distinct (ticket_id, value) of one custom field, rows with a NULL text value left out.

    ``source="value_binary"`` returns the boolean variant; the NULL filter stays on
    the text value.
    """
    fid = CUSTOM_FIELDS[name] if field_id is None else field_id
    return (ticket_data_df
            .filter((F.col("field_id") == F.lit(fid)) & F.col("value").isNotNull())
            .select("ticket_id", F.col(source).alias(name))
            .distinct())


def bundle_usage(ticket_data_df: DataFrame) -> DataFrame:
    return custom_field(ticket_data_df, "bundle_usage", source="value_binary")


def _events_with_ticket(change_event_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Events with their audit's ticket; the audit side is reduced to distinct (id, ticket_id)."""
    tickets = audit_df.select(F.col("id").alias("audit_id"), "ticket_id").distinct()
    return change_event_df.join(tickets, "audit_id")


def ticket_time_spent(change_event_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Largest minutes-spent value per ticket; a non-integer value fails the job (ANSI cast)."""
    spent = change_event_df.filter(
        (F.col("field_name") == F.lit(TIME_SPENT_FIELD)) & (F.col("value") != F.lit("")))
    return (_events_with_ticket(spent, audit_df)
            .groupBy("ticket_id")
            .agg(F.max(F.col("value").cast("bigint")).alias("time_spent")))


def ticket_initial_priority(change_event_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Priority before each ticket's first priority change (smallest event id).

    The first event is found per ticket, then every change event carrying that
    event id contributes its previous value.
    """
    changes = change_event_df.filter(
        (F.col("field_name") == F.lit(PRIORITY_FIELD))
        & F.col("previous_value").isNotNull() & (F.col("previous_value") != F.lit("")))
    first = (_events_with_ticket(changes, audit_df)
             .groupBy("ticket_id").agg(F.min("event_id").alias("event_id")))
    # Only (event_id, previous_value) pairs are needed, so the events side is
    # deduplicated on those two columns alone; comment bodies are never shuffled.
    previous = change_event_df.select("event_id", "previous_value").distinct()
    return (first.join(previous, "event_id")
            .select("ticket_id", F.col("previous_value").alias("initial_priority"))
            .distinct())


def ticket_audit_facts(change_event_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """``time_spent`` and ``initial_priority`` of each ticket that has any, as the two products above give them.

    Both come from one pass over the events of the two fields; a second one finds the previous values of
    the first priority changes. Copies of events change neither, so the events need not be distinct.
    """
    spent = (F.col("field_name") == F.lit(TIME_SPENT_FIELD)) & (F.col("value") != F.lit(""))
    priority = (F.col("field_name") == F.lit(PRIORITY_FIELD)) & (F.col("previous_value") != F.lit(""))
    per_ticket = (_events_with_ticket(change_event_df.filter(spent | priority), audit_df)
                  .groupBy("ticket_id")
                  .agg(F.max(F.when(spent, F.col("value").cast("bigint"))).alias("time_spent"),
                       F.min(F.when(priority, F.col("event_id"))).alias("event_id")))
    previous = change_event_df.select("event_id", F.col("previous_value").alias("initial_priority"))
    return per_ticket.join(previous, "event_id", "left").select("ticket_id", "time_spent", "initial_priority").distinct()


def desk_user(users: DataFrame) -> DataFrame:
    return latest_versions(users, "id").select(
        "id", "name", "created_at", "updated_at", "email", "role", "organization_id",
        F.col("default_group_id").alias("group_id"), "time_zone", "suspended", "rn",
    ).distinct()


def ticket_metric(ticket_metrics: DataFrame) -> DataFrame:
    return latest_versions(ticket_metrics, "ticket_id").select(
        "ticket_id", "created_at", "solved_at",
        F.col("reply_time_in_minutes.calendar").alias("ttfr"),
        F.col("full_resolution_time_in_minutes.calendar").alias("ttr"),
        "reopens", "replies",
        F.col("requester_wait_time_in_minutes.calendar").alias("requester_wait_time"),
        F.col("agent_wait_time_in_minutes.calendar").alias("agent_wait_time"),
        "rn",
    ).distinct()


def _iso_date(text: Column) -> Column:
    """First ten characters of an ISO date-time string as a DATE; NULL stays NULL."""
    return F.substring(text, 1, 10).cast("date")


def organization(organizations: DataFrame) -> DataFrame:
    f = "organization_fields"
    return latest_versions(organizations, "id").select(
        "id", "name",
        F.col(f"{f}.subscription_type").alias("subscription_type"),
        F.col(f"{f}.organization_type").alias("organization_type"),
        F.col(f"{f}.technical_account_manager").alias("tam"),
        F.col(f"{f}.timezone").alias("timezone"),
        F.col(f"{f}.systems_engineer").alias("systems_engineer"),
        F.col(f"{f}.region").alias("region"),
        F.col(f"{f}.customer_id").alias("customer_id"),
        F.col(f"{f}.critical_customer").alias("critical_customer"),
        _iso_date(F.col(f"{f}.effective_date")).alias("effective_date"),
        _iso_date(F.col(f"{f}.renewal_date")).alias("renewal_date"),
        "created_at", "deleted_at", "details", "notes", "rn",
    ).distinct()


def satisfaction_rating(satisfaction_ratings: DataFrame) -> DataFrame:
    """Newest rating per *ticket*: an older rating of the same ticket disappears."""
    return latest_versions(satisfaction_ratings, "ticket_id").select(
        "id", "assignee_id", "group_id", "requester_id", "ticket_id", "score", "reason",
        "comment", "created_at", "updated_at", "rn",
    ).distinct()


# Custom fields that become columns of the ticket fact, with the column of
# ticket_data each one takes its values from.
FACT_FIELDS = [("priority", "value"), ("component", "value"), ("cause", "value"),
               ("kafka_version", "value"), ("bundle_usage", "value_binary")]


def ticket_fields(ticket_data_df: DataFrame, fields=tuple(FACT_FIELDS)) -> DataFrame:
    """Per ticket, the distinct values of each fact field as an array (empty when none).

    Values are wrapped in a struct so that a NULL boolean answer whose text is
    present counts as a value, exactly as in the single-field products. The
    aggregation runs on ticket_data's partitioning by ticket, so it adds no
    shuffle, and every field comes from one pass instead of one join each.
    """
    def values(name: str, source: str):
        match = (F.col("field_id") == F.lit(CUSTOM_FIELDS[name])) & F.col("value").isNotNull()
        return F.collect_set(F.when(match, F.struct(F.col(source).alias("v")))).alias(name)

    return ticket_data_df.groupBy("ticket_id").agg(*[values(n, src) for n, src in fields])


def ticket(latest: DataFrame, organization_df: DataFrame, desk_user_df: DataFrame,
           ticket_data_df: DataFrame, metric: DataFrame, audit_facts: DataFrame) -> DataFrame:
    """Wide ticket fact: latest ticket rows left-joined to every ticket dimension.

    Every combination of tied dimension values is a row, exactly as a chain of
    left joins gives, and exact copies are removed. The per-ticket inputs are
    all partitioned by ticket id, so they join without further shuffles; the
    custom fields come from one aggregated pass over ticket_data and are
    expanded with ``explode_outer`` (an empty list gives one row with NULL).
    Organization and assignee names are broadcast when their planned size is
    small; otherwise the joins shuffle and adaptive execution splits the hot
    organization's partition.
    """
    t = latest.select("id", "organization_id", "assignee_id", "recipient", "status", "subject",
                      "created_at", "updated_at")

    def by_ticket(df: DataFrame, *cols: str) -> DataFrame:
        return df.select(F.col("ticket_id").alias("id"), *cols)

    fields = by_ticket(ticket_fields(ticket_data_df), *[n for n, _ in FACT_FIELDS])
    joined = (t.join(fields, "id", "left")
              .join(by_ticket(audit_facts, "initial_priority", "time_spent"), "id", "left")
              .join(by_ticket(metric, "ttfr", "ttr", "solved_at", "agent_wait_time",
                              "requester_wait_time"), "id", "left"))
    for name, _ in FACT_FIELDS:
        joined = joined.withColumn(name, F.explode_outer(F.coalesce(name, F.array()))).withColumn(
            name, F.col(f"{name}.v"))
    orgs = broadcast_if_small(organization_df.select(F.col("id").alias("organization_id"),
                                                     F.col("name").alias("organization")).distinct())
    users = broadcast_if_small(desk_user_df.select(F.col("id").alias("assignee_id"),
                                                   F.col("name").alias("assignee")).distinct())
    joined = joined.join(orgs, "organization_id", "left").join(users, "assignee_id", "left")
    return joined.select(
        "id", F.col("id").alias("id2"), "organization", "organization_id", "assignee",
        "created_at", "updated_at", support_type(F.col("recipient")).alias("type"), "status",
        "subject", "priority",
        F.coalesce("initial_priority", "priority").alias("initial_priority"),
        "component", component_group(F.col("component")).alias("component_group"),
        "time_spent", "cause", "kafka_version", "bundle_usage", "ttfr",
        (F.col("ttfr") / 60).alias("ttfr_hours"), (F.col("ttr") / 60).alias("ttr_hours"),
        "ttr", "solved_at", "agent_wait_time", "requester_wait_time",
    ).distinct()


def ticket_summary(latest: DataFrame, organization_df: DataFrame, metric: DataFrame) -> DataFrame:
    """What counts per ticket, type or organization need of a ticket, without its audits and custom fields."""
    orgs = organization_df.select(F.col("id").alias("organization_id"), F.col("name").alias("organization")).distinct()
    replies = metric.select(F.col("ticket_id").alias("id"), (F.col("ttfr") / 60).alias("ttfr_hours"))
    rows = latest.select("id", "organization_id", "created_at", support_type(F.col("recipient")).alias("type"))
    return rows.join(replies, "id", "left").join(broadcast_if_small(orgs), "organization_id", "left").distinct()


def ticket_csat(rating: DataFrame, ticket_df: DataFrame) -> DataFrame:
    """Ratings joined to every matching ticket row, with 0/1 flags per score."""
    t = ticket_df.select(F.col("id").alias("ticket_id"), "type", "organization", "organization_id")
    joined = rating.join(t, "ticket_id").filter(
        (F.col("type") != F.lit(EXCLUDED_SUPPORT_TYPE))
        & (F.col("organization_id") != F.lit(EXCLUDED_ORGANIZATION)))

    def flag(score: str) -> Column:
        return F.when(F.col("score") == F.lit(score), 1).otherwise(0).alias(score)

    return joined.select(
        F.col("ticket_id").alias("id"), "type", "organization", "organization_id", "score",
        flag("bad"), flag("good"), flag("offered"), "comment", "reason", "updated_at", "created_at")


def csat_trend(ticket_csat_df: DataFrame, as_of: dt.date, start: dt.date = TREND_START,
               by_type: bool = False) -> DataFrame:
    """Daily trailing 90- and 30-day good/bad counts and share good, start .. as_of - 1.

    A day appears when any rating (of any score) is dated in its 30-day window.
    With ``by_type`` the trend is computed separately per support type.
    """
    from deskcrm.functions.lookups import share_pct
    from deskcrm.operators.trailing import trailing_daily_sums

    groups = ["type"] if by_type else []
    dated = ticket_csat_df.select(*groups, F.to_date("created_at").alias("day"), "good", "bad")
    sums = trailing_daily_sums(dated, "day", ["good", "bad"], {"l90d": 90, "l30d": 30},
                               start, as_of - dt.timedelta(days=1), presence_window="l30d",
                               groups=groups)
    return sums.select(
        *groups, "date",
        F.col("good_l90d").cast("bigint").alias("good_l90d"),
        F.col("bad_l90d").cast("bigint").alias("bad_l90d"),
        share_pct(F.col("good_l90d"), F.col("bad_l90d")).alias("csat_l90d"),
        F.col("good_l30d").cast("bigint").alias("good_l30d"),
        F.col("bad_l30d").cast("bigint").alias("bad_l30d"),
        share_pct(F.col("good_l30d"), F.col("bad_l30d")).alias("csat_l30d"),
    )
