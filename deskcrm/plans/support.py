"""Reports on how support work moves and grows: handovers, support before deals close, expected tickets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskcrm.operators.nested import flatten_struct_array
from deskcrm.plans.desk import STATUS_FIELD

GROUP_FIELD = "group_id"


def ticket_handover_chains(ticket_audits: DataFrame) -> DataFrame:
    """The groups that each solved ticket went through before it was first solved, in order.

    Both kinds of changes come from one pass over the audits. A ticket's list is the result
    itself, so no more is gathered for a ticket than its own changes of group. Changes to no group
    (NULL or '') are left out, and copies of an audit add nothing.
    """
    changes = flatten_struct_array(
        ticket_audits, "events",
        fields={"event_id": "id", "field_name": "field_name", "value": "value", "previous_value": "previous_value"},
        keep={"audit_id": "id", "ticket_id": "ticket_id", "created_at": "created_at"})
    once = (changes.filter(F.col("field_name").isin(STATUS_FIELD, GROUP_FIELD))
            .groupBy("ticket_id", "audit_id", "event_id", "field_name")
            .agg(F.min(F.struct("created_at", "previous_value", "value")).alias("_c"))
            .select("ticket_id", "audit_id", "event_id", "field_name", "_c.*"))
    solved = (F.col("field_name") == F.lit(STATUS_FIELD)) & (F.col("value") == F.lit("solved"))
    moved = F.when(F.col("field_name") == F.lit(GROUP_FIELD),
                   F.struct("created_at", "event_id", "audit_id", "previous_value", "value"))
    tickets = (once.groupBy("ticket_id")
               .agg(F.min(F.when(solved, F.col("created_at"))).alias("solved_at"), F.array_sort(F.collect_list(moved)).alias("_moves"))
               .filter(F.col("solved_at").isNotNull())
               .withColumn("_moves", F.filter("_moves", lambda m: m["created_at"] < F.col("solved_at"))))
    held = F.concat(F.transform(F.slice("_moves", 1, 1), lambda m: m["previous_value"]), F.transform("_moves", lambda m: m["value"]))
    named = tickets.withColumn("_held", F.filter(held, lambda g: g.isNotNull() & (g != F.lit(""))))
    groups = F.filter("_held", lambda g, i: F.coalesce(F.get("_held", i - 1) != g, F.lit(True)))
    return named.select("ticket_id", "solved_at", groups.alias("groups")).withColumn(
        "handovers", F.greatest(F.size("groups") - 1, F.lit(0)))


CLOSED_STAGES = ("Closed Won", "Closed Lost")
DAYS_BEFORE_CLOSE = 90


def _before_close(closings: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """Distinct items (id, organization_id, created_at) of each closing's organizations in its window.

    ``closings`` has a row for each account, close date and organization. Items are counted per set
    of their organizations and days first. Nearly all have one of each, so there are hardly more sets
    than days of organizations, and an item with several still counts once.
    """
    days = F.collect_set(F.struct("organization_id", F.to_date("created_at").alias("day")))
    sets = items.groupBy("id").agg(F.array_sort(days).alias("_set")).groupBy("_set").agg(F.count(F.lit(1)).alias("_n"))
    windows = closings.select("*", F.explode(F.sequence(
        F.date_sub("closedate", DAYS_BEFORE_CLOSE), F.date_sub("closedate", 1))).alias("day"))
    return (windows.join(sets.select("_set", "_n", F.inline("_set")), ["organization_id", "day"])
            .select("account_id", "closedate", "_set", "_n").distinct()
            .groupBy("account_id", "closedate").agg(F.sum("_n").alias(name)))


def closed_deal_support_history(deals: DataFrame, mapping: DataFrame, latest: DataFrame, csat: DataFrame) -> DataFrame:
    """Tickets and bad ratings of each closed deal's organizations in the DAYS_BEFORE_CLOSE days before it closed.

    Deals of one account that closed on one day share their counts, which are worked out once.
    """
    closed = deals.filter(F.col("stagename").isin(*CLOSED_STAGES))
    pairs = mapping.select("account_id", F.col("org_id").alias("organization_id")).dropna().distinct()
    key = ["account_id", "closedate"]
    closings = closed.select(*key).distinct().join(pairs, "account_id")
    bad = csat.filter(F.col("bad") == 1)
    rows = closed.join(pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("organizations")), "account_id", "left")
    for items, name in ((latest, "tickets"), (bad, "bad_ratings")):
        rows = rows.join(_before_close(closings, items.select("id", "organization_id", "created_at"), name), key, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("organizations", "tickets", "bad_ratings")]
    return rows.select(F.col("id").alias("opportunity_id"), "account_id", "account_name", "stagename", "closedate", *counts)


PAST_MONTHS = 12
SHORT_MEAN, LONG_MEAN = 3, 12


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def organization_support_load_forecast(latest: DataFrame, month: dt.date) -> DataFrame:
    """Tickets expected of each organization in ``month`` and, to judge by, in each of the PAST_MONTHS before.

    An organization's mean over a short and a long time are mixed. The share of the short one is the
    one that would have served best, over all organizations, in the twelve months before the
    month forecast. Only tickets created before that month are used for it. An organization's
    history is one row with at most one entry a month.
    """
    last = month.year * 12 + month.month
    counted = (latest.filter(F.to_date("created_at") < F.lit(month)).groupBy("organization_id", _month_number(F.col("created_at")).alias("m"))
               .agg(F.count_distinct("id").alias("n")))
    history = counted.groupBy("organization_id").agg(F.collect_list(F.struct("m", "n")).alias("_past"), F.min("m").alias("_first"))
    targets = F.sequence(F.greatest(F.col("_first") + 1, F.lit(last - 2 * PAST_MONTHS)), F.lit(last))

    def tickets(back: int, until: int) -> Column:
        """Tickets from ``back`` to ``until`` months before the target."""
        within = F.filter("_past", lambda p: p["m"].between(F.col("_t") - back, F.col("_t") - until))
        return F.aggregate(within, F.lit(0).cast("bigint"), lambda total, p: total + p["n"])

    panel = history.select("*", F.explode(targets).alias("_t")).select(
        "organization_id", "_t", tickets(0, 0).alias("actual"), (tickets(SHORT_MEAN, 1) / F.lit(SHORT_MEAN)).alias("_short"),
        (tickets(LONG_MEAN, 1) / F.least(F.lit(LONG_MEAN), F.col("_t") - F.col("_first"))).alias("_long"))
    apart = F.col("_short") - F.col("_long")
    fits = panel.groupBy("_t").agg(F.sum(apart * (F.col("actual") - F.col("_long"))).alias("_along"), F.sum(apart * apart).alias("_square"))
    earlier = Window.orderBy("_t").rangeBetween(-PAST_MONTHS, -1)  # over one row a month
    best = F.try_divide(F.sum("_along").over(earlier), F.sum("_square").over(earlier))
    shares = fits.select("_t", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(best, F.lit(1.0)))).alias("_share"))
    return (panel.filter(F.col("_t") >= last - PAST_MONTHS).join(F.broadcast(shares), "_t")
            .select(F.add_months(F.lit(month), F.col("_t") - last).alias("month"), "organization_id",
                    (F.col("_share") * F.col("_short") + (1 - F.col("_share")) * F.col("_long")).alias("expected"),
                    F.when(F.col("_t") < last, F.col("actual")).alias("actual")))
