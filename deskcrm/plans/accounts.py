"""Reports per CRM account: support cost, coverage of new accounts and the history of the desk bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskcrm.functions.lookups import month_start
from deskcrm.plans.crm import CRM_ID_PREFIX

COVERAGE_ROLES = ["Rep", "Manager", "Account Manager", "EAM", "SE", "SE Manager"]
WON_STAGE = "Closed Won"


def account_support_cost(mapping: DataFrame, latest: DataFrame, time_spent: DataFrame,
                         opportunities: DataFrame) -> DataFrame:
    """Organizations, tickets and agent minutes per mapped account, against its won revenue.

    An account counts each ticket once, even if tied versions name several of its organizations.
    Tickets are therefore counted per *set* of organizations first. There are hardly more sets
    than organizations, so no single ticket is repeated for the accounts of a large organization.
    """
    pairs = mapping.select("org_id", "account_id").dropna().distinct()
    tickets = (latest.groupBy(F.col("id").alias("ticket_id"))
               .agg(F.array_sort(F.collect_set("organization_id")).alias("_orgs"))
               .join(time_spent, "ticket_id", "left"))
    per_set = tickets.groupBy("_orgs").agg(F.count(F.lit(1)).alias("tickets"), F.sum("time_spent").alias("minutes"))
    effort = (per_set.select("*", F.explode("_orgs").alias("org_id")).join(pairs, "org_id")
              .select("account_id", "_orgs", "tickets", "minutes").distinct()
              .groupBy("account_id").agg(F.sum("tickets").alias("tickets"), F.sum("minutes").alias("minutes")))
    won = (opportunities.filter(F.col("stagename") == F.lit(WON_STAGE))
           .groupBy("account_id").agg(F.sum("amount").alias("won")))
    rows = (pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("organizations"))
            .join(effort, "account_id", "left").join(won, "account_id", "left")
            .select("account_id", "organizations", F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
                    F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes_spent"),
                    F.coalesce("won", F.lit(0.0)).cast("double").alias("won_amount")))
    cost = F.when(F.col("won_amount") != 0, F.lit(1000.0) * F.col("minutes_spent") / F.col("won_amount"))
    return rows.withColumn("minutes_per_1000", cost)


def new_account_coverage(accounts: DataFrame, created: DataFrame, rep_map: DataFrame) -> DataFrame:
    """Live accounts per month of creation, and the share of them covered today in each role."""
    dated = (created.filter(F.col("createddate").isNotNull())
             .groupBy("id").agg(month_start(F.min("createddate")).alias("month")))
    new = accounts.select("id").join(dated, "id")
    months = (new.groupBy("month").agg(F.count(F.lit(1)).alias("new_accounts"))
              .select("month", F.explode(F.array(*map(F.lit, COVERAGE_ROLES))).alias("role"), "new_accounts"))
    people = rep_map.filter(F.col("user").isNotNull()).select(F.col("account_id").alias("id"), "role").distinct()
    covered = new.join(people, "id").groupBy("month", "role").agg(F.count(F.lit(1)).alias("covered"))
    n = F.coalesce("covered", F.lit(0)).cast("bigint")
    return months.join(covered, ["month", "role"], "left").select(
        "month", "role", "new_accounts", n.alias("covered"), (n / F.col("new_accounts")).alias("coverage"))


def org_account_mapping_history(organizations: DataFrame, opportunities: DataFrame,
                                overrides: DataFrame) -> DataFrame:
    """The organization-account bridge of every snapshot day, with the day each pairing began.

    Snapshot days are those with a copy of both tables; other days don't interrupt a pairing.
    Hand-kept override rows belong to every day. Runs of days are found on the distinct pairs
    of organization and account, at most one row per day each.
    """
    columns = ["account_name", "name", "opportunity_id", "org_name", "org_id", "account_id"]
    dates = [t.select("snapshot_date").distinct() for t in (organizations, opportunities)]
    calendar = dates[0].join(dates[1], "snapshot_date").agg(F.array_sort(F.collect_list("snapshot_date")).alias("_days"))
    days = calendar.select(F.posexplode("_days").alias("_day", "snapshot_date"))
    g = organizations.select("snapshot_date", F.col("customer_id").alias("_key"), F.col("name").alias("org_name"),
                             F.col("id").alias("org_id"))
    p = opportunities.select("snapshot_date", F.substring("id", 1, CRM_ID_PREFIX).alias("_key"), "account_name", "name",
                             F.col("id").alias("opportunity_id"), "account_id")
    matched = g.join(p, ["snapshot_date", "_key"]).select("snapshot_date", *columns)
    kept_by_hand = overrides.toDF(*columns).select(F.explode(calendar.scalar()).alias("snapshot_date"), *columns)
    bridge = matched.union(kept_by_hand).distinct()

    pair = ["org_id", "account_id"]
    pairs = bridge.filter(F.col("account_id").isNotNull()).select("snapshot_date", *pair).distinct().join(days, "snapshot_date")
    run = F.col("_day") - F.row_number().over(Window.partitionBy(*pair).orderBy("_day"))
    since = pairs.withColumn("_run", run).select(
        F.col("snapshot_date").alias("_date"), F.col("org_id").alias("_org"), F.col("account_id").alias("_account"),
        F.min("snapshot_date").over(Window.partitionBy(*pair, "_run")).alias("account_since"))
    same = ((F.col("snapshot_date") == F.col("_date")) & F.col("org_id").eqNullSafe(F.col("_org"))
            & (F.col("account_id") == F.col("_account")))
    return bridge.join(since, same, "left").select("snapshot_date", *columns, "account_since")
