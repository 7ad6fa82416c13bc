"""CRM snapshots and the products bridging the support desk and the CRM."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcrm.functions.lookups import renewal_risk
from deskcrm.operators.versions import snapshot

# Manager role of company-wide managers, who are not counted as account coverage.
COMPANYWIDE_ROLE = "Companywide"
# Manager roles that manage sales engineers contain this text (case-sensitive).
SE_MANAGER_PATTERN = "%SE%"
# Length of the record part of an 18-character CRM id.
CRM_ID_PREFIX = 15

ACCOUNT_COLUMNS = [
    "id", "name", "ownerid", "sales_engineer_se__c", "eam_owner__c", "account_manager_c",
    "technical_account_manager__c", "renewal_risk_status__c", "subscription_tier__c", "industry",
    "uses_our_ip__c", "isdeleted", "systemmodstamp", "_sdc_batched_at",
]


def account_snapshot(crm_accounts: DataFrame, deleted: str = "before") -> DataFrame:
    """Current live account per id; ``deleted="after"`` drops ids whose newest rows are deleted."""
    return snapshot(crm_accounts, live_only=True, deleted=deleted).select(*ACCOUNT_COLUMNS)


def opportunity_snapshot(crm_opportunities: DataFrame) -> DataFrame:
    return snapshot(crm_opportunities, live_only=True).select(
        "id", "name", "accountid", "stagename", "amount", "closedate", "isdeleted", "_sdc_batched_at")


def user_snapshot(crm_users: DataFrame) -> DataFrame:
    return snapshot(crm_users).select(
        "id", "name", "firstname", "lastname", "email", "userroleid", "isactive",
        "lastmodifieddate", "_sdc_batched_at")


def user_role_snapshot(crm_user_roles: DataFrame) -> DataFrame:
    return snapshot(crm_user_roles).select("id", "name", "parentroleid", "_sdc_batched_at")


def opportunity_fact(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Live opportunities with the name of their current account (NULL when unknown)."""
    a = accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"))
    o = opportunities.select("id", "name", "stagename", "amount", "closedate",
                             F.col("accountid").alias("account_id"))
    return o.join(a, "account_id", "left").select(
        "id", "name", "stagename", "amount", "closedate", "account_id", "account_name")


def org_account_mapping(organization_df: DataFrame, opportunity_fact_df: DataFrame,
                        overrides: DataFrame) -> DataFrame:
    """Organization ↔ account bridge: customer id = opportunity id prefix, plus override rows.

    The join key is a computed 15-character prefix, still an equi-join. Override
    rows are appended by position; NULLs compare equal in the final DISTINCT.
    """
    g = organization_df.select(F.col("customer_id").alias("_key"), F.col("name").alias("org_name"),
                               F.col("id").alias("org_id"))
    p = opportunity_fact_df.select(
        F.substring("id", 1, CRM_ID_PREFIX).alias("_key"), "account_name", "name",
        F.col("id").alias("opportunity_id"), "account_id")
    matched = g.join(p, "_key").select(
        "account_name", "name", "opportunity_id", "org_name", "org_id", "account_id")
    return matched.union(overrides.select(*[F.col(c) for c in overrides.columns[:6]])).distinct()


def rep_account_map(accounts: DataFrame, users: DataFrame, roles: DataFrame,
                    role_mappings: DataFrame) -> DataFrame:
    """Who covers which account, in six coverage roles.

    The owner ("Rep") rows keep copies; the other five sets are deduplicated each
    on their own; nothing dedups across sets, and the union is by position.
    Users, roles and the role mapping are small dimension tables, joined by key.
    """
    u = users.select(F.col("id").alias("_uid"), F.col("name").alias("_uname"),
                     F.col("firstname").alias("_first"), F.col("lastname").alias("_last"),
                     F.col("userroleid").alias("_roleid"))
    r = roles.select(F.col("id").alias("_roleid"), F.col("name").alias("_role"))
    mgr = users.select(F.col("id").alias("manager_id"), F.col("firstname").alias("_mfirst"),
                       F.col("lastname").alias("_mlast"))
    m = role_mappings.select(F.col("role").alias("_role"), "manager", "manager_id", "manager_role")
    a = accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"),
                        "ownerid", "account_manager_c", "eam_owner__c", "sales_engineer_se__c")

    def person(user_col: str, how: str) -> DataFrame:
        base = a if how == "inner" else a.filter(F.col(user_col).isNotNull())
        joined = base.join(u, base[user_col] == u["_uid"], how)
        return joined.join(r, "_roleid", how)

    def row(user, first, last, label, owner_role, df):
        return df.select(user.alias("user"), first.alias("first_name"), last.alias("last_name"),
                         F.lit(label).alias("role"), owner_role.alias("owner_role"),
                         "account_id", "account_name")

    def managers(df: DataFrame, label: str, se_only: bool) -> DataFrame:
        cond = F.col("manager_role") != F.lit(COMPANYWIDE_ROLE)
        if se_only:
            cond = cond & F.col("manager").isNotNull() & F.col("manager_role").like(SE_MANAGER_PATTERN)
        joined = df.join(m, "_role").filter(cond).join(mgr, "manager_id", "left")
        return row(F.col("manager"), F.col("_mfirst"), F.col("_mlast"), label,
                   F.col("manager_role"), joined).distinct()

    def cols():
        return F.col("_uname"), F.col("_first"), F.col("_last")

    owners = person("ownerid", "inner")
    se = person("sales_engineer_se__c", "left")
    sets = [
        row(*cols(), "Rep", F.col("_role"), owners),
        managers(owners, "Manager", se_only=False),
        row(*cols(), "Account Manager", F.col("_role"), person("account_manager_c", "left")).distinct(),
        row(*cols(), "EAM", F.col("_role"), person("eam_owner__c", "left")).distinct(),
        row(*cols(), "SE", F.col("_role"), se).distinct(),
        managers(se, "SE Manager", se_only=True),
    ]
    return reduce(DataFrame.union, sets)


def rep_organization_mapping(rep_map: DataFrame, users: DataFrame, mapping: DataFrame) -> DataFrame:
    """Reps (with the e-mail of every CRM user of that exact name) per mapped organization."""
    emails = users.select(F.col("name").alias("user"), "email")
    reps = rep_map.join(emails, "user", "left")
    m = mapping.select("account_id", F.col("org_id").alias("organization_id"),
                       F.col("org_name").alias("organization_name"))
    return reps.join(m, "account_id", "left").select(
        "user", "first_name", "last_name", "email", "role", "owner_role", "organization_id",
        "organization_name").distinct()


def organization_metrics(organization_df: DataFrame, ticket_df: DataFrame, csat: DataFrame,
                         mapping: DataFrame, accounts: DataFrame, users: DataFrame,
                         as_of: dt.date) -> DataFrame:
    """Per live organization × mapped account: risk label, owners and recent activity.

    The ticket counts depend only on the organization id, so tickets and bad
    ratings are aggregated per organization *before* meeting the bridge and the
    account (skew-safe partial aggregation), instead of counting distinct ids
    over the ticket × rating × account fan-out.
    """
    recent = F.lit(as_of - dt.timedelta(days=90))
    t = ticket_df.select("id", "organization_id", "created_at")
    per_org = t.groupBy("organization_id").agg(
        F.count_distinct(F.when(F.to_date("created_at") >= recent, F.col("id"))).alias("tickets_l90d"),
        F.to_date(F.max("created_at")).alias("last_ticket_submitted"))
    bad_ids = csat.filter((F.col("bad") == 1) & (F.to_date("created_at") >= recent)).select("id").distinct()
    bad_per_org = (t.select("id", "organization_id").distinct().join(bad_ids, "id")
                   .groupBy("organization_id").agg(F.count(F.lit(1)).alias("bad_csat_l90d")))
    o = organization_df.filter(F.col("deleted_at").isNull()).select(
        F.col("name").alias("organization"), F.col("id").alias("organization_id"), "effective_date",
        "organization_type", "subscription_type", "renewal_date")
    m = mapping.select(F.col("org_id").alias("organization_id"), "account_id")
    a = accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account"),
                        F.col("technical_account_manager__c").alias("tam"), "renewal_risk_status__c",
                        F.col("uses_our_ip__c").alias("use_ip"),
                        F.col("subscription_tier__c").alias("subscription_tier"),
                        "sales_engineer_se__c", "account_manager_c", F.col("id").alias("crm_account_id"))
    se = users.select(F.col("id").alias("sales_engineer_se__c"), F.col("name").alias("SE"))
    cam = users.select(F.col("id").alias("account_manager_c"), F.col("name").alias("CAM"))
    joined = (o.join(m, "organization_id", "left")
              .join(a, "account_id", "left")
              .join(se, "sales_engineer_se__c", "left")
              .join(cam, "account_manager_c", "left")
              .filter(~(F.col("effective_date").isNull() & F.col("renewal_date").isNull()
                        & F.col("renewal_risk_status__c").isNull())))
    keys = ["organization", "organization_id", "effective_date", "organization_type",
            "subscription_type", "renewal_date", "crm_account_id", "account", "tam", "renewal_risk",
            "use_ip", "subscription_tier", "SE", "CAM"]
    grouped = joined.select(*[renewal_risk(F.col("renewal_risk_status__c")).alias(k)
                              if k == "renewal_risk" else F.col(k) for k in keys]).distinct()
    out = (grouped.join(per_org, "organization_id", "left")
           .join(bad_per_org, "organization_id", "left"))
    return out.select(
        *keys,
        F.coalesce("tickets_l90d", F.lit(0)).cast("bigint").alias("tickets_l90d"),
        F.coalesce("bad_csat_l90d", F.lit(0)).cast("bigint").alias("bad_csat_l90d"),
        "last_ticket_submitted",
    ).orderBy(F.col("renewal_date").desc_nulls_last())
