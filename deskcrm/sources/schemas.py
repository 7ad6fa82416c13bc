"""Declared schemas of the raw extracts, one DDL string per table.

The replication tool lands these tables; declaring them lets every job read with
a fixed schema (no inference over 100 TB of files) and lets validation fail a
file whose columns drifted.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

CALENDAR_TIME = "struct<calendar: bigint, business: bigint>"

DDL = {
    "ticket_audits": (
        "id bigint, ticket_id bigint, created_at timestamp, author_id bigint, via string, "
        "events array<struct<id: bigint, type: string, field_name: string, value: string, "
        "previous_value: string>>, _sdc_batched_at timestamp, _sdc_sequence bigint"
    ),
    "tickets": (
        "id bigint, organization_id bigint, requester_id bigint, assignee_id bigint, group_id bigint, "
        "recipient string, status string, priority string, subject string, description string, "
        "via string, tags array<string>, "
        "custom_fields array<struct<id: bigint, value: string, value__bo: boolean>>, "
        "created_at timestamp, updated_at timestamp, _sdc_sequence bigint, _sdc_batched_at timestamp"
    ),
    "ticket_metrics": (
        "id bigint, ticket_id bigint, created_at timestamp, updated_at timestamp, solved_at timestamp, "
        f"reply_time_in_minutes {CALENDAR_TIME}, first_resolution_time_in_minutes {CALENDAR_TIME}, "
        f"full_resolution_time_in_minutes {CALENDAR_TIME}, requester_wait_time_in_minutes {CALENDAR_TIME}, "
        f"agent_wait_time_in_minutes {CALENDAR_TIME}, reopens bigint, replies bigint, _sdc_sequence bigint"
    ),
    "satisfaction_ratings": (
        "id bigint, assignee_id bigint, group_id bigint, requester_id bigint, ticket_id bigint, "
        "score string, reason string, comment string, created_at timestamp, updated_at timestamp, "
        "_sdc_sequence bigint"
    ),
    "users": (
        "id bigint, name string, email string, role string, organization_id bigint, "
        "default_group_id bigint, time_zone string, suspended boolean, created_at timestamp, "
        "updated_at timestamp, _sdc_sequence bigint"
    ),
    "organizations": (
        "id bigint, name string, organization_fields struct<subscription_type: string, "
        "organization_type: string, technical_account_manager: string, timezone: string, "
        "systems_engineer: string, region: string, customer_id: string, effective_date: string, "
        "renewal_date: string, critical_customer: boolean>, created_at timestamp, updated_at timestamp, "
        "deleted_at timestamp, details string, notes string, _sdc_sequence bigint, _sdc_batched_at timestamp"
    ),
    "crm_accounts": (
        "id string, name string, ownerid string, sales_engineer_se__c string, eam_owner__c string, "
        "account_manager_c string, technical_account_manager__c string, renewal_risk_status__c string, "
        "uses_our_ip__c boolean, subscription_tier__c string, industry string, isdeleted boolean, "
        "systemmodstamp timestamp, _sdc_batched_at timestamp"
    ),
    "crm_users": (
        "id string, name string, firstname string, lastname string, email string, userroleid string, "
        "isactive boolean, lastmodifieddate timestamp, _sdc_batched_at timestamp"
    ),
    "crm_user_roles": "id string, name string, parentroleid string, _sdc_batched_at timestamp",
    "role_mappings": "role string, manager string, manager_id string, manager_role string",
    "crm_opportunities": (
        "id string, name string, accountid string, stagename string, amount double, closedate date, "
        "isdeleted boolean, _sdc_batched_at timestamp"
    ),
    "org_account_overrides": (
        "account_name string, name string, opportunity_id string, org_name string, org_id bigint, "
        "account_id string"
    ),
    "organization_snapshots": "snapshot_date date, id bigint, name string, customer_id string",
    "opportunity_snapshots": (
        "snapshot_date date, id string, name string, account_id string, account_name string"
    ),
    "crm_account_created": "id string, createddate timestamp",
    "sla_targets": "type string, priority string, first_reply_minutes bigint, resolution_minutes bigint",
}

# Columns that must never be NULL in a usable row of each desk table.
REQUIRED_COLUMNS = {
    "ticket_audits": ("id", "_sdc_sequence", "created_at"),
    "tickets": ("id", "_sdc_sequence", "created_at"),
    "ticket_metrics": ("id", "_sdc_sequence", "created_at"),
    "satisfaction_ratings": ("id", "_sdc_sequence", "created_at"),
    "users": ("id", "_sdc_sequence", "created_at"),
    "organizations": ("id", "_sdc_sequence", "created_at"),
}


def schema_of(table: str) -> StructType:
    """The declared StructType of a raw table."""
    return StructType.fromDDL(DDL[table])
