"""Helpers shared by the tests: folders of test tables, value normalisation, DuckDB runs."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

RAW_TABLES = ["ticket_audits", "tickets", "ticket_metrics", "satisfaction_ratings", "users",
              "organizations", "crm_accounts", "crm_users", "crm_user_roles", "role_mappings",
              "crm_opportunities", "org_account_overrides"]


def data_dir(scale: str) -> str:
    """Folder of one table set (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def normalize(value):
    """A hashable, order-free comparable form of a Spark or DuckDB value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (float, Decimal)):
        return round(float(value), 6)
    return value


def as_multiset(rows) -> Counter:
    return Counter(normalize(r) for r in rows)


def duckdb_rows(source_dir: str, sql: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def plan_nodes(plan, through_exchanges: bool = True):
    """The nodes of a physical plan, from the top; without ``through_exchanges`` none below a shuffle."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    yield plan
    if through_exchanges or plan.nodeName() != "Exchange":
        for i in range(plan.children().size()):
            yield from plan_nodes(plan.children().apply(i), through_exchanges)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan()
