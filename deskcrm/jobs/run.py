"""Jobs that run over a folder of raw extracts, as functions of (spark, source_dir, target_dir).

``target_dir`` is the folder of the written tables; without one, a new folder
is made inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
Each returns the job's report or its main table as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcrm.jobs import crm as crm_jobs
from deskcrm.jobs import desk as desk_jobs
from deskcrm.jobs.erasure import erase_people
from deskcrm.jobs.loads import validate_extracts
from deskcrm.jobs.publish import ensure_database, publish
from deskcrm.jobs.tables import TableStore
from deskcrm.plans import desk
from deskcrm.plans.catalog import DEFAULT_AS_OF, DESK_REFRESH_ORDER
from deskcrm.session import scratch_dir
from deskcrm.sources.raw import RawTables


def store_for(spark: SparkSession, target_dir: str | None, purpose: str) -> TableStore:
    return TableStore(spark, target_dir or scratch_dir(spark, purpose))


def audit_bootstrap_load(spark: SparkSession, source_dir: str, target_dir: str | None = None
                         ) -> DataFrame:
    """Load change_event and audit from every raw audit; returns the audit table."""
    store = store_for(spark, target_dir, "audit-bootstrap")
    return desk_jobs.bootstrap_load(RawTables(spark, source_dir), store)


def crm_snapshot_run(spark: SparkSession, source_dir: str, target_dir: str | None = None
                     ) -> DataFrame:
    """Write the four CRM snapshot tables; returns (table, source, rows)."""
    store = store_for(spark, target_dir, "crm-snapshots")
    return crm_jobs.snapshot_run(RawTables(spark, source_dir), store)


def raw_extract_validation(spark: SparkSession, source_dir: str, target_dir: str | None = None
                           ) -> DataFrame:
    """Check declared schemas and quarantine rows without required values; returns counts."""
    store = store_for(spark, target_dir, "validation")
    return validate_extracts(spark, source_dir, store)


def desk_catalog_publish(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                         database: str = "desk_products", as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build all support-desk tables from the raw extracts and publish them as ``database.table``.

    Each run writes to a new folder, by default beside the database's own tables.
    """
    raw = RawTables(spark, source_dir)
    base = target_dir or ensure_database(spark, database)
    store = TableStore(spark, f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}")
    desk_jobs.bootstrap_load(raw, store)
    desk_jobs.full_refresh(raw, store, as_of)
    return publish(store, database, ["change_event", "audit", *DESK_REFRESH_ORDER])


def personal_data_erasure(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                          people: DataFrame | None = None) -> DataFrame:
    """Write copies of the raw desk tables without ``people`` (id), by default all suspended end users."""
    raw = RawTables(spark, source_dir)
    if people is None:
        people = desk.desk_user(raw.users).filter((F.col("role") == F.lit("end-user")) & F.col("suspended")).select("id")
    return erase_people(raw, people, store_for(spark, target_dir, "erasure"))
