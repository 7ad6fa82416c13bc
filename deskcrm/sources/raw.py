"""Scans of the raw extract tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskcrm.session import RESULT_CONF, configure
from deskcrm.sources.schemas import DDL, schema_of


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Scan one raw table with its declared schema (no inference, pushdown-friendly)."""
    if table not in DDL:
        raise KeyError(f"unknown raw table {table!r}")
    return spark.read.schema(schema_of(table)).parquet(table_path(base_dir, table))


class CatalogTables:
    """The raw extracts of a database of the session's catalog, with the same interface as ``RawTables``.

    ``CatalogTables(spark, "raw").tickets`` reads ``raw.tickets``, by the names of its declared columns.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = configure(spark, RESULT_CONF)
        self.database = database

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in DDL:
            raise AttributeError(table)
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{table}`").select(*schema_of(table).names)


class RawTables:
    """The raw extracts under one folder, read lazily by attribute name.

    ``RawTables(spark, "/data/extracts").tickets`` is a DataFrame over
    ``/data/extracts/tickets.parquet``; nothing is read until an action runs.
    The session takes on the settings that decide results, such as UTC dates.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = configure(spark, RESULT_CONF)
        self.base_dir = base_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in DDL:
            raise AttributeError(table)
        return read_raw(self.spark, self.base_dir, table)

    def read(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.base_dir, table)
