"""Publish written tables under names, ``database.table``, so that users find and query them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskcrm.jobs.tables import TableStore


def quoted(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create the database if it is missing; returns the folder of its tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    return spark.catalog.getDatabase(quoted(database)).locationUri


def _facts(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def location(spark: SparkSession, name: str) -> str:
    """Folder of a named table's files, empty for a view."""
    return _facts(spark, name).get("Location", "").removeprefix("file:").rstrip("/")


def _can_move(spark: SparkSession, name: str, df: DataFrame) -> bool:
    """Whether ``name`` is a Parquet table without partitions that has the columns of ``df``."""
    if not spark.catalog.tableExists(name) or spark.table(name).dtypes != df.dtypes:
        return False
    facts = _facts(spark, name)
    return facts.get("Provider", "").lower() == "parquet" and "# Partition Information" not in facts


def publish(store: TableStore, database: str, tables: Sequence[str]) -> DataFrame:
    """Let ``database.table`` name each of the store's ``tables``, in place of any table of that name.

    A name is switched only after its new table has been written whole, by one change of its location
    in the catalog, so it can be queried at every moment. Only a table of other columns is dropped and
    created anew. The files that the name stood for stay where they are, for queries still reading them.
    Returns name, column_names and rows per table.
    """
    spark = store.spark
    ensure_database(spark, database)
    report = []
    for table in tables:
        df = store.read(table)
        name, path = quoted(database, table), store.current(table).replace("'", "\\'")
        if _can_move(spark, name, df):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        report.append((f"{database}.{table}", df.columns, df.count()))
    return spark.createDataFrame(report, "name string, column_names array<string>, rows bigint")
