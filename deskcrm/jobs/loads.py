"""Loading hand-kept sheets and local data into tables, and validating raw extracts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcrm.jobs.tables import TableStore
from deskcrm.sources.files import read_sheet
from deskcrm.sources.raw import table_path
from deskcrm.sources.schemas import REQUIRED_COLUMNS, schema_of

# Files whose schemas are read at the same time.
FOOTERS_AT_ONCE = 16


def replace_from_csv(spark: SparkSession, csv_path: str, store: TableStore, table: str) -> DataFrame:
    """Replace ``table`` with the rows of a CSV sheet; returns the loaded table.

    The loaded row count is reported on the returned frame's ``loaded_rows``
    attribute, counted during the write.
    """
    rows = store.overwrite(table, read_sheet(spark, csv_path))
    loaded = store.read(table)
    loaded.loaded_rows = rows
    return loaded


def replace_from_pandas(spark: SparkSession, pdf: pd.DataFrame, store: TableStore, table: str) -> int:
    """Replace ``table`` with a local pandas frame (Arrow transfer, no file hop)."""
    return store.overwrite(table, spark.createDataFrame(pdf))


class SchemaMismatch(ValueError):
    pass


def check_schema(spark: SparkSession, path: str, table: str) -> None:
    """Fail when any file lacks a declared column or holds it with another type.

    Spark takes a table's schema from one of its files, so each file's footer is read by itself.
    """
    def check(file: str) -> None:
        found = {f.name.lower(): f.dataType for f in spark.read.parquet(file).schema.fields}
        for field in schema_of(table).fields:
            if field.name.lower() not in found:
                raise SchemaMismatch(f"{table}: column {field.name} is missing in {file}")
            if found[field.name.lower()] != field.dataType:
                raise SchemaMismatch(f"{table}: column {field.name} is {found[field.name.lower()]} in {file}, "
                                     f"declared {field.dataType}")

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for _ in pool.map(check, spark.read.parquet(path).inputFiles()):
            pass


def validate_extracts(spark: SparkSession, source_dir: str, store: TableStore,
                      tables=tuple(REQUIRED_COLUMNS)) -> DataFrame:
    """Read each desk table with its declared schema and set rows without required values apart.

    Good rows are written unchanged to the table of the same name in ``store``. Bad rows go to
    its ``quarantine`` table with their table name and the row as JSON, since the tables differ
    in columns. Nothing is written unless all files match their schemas. Returns one row per
    table (rows, bad, good).
    """
    for table in tables:
        check_schema(spark, table_path(source_dir, table), table)
    read = {t: spark.read.schema(schema_of(t)).parquet(table_path(source_dir, t)) for t in tables}
    store.overwrite("quarantine", reduce(DataFrame.unionByName, [
        df.filter(_bad_row(t)).select(F.lit(t).alias("table"), F.to_json(F.struct(*df.columns)).alias("row"))
        for t, df in read.items()]))
    bad = {r["table"]: r["count"] for r in store.read("quarantine").groupBy("table").count().collect()}
    good = {t: store.overwrite(t, df.filter(~_bad_row(t))) for t, df in read.items()}
    return spark.createDataFrame([(t, good[t] + bad.get(t, 0), bad.get(t, 0), good[t]) for t in tables],
                                 "table string, rows bigint, bad bigint, good bigint")


def _bad_row(table: str):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS[table]])
