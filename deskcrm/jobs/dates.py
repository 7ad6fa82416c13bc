"""Audit tables laid out by date, kept current by batches of arrivals.

A daily load reads the audits that arrived since the last one and, of the tables, only the
days that those audits belong to. Each of these days is written anew from its old and new rows, so
late audits find their day, re-sent ones add nothing, and a load that stopped is simply run again.
Tables with few rows a day are better laid out by month: ``period`` says which, the same in each load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcrm.jobs.tables import BUCKET_COLUMN, TableStore
from deskcrm.plans import desk

EVENTS, AUDITS = "change_event_by_date", "audit_by_date"


def _first_day(period: str) -> Column:
    """First UTC day of an audit's period, as text."""
    return F.to_date(F.date_trunc(period, "created_at")).cast("string")


def _by_date(arrived: DataFrame, day: Column) -> dict[str, DataFrame]:
    """Change events and audit headers, with the date of their audit."""
    events = desk.change_event(arrived.withColumn(BUCKET_COLUMN, day), keep=[BUCKET_COLUMN])
    return {EVENTS: events, AUDITS: desk.audit(arrived).withColumn(BUCKET_COLUMN, day)}


def load_arrivals(arrived: DataFrame, store: TableStore, period: str = "day") -> DataFrame:
    """Add raw audits to the tables EVENTS and AUDITS; events first.

    Returns, per table, for how many ``dates`` it was written and the ``rows`` these hold now. Only
    the dates themselves, one for each day or month, come to the driver.
    """
    day = _first_day(period)
    dates = sorted(r[0] for r in arrived.select(day).distinct().collect())
    report = []
    for table, new in _by_date(arrived, day).items():
        rows = 0
        if dates and store.exists(table):
            rows = store.replace_buckets(table, _of_dates(store, table, dates).unionByName(new).distinct())
        elif dates:
            rows = store.overwrite_bucketed_as_is(table, new)
        report.append((table, len(dates), rows))
    return arrived.sparkSession.createDataFrame(report, "table string, dates int, rows bigint")


def _of_dates(store: TableStore, table: str, dates: list[str]) -> DataFrame:
    """Rows of the table's given dates; other files aren't read."""
    wanted = [F.lit(d).cast("date") for d in dates]
    return store.read_bucketed(table).filter(F.col(BUCKET_COLUMN).isin(*wanted)).withColumn(BUCKET_COLUMN, F.col(BUCKET_COLUMN).cast("string"))
