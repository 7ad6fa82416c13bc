"""Trailing N-day sums at daily grain.

Instead of joining every event to every calendar day it could fall into (a range
join that multiplies the data by the window length), events are first
aggregated to one row per day (and group); that is the distributed step with
map-side partial aggregation. What remains is at most one row per calendar day
and group, on which a RANGE window computes the trailing sums. That small table
is checkpointed, since it is used twice and the events should be read once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskcrm.session import checkpoint_dir


def trailing_daily_sums(events: DataFrame, date_col: str, measures: Sequence[str],
                        windows: Mapping[str, int], start: dt.date, end: dt.date,
                        presence_window: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per (group, day) in [start, end]: sums of ``measures`` over trailing windows.

    ``windows`` maps a suffix to a length in days, e.g. ``{"l90d": 90}``; each
    measure ``m`` gets a column ``m_<suffix>`` summing days d-(n-1) .. d. A day is
    returned only when the window named by ``presence_window`` holds at least one
    event (of any kind) of its group. Events before ``start`` still count towards
    the windows of early days.
    """
    groups = list(groups)
    checkpoint_dir(events.sparkSession)
    daily = (events.groupBy(*groups, F.col(date_col).alias("date"))
             .agg(*[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).alias("_events"))).checkpoint()
    span = windows[presence_window]
    # Every day that may see an event in its presence window, with zero measures.
    candidates = (daily.select(*groups, F.explode(F.sequence(
        F.col("date"), F.date_add(F.col("date"), span - 1))).alias("date"))
        .filter(F.col("date").between(F.lit(start), F.lit(end)))
        .distinct())
    for m in measures:
        candidates = candidates.withColumn(m, F.lit(0).cast("bigint"))
    candidates = candidates.withColumn("_events", F.lit(0).cast("bigint"))
    days = (daily.unionByName(candidates)
            .groupBy(*groups, "date")
            .agg(*[F.sum(m).alias(m) for m in [*measures, "_events"]])
            .withColumn("_day", F.unix_date("date")))
    out = days
    for suffix, length in windows.items():
        w = Window.partitionBy(*groups).orderBy("_day").rangeBetween(-(length - 1), 0)
        for m in [*measures, "_events"]:
            out = out.withColumn(f"{m}_{suffix}", F.sum(m).over(w))
    out = out.filter(F.col("date").between(F.lit(start), F.lit(end))
                     & (F.col(f"_events_{presence_window}") > 0))
    return out.drop("_day", *measures, "_events", *[f"_events_{s}" for s in windows])
