"""Gap-based sessions: consecutive events of a key with gaps up to a limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskcrm.operators.joins import broadcast_if_small
from deskcrm.operators.ordering import PART
from deskcrm.session import checkpoint_dir


def gap_sessions(df: DataFrame, key: str, ts: str, max_gap_seconds: int,
                 tie: Sequence[str] = ()) -> DataFrame:
    """Adds ``session``: the number of the event's session within its key, from 1.

    Events of one key, ordered by ``ts`` (then ``tie``), stay in a session while
    the gap to the previous event is at most ``max_gap_seconds``; a longer gap
    starts a new one. Range partitions split a busy key over many tasks. What one of them
    must know of the earlier ones, the key's last event and number of sessions, comes
    from one row per partition and key.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(key, ts, *tie).withColumn(PART, F.spark_partition_id()).checkpoint()
    local = Window.partitionBy(PART, key).orderBy(ts, *tie)
    earlier = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)

    last = ranged.groupBy(PART, key).agg(F.max(ts).alias("_last")).select(PART, key, F.max("_last").over(earlier).alias("_before"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.coalesce(F.lag(ts).over(local), "_before"))
    flagged = ranged.join(broadcast_if_small(last), [PART, key]).withColumn(
        "_new", F.when(gap <= max_gap_seconds * 1_000_000, 0).otherwise(1)).drop("_before")

    begun = flagged.groupBy(PART, key).agg(F.sum("_new").alias("_n")).select(
        PART, key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    so_far = F.sum("_new").over(local.rowsBetween(Window.unboundedPreceding, 0))
    return (flagged.withColumn("_so_far", so_far).join(broadcast_if_small(begun), [PART, key])
            .withColumn("session", F.col("_so_far") + F.col("_before")).drop(PART, "_new", "_so_far", "_before"))
