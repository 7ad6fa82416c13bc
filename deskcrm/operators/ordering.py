"""Running totals and positions within a key, without one task per key.

A window ``partitionBy(key).orderBy(...)`` puts all rows of a key in one task;
when one ticket or author holds a large share of all rows, that task holds it
all. Here the rows are instead range-partitioned by (key, order), which splits
a hot key over many partitions. Each row's running total is the total within
its partition (a window over (partition, key), so again split) plus the totals
of the same key in earlier partitions, taken from a small table of one row per
(partition, key). The range-partitioned rows are checkpointed to the shared
checkpoint folder so partition numbers stay fixed when a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskcrm.operators.joins import broadcast_if_small
from deskcrm.session import checkpoint_dir

PART = "_part"


def running_total(df: DataFrame, key: str, order: Sequence[str | Column], value: str | Column,
                  out: str) -> DataFrame:
    """Adds ``out``: sum of ``value`` over the rows of the same key up to this one in ``order``.

    ``order`` must make rows of a key unique, so the total is the same in every run.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    v = F.col(value) if isinstance(value, str) else value
    ranged = (df.withColumn("_v", v).repartitionByRange(F.col(key), *order_cols)
              .withColumn(PART, F.spark_partition_id())).checkpoint()
    local = Window.partitionBy(PART, key).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.withColumn("_local", F.sum("_v").over(local))
    totals = ranged.groupBy(PART, key).agg(F.sum("_v").alias("_in_part"))
    earlier = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(PART, key, F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)).alias("_before"))
    joined = with_local.join(broadcast_if_small(offsets), [PART, key])
    return joined.withColumn(out, F.col("_local") + F.col("_before")).drop(PART, "_v", "_local", "_before")


def position(df: DataFrame, key: str, order: Sequence[str | Column], out: str = "seq") -> DataFrame:
    """Adds ``out``: 1-based position of the row among its key's rows in ``order``."""
    return running_total(df, key, order, F.lit(1), out).withColumn(out, F.col(out).cast("int"))


def highest_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """(``order``, ``out``) per distinct ``order``: the highest ``value`` of all rows that come strictly earlier.

    Rows are reduced to one per ``order`` first, so a moment that many rows share counts once.
    Range partitions split the rest evenly, however crowded an hour or day is. Rows without
    ``order`` take no part.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (df.filter(F.col(order).isNotNull()).groupBy(order).agg(F.max(value).alias("_high"))
              .repartitionByRange(order).withColumn(PART, F.spark_partition_id())).checkpoint()
    local = Window.partitionBy(PART).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(PART).agg(F.max("_high").alias("_in_part"))
               .select(PART, F.max("_in_part").over(earlier).alias("_before")))
    return (ranged.withColumn("_local", F.max("_high").over(local)).join(offsets, PART)
            .select(order, F.greatest("_local", "_before").alias(out)))


def with_next(df: DataFrame, key: str, seq: str, columns: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Adds the ``columns`` of the next row of the same key (by ``seq``), NULL for the last.

    A join on (key, seq) instead of ``lead``: the position spreads a hot key's rows.
    """
    nxt = df.select(F.col(key), (F.col(seq) - 1).alias(seq),
                    *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    return df.join(nxt, [key, seq], "left")
