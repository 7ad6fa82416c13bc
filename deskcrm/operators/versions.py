"""Pick current versions out of versioned raw tables.

A replication tool adds one row per change of an entity. Two rules pick the
current state:

* ``latest_versions`` keeps *every* row tied at the highest version (RANK = 1).
  Ties with different content all survive, as the desk products require.
* ``snapshot`` keeps exactly one row per key (ROW_NUMBER = 1), optionally after
  removing deleted rows. Ties are broken by the remaining columns so the choice
  is the same in every run and in every product that rebuilds it.

Both are a window with a top-1 filter, which Spark plans as a partial
WindowGroupLimit before the shuffle: old versions of a hot key are dropped
map-side, so an entity with millions of versions does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_versions(df: DataFrame, key: str | Sequence[str], order: str = "_sdc_sequence",
                    rn: str = "rn") -> DataFrame:
    """Rows whose ``order`` value is the highest of their key, ties kept, with ``rn`` = 1."""
    w = Window.partitionBy(*_keys(key)).orderBy(F.col(order).desc())
    return df.withColumn(rn, F.rank().over(w)).filter(F.col(rn) == 1)


def snapshot(df: DataFrame, key: str | Sequence[str] = "id", order: str = "_sdc_batched_at",
             live_only: bool = False, deleted_flag: str = "isdeleted",
             deleted: str = "before") -> DataFrame:
    """One current row per key.

    ``live_only`` keeps only rows whose ``deleted_flag`` is false (true and NULL
    go). With ``deleted="before"`` deleted rows are removed before choosing, so a
    key whose newest row is deleted comes back as its last live version. With
    ``deleted="after"`` the newest rows are chosen first and a key is dropped
    when none of them is live.
    """
    keys = _keys(key)
    tie_breakers = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c != order]
    if live_only and deleted == "after":
        live_first = F.when(F.col(deleted_flag) == F.lit(False), 0).otherwise(1)
        w = Window.partitionBy(*keys).orderBy(F.col(order).desc(), live_first, *tie_breakers)
        top = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
        return top.filter(F.col(deleted_flag) == F.lit(False)).drop("_rn")
    if live_only:
        df = df.filter(F.col(deleted_flag) == F.lit(False))
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc(), *tie_breakers)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def null_safe_key(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition equating ``columns`` of two frames with NULL equal to NULL."""
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond
