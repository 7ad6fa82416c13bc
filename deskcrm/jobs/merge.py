"""Keep a current-version table up to date by merging a batch of new versions.

The table is partitioned by a hash bucket of the key. A merge reads only the
buckets the batch touches (partition pruning on ``_bucket``), recomputes the
current versions of those buckets from old and new rows together, and replaces
just those buckets. Both the snapshot rule (one live row per key) and the
latest-version rule (all rows tied at the highest version) are the same window
top-1 as the full rebuild, so merging batch by batch gives the same table as
rebuilding from all rows.

A table that only grows by merges gets more buckets as it grows: when it has room for twice as
many, it is written anew with them before the next merge. Sizes double in between, so a row is
rewritten this way a constant number of times on average.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcrm.jobs import tables
from deskcrm.jobs.tables import BUCKET_COLUMN, TableStore, buckets_for, key_bucket
from deskcrm.operators.joins import planned_size


def grow_buckets(store: TableStore, name: str, keys: Sequence[str]) -> bool:
    """Write the table anew with more buckets if they have twice their size; returns whether it did."""
    if not store.exists(name) or planned_size(store.read(name)) < 2 * store.buckets(name) * tables.BUCKET_BYTES:
        return False
    store.overwrite_bucketed(name, store.read(name), keys)
    return True


def merge_current(store: TableStore, name: str, batch: DataFrame, keys: Sequence[str],
                  current: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Merge ``batch`` into table ``name``; returns the names of the buckets it rewrote.

    ``current`` maps all rows of some keys to their current rows (e.g. a
    snapshot or latest-versions function); it must look at each key alone.
    The names of the touched buckets, at most as many as the table has, are the only
    values brought to the driver.
    """
    regrouped = grow_buckets(store, name, keys)
    buckets = store.buckets(name) or buckets_for(batch)
    tagged = batch.withColumn(BUCKET_COLUMN, key_bucket(keys, buckets))
    touched = sorted(r[0] for r in tagged.select(BUCKET_COLUMN).distinct().collect())
    if not touched and not regrouped:
        return []
    if not store.exists(name):
        store.overwrite_bucketed(name, current(batch), keys, buckets)
        return touched
    existing = store.read_bucketed(name).filter(F.col(BUCKET_COLUMN).isin(touched))
    columns = [c for c in existing.columns if c != BUCKET_COLUMN]
    rows = existing.select(*columns).unionByName(tagged.select(*columns))
    merged = current(rows)
    store.replace_buckets(name, merged.withColumn(BUCKET_COLUMN, key_bucket(keys, buckets)))
    return sorted(store.bucket_names(name)) if regrouped else touched
