"""Tables stay readable while they are replaced, and get more buckets as they grow."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from deskcrm.jobs import tables
from deskcrm.jobs.merge import merge_current
from deskcrm.jobs.publish import publish
from deskcrm.jobs.tables import TableStore
from deskcrm.operators.joins import planned_size, written
from deskcrm.operators.versions import latest_versions
from deskcrm.session import checkpoint_dir, scratch_dir


def ids(df) -> list[int]:
    return sorted(r["id"] for r in df.collect())


def test_a_failed_replacement_leaves_the_old_table(spark):
    store = TableStore(spark, scratch_dir(spark, "replace"))
    store.overwrite("t", spark.range(5))
    reading = store.read("t")
    fails = spark.range(1000).repartition(4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.overwrite("t", fails)
    assert ids(store.read("t")) == [0, 1, 2, 3, 4]
    store.overwrite("t", store.read("t").filter("id > 2"))  # reads what it replaces
    store.append("t", spark.range(7, 8))
    assert ids(store.read("t")) == [3, 4, 7]
    assert ids(reading) == [0, 1, 2, 3, 4]


def test_a_name_is_moved_without_being_dropped(spark, monkeypatch):
    database = f"desk_{uuid.uuid4().hex[:8]}"
    store = TableStore(spark, scratch_dir(spark, "moved"))
    store.overwrite("t", spark.range(3))
    publish(store, database, ["t"])
    store.overwrite("t", spark.range(4))
    assert spark.table(f"{database}.t").count() == 3
    said = []
    run = spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, **more: said.append(text) or run(text, **more))
    publish(store, database, ["t"])
    assert spark.table(f"{database}.t").count() == 4
    assert not any(text.startswith("DROP") for text in said)
    store.overwrite("t", spark.range(2).selectExpr("id", "'x' as other"))
    publish(store, database, ["t"])
    assert spark.table(f"{database}.t").columns == ["id", "other"]
    monkeypatch.undo()
    spark.sql(f"drop database {database} cascade")


def test_a_table_grown_by_merges_gets_more_buckets(spark, monkeypatch):
    monkeypatch.setattr(tables, "LEAST_BUCKETS", 2)
    monkeypatch.setattr(tables, "BUCKET_BYTES", 3_000)
    store = TableStore(spark, scratch_dir(spark, "grown"))
    current = lambda rows: latest_versions(rows, "id").drop("rn").distinct()
    numbers = []
    for i in range(4):
        batch = spark.range(i * 400, (i + 1) * 400 + 50).selectExpr("id", f"{i} as _sdc_sequence", "uuid() as text")
        merge_current(store, "t", batch, ["id"], current)
        numbers.append(store.buckets("t"))
    assert numbers[-1] >= 2 * numbers[0]
    assert sorted((r["id"], r["_sdc_sequence"]) for r in store.read("t").collect()) == [(i, min(i // 400, 3)) for i in range(1650)]


def test_merges_leave_no_second_copy(spark):
    """The rows that replace buckets are written aside first, and don't stay there."""
    store = TableStore(spark, scratch_dir(spark, "copies"))
    store.overwrite_bucketed("t", spark.range(50), ["id"], 4)
    before = store._entries(checkpoint_dir(spark))
    store.replace_buckets("t", store.read_bucketed("t").filter("id < 25"))
    new = set(store._entries(checkpoint_dir(spark))) - set(before)
    assert [store._entries(f"{checkpoint_dir(spark)}/{n}") for n in new] == [[]]


def test_long_texts_take_little_room(spark, tmp_path):
    """Made-up texts of random hex digits take little over half a byte for each digit."""
    texts = spark.range(0, 2000, 1, 1).select(F.expr("concat_ws('', transform(sequence(1, 40), i -> sha2(concat(id, '-', i), 256)))").alias("text"))
    store = TableStore(spark, str(tmp_path))
    store.overwrite("texts", texts)
    assert planned_size(store.read("texts")) < 0.6 * 2000 * 40 * 64
    assert planned_size(written(texts, "texts")) < 0.6 * 2000 * 40 * 64
