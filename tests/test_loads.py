"""Raw-extract validation enforces declared schemas and quarantines rows missing required values."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskcrm.jobs.loads import SchemaMismatch, replace_from_csv, validate_extracts
from deskcrm.jobs.tables import TableStore
from deskcrm.session import scratch_dir
from deskcrm.sources.schemas import schema_of


def test_schema_mismatch_fails_and_bad_rows_are_quarantined(spark):
    folder = scratch_dir(spark, "validation-test")
    users = schema_of("users")
    # Made-up user versions: the second lacks its ordering column.
    rows = [(1, "Ann", None, "agent", None, None, None, False, "2026-01-01 00:00:00", "2026-01-01 00:00:00", 3),
            (2, "Bob", None, "agent", None, None, None, False, "2026-01-01 00:00:00", "2026-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, ", ".join(
        f"{f.name} {'string' if f.dataType.simpleString() == 'timestamp' else f.dataType.simpleString()}"
        for f in users.fields))
    good = df.select(*[F.col(f.name).cast(f.dataType) for f in users.fields])
    good.write.parquet(f"{folder}/src/users.parquet")
    store = TableStore(spark, f"{folder}/out")
    report = validate_extracts(spark, f"{folder}/src", store, tables=("users",)).collect()
    assert [(r["table"], r["rows"], r["bad"], r["good"]) for r in report] == [("users", 2, 1, 1)]
    assert store.read("quarantine").count() == 1
    assert store.read("users").collect() == good.filter("id = 1").collect()

    good.withColumn("_sdc_sequence", F.col("_sdc_sequence").cast("string")).write.parquet(
        f"{folder}/wrong/users.parquet")
    with pytest.raises(SchemaMismatch):
        validate_extracts(spark, f"{folder}/wrong", store, tables=("users",))
    good.drop("role").write.parquet(f"{folder}/missing/users.parquet")
    with pytest.raises(SchemaMismatch):
        validate_extracts(spark, f"{folder}/missing", store, tables=("users",))


@pytest.mark.parametrize("drifted", ["'1' as id, name", "id"])
def test_one_drifted_file_among_good_ones_fails(spark, monkeypatch, drifted):
    from deskcrm.jobs import loads

    monkeypatch.setattr(loads, "schema_of", lambda _: StructType.fromDDL("id bigint, name string"))
    folder = f"{scratch_dir(spark, 'drift')}/users.parquet"
    users = spark.range(20).selectExpr("id", "'Ann' as name").repartition(3)
    users.write.parquet(folder)
    loads.check_schema(spark, folder, "users")
    users.limit(1).selectExpr(*drifted.split(", ")).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        loads.check_schema(spark, folder, "users")


def test_daily_crm_run_replaces_each_object_in_order(spark):
    from deskcrm.jobs.crm import DAILY_OBJECTS, daily_run

    # Made-up campaign members: id A's newest row is deleted, B's flag is NULL.
    members = spark.createDataFrame(
        [("A", False, "2026-01-01 00:00:00", "x"), ("A", True, "2026-02-01 00:00:00", "y"),
         ("B", None, "2026-01-01 00:00:00", "z"), ("C", False, "2026-01-01 00:00:00", "w")],
        "id string, isdeleted boolean, t string, status string").select(
        "id", "isdeleted", F.to_timestamp("t").alias("_sdc_batched_at"), "status")
    raw = {source: members for _, source, _ in DAILY_OBJECTS} | {"User": members.drop("isdeleted")}
    store = TableStore(spark, scratch_dir(spark, "crm-objects"))
    for _ in range(2):
        report = [tuple(r) for r in daily_run(raw, store).collect()]
        assert report[0] == (1, "campaign member", "CampaignMember", "campaign_member", 2)
        assert [r[-1] for r in report] == [3 if r[1] == "user" else 2 for r in report] and len(report) == 10
    kept = {r["id"]: r["status"] for r in store.read("campaign_member").collect()}
    assert kept == {"A": "x", "C": "w"}
    assert {r["id"]: r["status"] for r in store.read("user").collect()} == {"A": "y", "B": "z", "C": "w"}
    with pytest.raises(KeyError, match="Lead"):
        daily_run({k: v for k, v in raw.items() if k != "Lead"}, store)


def audits(spark, rows):
    """Made-up audits: id, created on, arrived on (days of one month), and the value of one event, if any."""
    return spark.createDataFrame(rows, "id long, made int, came int, value string").selectExpr(
        "id", "id * 10 as ticket_id", "make_timestamp(2026, 3, made, 0, 0, 0) as created_at", "7L as author_id",
        "if(value is null, array(), array(named_struct('id', id + 100, 'type', 'Change', 'field_name', 'status', "
        "'value', value, 'previous_value', cast(null as string)))) as events",
        "make_timestamp(2026, 3, came, 0, 0, 0) as _sdc_batched_at")


def test_published_tables_are_replaced_and_others_stay(spark):
    from deskcrm.jobs.publish import publish

    database = f"desk_{uuid.uuid4().hex[:8]}"
    for n in (3, 5):
        store = TableStore(spark, scratch_dir(spark, "published"))
        store.overwrite("numbers", spark.range(n).selectExpr("id", "id * 2 as twice"))
        assert [tuple(r) for r in publish(store, database, ["numbers"]).collect()] == [(f"{database}.numbers", ["id", "twice"], n)]
        assert spark.table(f"{database}.numbers").count() == n
        spark.sql(f"create table if not exists {database}.other using parquet as select 1 as one")
    assert {t.name for t in spark.catalog.listTables(database)} == {"numbers", "other"}
    spark.sql(f"drop database {database} cascade")


def test_merge_keeps_old_rows_of_a_table_without_success_marker(spark):
    from deskcrm.jobs.merge import merge_current
    from deskcrm.operators.versions import latest_versions

    folder = scratch_dir(spark, "merge")
    store = TableStore(spark, folder)
    current = lambda rows: latest_versions(rows, "id").drop("rn").distinct()
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        merge_current(store, "t", spark.range(200).selectExpr("id", "1 as _sdc_sequence", "'old' as v"), ["id"], current)
        merge_current(store, "t", spark.range(3).selectExpr("id", "2 as _sdc_sequence", "'new' as v"), ["id"], current)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert {r.id: r.v for r in store.read("t").collect()} == {i: "new" if i < 3 else "old" for i in range(200)}


def test_merge_keeps_to_the_buckets_of_the_table(spark):
    from deskcrm.jobs.merge import merge_current
    from deskcrm.operators.versions import latest_versions

    store = TableStore(spark, scratch_dir(spark, "buckets"))
    current = lambda rows: latest_versions(rows, "id").drop("rn").distinct()
    store.overwrite_bucketed("t", spark.range(100).selectExpr("id", "1 as _sdc_sequence"), ["id"], 7)
    touched = merge_current(store, "t", spark.range(98, 102).selectExpr("id", "2 as _sdc_sequence"), ["id"], current)
    assert store.buckets("t") == 7 and all(name.endswith("-of-7") for name in touched)
    assert sorted(map(tuple, store.read("t").collect())) == [(i, 1 if i < 98 else 2) for i in range(102)]


def test_a_sheet_with_a_surplus_field_fails_to_load(spark, tmp_path):
    sheet = tmp_path / "sheet.csv"
    store = TableStore(spark, str(tmp_path / "tables"))
    sheet.write_text('name,id\n"a, b",1\n,2\n')
    assert sorted(tuple(r) for r in replace_from_csv(spark, str(sheet), store, "sheet").fillna("").collect()) == [("", 2), ("a, b", 1)]
    sheet.write_text("name,id\na,1\nb,2,3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        replace_from_csv(spark, str(sheet), store, "sheet")
    assert store.read("sheet").count() == 2  # the table before is still there
