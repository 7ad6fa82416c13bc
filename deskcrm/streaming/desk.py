"""Streaming loads over raw extract files as they land.

Each function starts a Structured Streaming query reading Parquet files of one
raw table from a landing folder (declared schema, files in arrival order) and
returns the ``StreamingQuery``. All of them keep their progress in a checkpoint
folder, so a restart continues where the last committed micro-batch ended.

* ``change_event_stream``: events flattened and deduplicated by a state store
  on (audit_id, event_id, content fingerprint); an append-only file sink.
  Copies and re-sends of an audit that arrive in later batches find their key
  in the state and add nothing; no watermark, so late audits are never dropped.
* ``ticket_latest_stream`` and ``csat_daily_stream``: ``foreachBatch`` merges
  into bucketed tables (only the touched buckets are rewritten), which makes a
  replayed batch harmless: a merge recomputes its buckets from their contents.
* ``activity_hourly_stream``: a streaming distinct of (hour, kind, value)
  followed by a count per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskcrm.jobs.merge import merge_current
from deskcrm.jobs.tables import BUCKET_COLUMN, TableStore
from deskcrm.operators.nested import flatten_struct_array
from deskcrm.operators.versions import latest_versions
from deskcrm.sources.schemas import schema_of

# All keys ever seen stay in the state, more than fits in memory: RocksDB keeps them on disk, in a bounded
# amount of memory per executor, and each batch saves only its changes.
_STATE = "spark.sql.streaming.stateStore"
STATE_CONF = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}

SYSTEM_AUTHOR = -1
TICKET_STREAM_COLUMNS = ["id", "status", "priority", "organization_id", "updated_at", "_sdc_sequence"]
RATING_COLUMNS = ["id", "assignee_id", "group_id", "requester_id", "ticket_id", "score", "reason",
                  "comment", "created_at", "updated_at", "_sdc_sequence"]


def read_landing(spark: SparkSession, table: str, landing_dir: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``table`` landing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema_of(table)).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _start_with_state(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a query whose state is kept by STATE_CONF; the session's own settings stay as they are.

    A query restarted from an older checkpoint keeps the kind of state store that it began with.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        return _trigger(writer, available_now).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def change_event_stream(audits: DataFrame, target_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    events = flatten_struct_array(
        audits, "events",
        fields={"event_id": "id", "field_name": "field_name", "value": "value",
                "previous_value": "previous_value"},
        keep={"audit_id": "id"})
    # to_json leaves out NULL fields, so NULL and '' give different fingerprints.
    fingerprint = F.sha2(F.to_json(F.struct("field_name", "value", "previous_value")), 256)
    unique = events.withColumn("_fp", fingerprint).dropDuplicates(["audit_id", "event_id", "_fp"])
    writer = (unique.drop("_fp").writeStream.format("parquet").outputMode("append")
              .option("path", target_dir).option("checkpointLocation", checkpoint))
    return _start_with_state(audits.sparkSession, writer, available_now)


def ticket_latest_stream(tickets: DataFrame, store: TableStore, checkpoint: str,
                         table: str = "ticket_latest_stream",
                         available_now: bool = True) -> StreamingQuery:
    """Whole rows are kept, so that tied versions that differ in any column stay apart."""
    def current(rows: DataFrame) -> DataFrame:
        return latest_versions(rows, "id", rn="_rn").drop("_rn").distinct()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_current(store, table, batch, ["id"], current)

    writer = (tickets.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def _current_rating(rows: DataFrame) -> DataFrame:
    return latest_versions(rows, "ticket_id", rn="_rn").drop("_rn").distinct()


def _daily_counts(ratings: DataFrame, *groups: str) -> DataFrame:
    def scored(s: str):
        return F.sum(F.when(F.col("score") == F.lit(s), 1).otherwise(0)).cast("bigint").alias(s)

    return ratings.groupBy(*groups, F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("ratings"), scored("good"), scored("bad"), scored("offered"))


def csat_daily_stream(ratings: DataFrame, store: TableStore, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Latest rating per ticket kept by merge; daily counts kept per ticket bucket.

    Each batch rewrites the touched buckets of the latest-rating table, then
    recounts those buckets' ratings per day into ``csat_daily_partials``. The
    daily result (``csat_daily``) sums the partials over buckets, a table of at
    most buckets × days rows.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        touched = merge_current(store, "rating_latest", batch.select(*RATING_COLUMNS),
                                ["ticket_id"], _current_rating)
        if not touched:
            return
        rows = store.read_bucketed("rating_latest").filter(F.col(BUCKET_COLUMN).isin(touched))
        partials = _daily_counts(rows, BUCKET_COLUMN)
        if store.exists("csat_daily_partials") and store.buckets("csat_daily_partials") == store.buckets("rating_latest"):
            store.replace_buckets("csat_daily_partials", partials)
        else:
            store.overwrite_bucketed_as_is("csat_daily_partials", partials)

    writer = ratings.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def csat_daily(store: TableStore) -> DataFrame:
    partials = store.read("csat_daily_partials")
    return partials.groupBy("date").agg(*[F.sum(c).cast("bigint").alias(c)
                                          for c in ("ratings", "good", "bad", "offered")])


def activity_hourly_stream(audits: DataFrame, target_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Hourly distinct audits, tickets and human authors; copies and re-sends count once."""
    hour = F.date_trunc("hour", "created_at").alias("window_start")
    items = (audits.select(hour, F.lit("audit").alias("kind"), F.col("id").alias("v"))
             .unionByName(audits.select(hour, F.lit("ticket").alias("kind"), F.col("ticket_id").alias("v")))
             .unionByName(audits.filter(F.col("author_id") != F.lit(SYSTEM_AUTHOR))
                          .select(hour, F.lit("author").alias("kind"), F.col("author_id").alias("v"))))
    unique = items.dropDuplicates(["window_start", "kind", "v"])

    def kind(k: str):
        return F.sum(F.when(F.col("kind") == F.lit(k), 1).otherwise(0)).cast("bigint")

    counts = unique.groupBy("window_start").agg(
        kind("audit").alias("audits"), kind("ticket").alias("tickets"), kind("author").alias("authors"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_dir)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start_with_state(audits.sparkSession, writer, available_now)
