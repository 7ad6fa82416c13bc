"""Join helpers: broadcast a side only when its planned size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcrm.session import scratch_dir

# Largest planned size of a side that is broadcast to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# How tables are written. Long texts take well under half the room that Spark's default compression needs,
# and the dictionary has room for them, so that a column that holds texts among short values keeps it.
PARQUET = {"compression": "zstd", "parquet.dictionary.page.size": 8 * 1024 * 1024}

# Bits for each key that rows_of_keys tells others from, and the most of them: 128 MB.
BITS_A_KEY = 16
MOST_BITS = 2 ** 30


def planned_size(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` in bytes, from file sizes and plan statistics.

    It needs no job. It counts compressed files, so the rows may take several times as much
    memory; BROADCAST_LIMIT_BYTES leaves room for that.
    """
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def source_size(df: DataFrame) -> int:
    """Planned size in bytes of all that ``df`` reads. Unlike that of a result, it isn't multiplied by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, into the shared checkpoint folder; its planned size is then that of its files."""
    folder = f"{scratch_dir(df.sparkSession, purpose)}/rows"
    df.write.options(**PARQUET).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its planned size is at most ``limit``.

    A larger side is left to the planner: a shuffled join whose skewed
    partitions adaptive execution splits at run time.
    """
    return F.broadcast(df) if planned_size(df) <= limit else df


def rows_of_keys(df: DataFrame, key: str, wanted: DataFrame, others: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``wanted``, without shuffling ``df`` for a long list of keys.

    Both lists have the one column ``key``; each key of ``df`` has to be in one of them, or in both.
    Every key of ``others`` sets one of many bits, chosen by its hash. A row whose bit isn't set has
    a wanted key. The few wanted keys whose bit is set too are listed, and decide for the other rows.
    """
    if planned_size(wanted) <= BROADCAST_LIMIT_BYTES:
        return df.join(F.broadcast(wanted), key, "left_semi")
    size = F.lit(min(MOST_BITS, BITS_A_KEY * max(1, others.count())))
    bit = F.pmod(F.xxhash64(key), size)
    bits = written(others.select(F.bitmap_bucket_number(bit).alias("_page"), F.bitmap_bit_position(bit).alias("_at"))
                   .repartition("_page").groupBy("_page").agg(F.bitmap_construct_agg("_at").alias("_bits")), "key-bits")

    def with_bit(rows: DataFrame) -> DataFrame:
        at = F.bitmap_bit_position(bit)
        byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_set = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
        return (rows.withColumn("_page", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "_page", "left")
                .withColumn("_set", is_set).drop("_page", "_bits"))

    shared = written(with_bit(wanted).filter("_set").select(key).distinct(), "shared-keys").withColumn("_wanted", F.lit(True))
    return (with_bit(df.filter(F.col(key).isNotNull())).join(broadcast_if_small(shared), key, "left")
            .filter(~F.col("_set") | F.col("_wanted")).select(*df.columns))
