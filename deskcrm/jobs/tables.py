"""Parquet tables under one folder: the hand-over between jobs and products.

A ``TableStore`` names each table ``<base>/<name>``. Jobs replace a table with
``overwrite`` or add to it with ``append``; later products read the written
table back, so each product is computed once and a lost executor recomputes
from the last written table instead of from the raw extracts.

Every replacement is a new folder, ``version-<number>-<id>``, which becomes the
table when a marker file is put into it, after all its rows are written. Until
then, and if the job fails, readers find the version before. Old versions stay,
for queries that still read them; the storage's own retention rules clear them.

Tables that are updated by key (snapshots kept current by merges) are stored
partitioned by a hash bucket of the key, ``_bucket``. A merge rewrites only the
buckets its batch touches, through dynamic partition overwrite, so a small
batch does not rewrite the whole table. Each time a table is written whole, the
number of buckets follows its size; the bucket names carry it (``17-of-64``).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskcrm.operators.joins import PARQUET, planned_size, source_size
from deskcrm.session import scratch_dir

BUCKET_COLUMN = "_bucket"
VERSION, COMPLETE = "version-", "_complete"

# A table has so many buckets at least, and one for every BUCKET_BYTES of its planned size.
LEAST_BUCKETS = 64
BUCKET_BYTES = 256 * 1024 * 1024


def buckets_for(df: DataFrame) -> int:
    """Buckets for the rows of ``df``, which are taken to need no more room than what they are made from."""
    return max(LEAST_BUCKETS, math.ceil(min(planned_size(df), source_size(df)) / BUCKET_BYTES))


def key_bucket(keys: Sequence[str], buckets: int):
    """Stable hash bucket of the key columns (xxhash64, not Python's hash), named with their number."""
    return F.concat(F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


class TableStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _hadoop(self, path: str):
        """The Hadoop form of ``path``, and its file system."""
        sc = self.spark.sparkContext
        jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(sc._jsc.hadoopConfiguration())

    def _entries(self, path: str) -> list[str]:
        """Names of the files and folders in ``path``, none if it doesn't exist."""
        jpath, fs = self._hadoop(path)
        return [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []

    def current(self, name: str) -> str:
        """Folder of the table's newest complete version, or its own folder if it has none."""
        versions = (n for n in self._entries(self.path(name)) if n.startswith(VERSION))
        for version in sorted(versions, reverse=True):
            folder = f"{self.path(name)}/{version}"
            jpath, fs = self._hadoop(f"{folder}/{COMPLETE}")
            if fs.exists(jpath):
                return folder
        return self.path(name)

    def exists(self, name: str) -> bool:
        """Whether the table holds any data, with or without Spark's marker of success."""
        return any("=" in n or not n.startswith(("_", ".", VERSION)) for n in self._entries(self.current(name)))

    def bucket_names(self, name: str) -> list[str]:
        """Names of the buckets that hold rows."""
        start = f"{BUCKET_COLUMN}="
        return [n.removeprefix(start) for n in self._entries(self.current(name)) if n.startswith(start)]

    def buckets(self, name: str) -> int | None:
        """Number of buckets that the table was written with; None without any."""
        numbers = {int(n.rpartition("-of-")[2]) for n in self.bucket_names(name)}
        if len(numbers) > 1:
            raise ValueError(f"{self.path(name)} mixes tables of {sorted(numbers)} buckets")
        return next(iter(numbers), None)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The table; an empty frame of ``schema`` when it was never written."""
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(self.current(name))
        return df.drop(BUCKET_COLUMN) if BUCKET_COLUMN in df.columns else df

    def read_bucketed(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name))

    def _write(self, df: DataFrame, name: str, folder: str, mode: str, partition_by: Sequence[str] = (),
               replace: str = "static") -> int:
        """Write to ``folder`` and return the number of rows written (counted during the write)."""
        seen = Observation(f"rows_{name}_{mode}")
        if partition_by:  # few files for each partition, and large ones split
            df = df.hint("rebalance", *partition_by)
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", replace)
        writer.options(**PARQUET).parquet(folder)
        return int(seen.get["rows"])

    def _replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the next version of the table, and make it the current one in one step."""
        newest = max((n for n in self._entries(self.path(name)) if n.startswith(VERSION)), default=f"{VERSION}0-")
        number = int(newest.removeprefix(VERSION).partition("-")[0]) + 1
        folder = f"{self.path(name)}/{VERSION}{number:08d}-{uuid.uuid4().hex[:8]}"
        rows = self._write(df, name, folder, "errorifexists", partition_by)
        marker, fs = self._hadoop(f"{folder}/{COMPLETE}")
        fs.create(marker).close()
        return rows

    def overwrite(self, name: str, df: DataFrame) -> int:
        return self._replace(df, name)

    def append(self, name: str, df: DataFrame) -> int:
        return self._write(df, name, self.current(name), "append") if self.exists(name) else self._replace(df, name)

    def overwrite_bucketed(self, name: str, df: DataFrame, keys: Sequence[str], buckets: int | None = None) -> int:
        """Replace the whole table, partitioned by the hash bucket of ``keys``; their number follows its size."""
        return self._replace(df.withColumn(BUCKET_COLUMN, key_bucket(keys, buckets or buckets_for(df))), name, [BUCKET_COLUMN])

    def overwrite_bucketed_as_is(self, name: str, df: DataFrame) -> int:
        """Replace the whole table with ``df``, which already carries ``_bucket``."""
        return self._replace(df, name, [BUCKET_COLUMN])

    def replace_buckets(self, name: str, df: DataFrame) -> int:
        """Replace only the buckets present in ``df`` (which carries ``_bucket``).

        The new contents usually derive from the old ones, and Spark refuses to
        overwrite files a plan is still reading; they are therefore written to a
        folder of their own first, which is removed once they are in the table.
        """
        staged = f"{scratch_dir(self.spark, 'buckets')}/rows"
        df.write.options(**PARQUET).parquet(staged)
        rows = self._write(self.spark.read.schema(df.schema).parquet(staged), name, self.current(name), "overwrite",
                           [BUCKET_COLUMN], "dynamic")
        folder, fs = self._hadoop(staged)
        fs.delete(folder, True)
        return rows
