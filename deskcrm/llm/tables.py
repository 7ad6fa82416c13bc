"""Reading corpus tables, mapping texts in Arrow batches, and settling intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from deskcrm.session import checkpoint_dir

# Characters worked on at once: small enough for the processor's cache.
BLOCK_CHARS = 300_000
SLICE_ROWS = 250


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder, and read back.

    It cuts the lineage like a checkpoint, but computes the rows only once.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, score: Callable[[list[str]], list], fields: Sequence[StructField],
              keep: Sequence[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` plus the columns that ``score`` makes of its texts.

    ``score`` gets a list of texts (null: empty) and returns one sequence per field.
    A kept column with the name of a result column gives way to the result.
    """
    made = {f.name.lower() for f in fields}
    kept = [c for c in docs.columns if c in set(keep) and c.lower() not in made]
    columns = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)]  # any name will do
    if text not in kept:
        columns.append(F.col(f"`{text}`").alias("_text"))
    at = kept.index(text) if text in kept else len(kept)
    n_kept = len(kept)
    out = StructType([*(StructField(c, docs.schema[c].dataType) for c in kept), *fields])
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made_columns = [[] for _ in fields]
            for block in blocks([x or "" for x in batch.column(at).to_pylist()]):
                for column, values in zip(made_columns, score(block), strict=True):
                    column.extend(values)
            arrays = [batch.column(i) for i in range(n_kept)]
            arrays += [pa.array(c, arrow_type(f.dataType)) for c, f in zip(made_columns, fields, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(*columns).mapInArrow(run, out)


ARROW = {"long": pa.int64(), "integer": pa.int32(), "double": pa.float64(), "string": pa.string(),
         "binary": pa.binary(), "boolean": pa.bool_()}


def arrow_type(kind: DataType) -> pa.DataType:
    if isinstance(kind, ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    if isinstance(kind, StructType):
        return pa.struct([(f.name, arrow_type(f.dataType)) for f in kind.fields])
    return ARROW[kind.typeName()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that only a few texts and results are in memory twice."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts in their order, in runs of about ``limit`` characters."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t) + 1
        if size >= limit:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, a line feed before each and one at the end; positions of those.

    Text ``i`` lies between marks ``i`` and ``i + 1``.
    """
    joined = "\n" + "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    marks = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)])
    return codes, marks
