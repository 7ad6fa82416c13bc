"""A bounded sample of labelled texts to fit a classifier on, and words of text blocks as arrays.

The texts of a sample stay on the executors: models turn them into features there, and only
those come to the driver, which fits them.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold of a row, from the CRC of its id as text; null ids are in none."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int) -> DataFrame:
    """(doc_id, label, text) of at most ``per_class`` documents of each 0/1 label.

    ``learn`` says which rows of ``labels`` may be used. The sample is chosen by a hash of the
    id, so reruns agree; a document labelled twice counts as 1 if either label is; one that
    is stored twice gives its smallest text.
    """
    known = (labels.filter(learn & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
             .withColumn("_order", F.xxhash64("doc_id")))
    picked = [known.filter(F.col("label") == y).orderBy("_order", "doc_id").limit(per_class) for y in (0, 1)]
    few = F.broadcast(picked[0].unionByName(picked[1]).drop("_order"))
    return docs.select("doc_id", "text").join(few, "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def lists(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the length of each list."""
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False), values.value_lengths().to_numpy(zero_copy_only=False)


@cache
def lower_case() -> np.ndarray:
    """Lower-case code point of each code point, zero for what is no letter."""
    chars = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in chars), np.uint32, 0x110000)


def word_starts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of letters begin, and the lower-case codes (zero: no letter)."""
    lowered = lower_case()[codes]
    letter = lowered > 0
    return np.flatnonzero(letter[1:] & ~letter[:-1]) + 1, lowered


def by_owner(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sum of the values of each owner 0..n-1."""
    return np.bincount(owner, values, n)


def adam(params: list[np.ndarray], gradients, steps: int, rate: float) -> None:
    """Minimises in place; ``gradients(params)`` gives one array for each parameter."""
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for t in range(1, steps + 1):
        for p, g, m, s in zip(params, gradients(params), means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-9)
