"""Flatten nested arrays of structs into rows.

``flatten_struct_array`` zips the wanted struct fields (``arrays_zip`` of
``arr.field`` columns) and ``inline``s the result. Unlike ``explode(arr)`` followed
by field access, this lets the Parquet scan read only the nested fields in use:
a ticket audit's ``events`` carries long comment bodies, and a job that needs
only ids should not read them.

Like SQL's correlated ``UNNEST``, an empty or NULL array produces no rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_struct_array(df: DataFrame, array_col: str, fields: Mapping[str, str],
                         keep: Mapping[str, str], distinct: bool = False) -> DataFrame:
    """One row per array element; with ``distinct``, equal elements of one array give one row.

    ``fields`` maps output name → struct field name; ``keep`` maps output name →
    parent column carried onto every element row.
    """
    zipped = F.arrays_zip(*[F.col(f"{array_col}.{src}").alias(out) for out, src in fields.items()])
    if distinct:
        zipped = F.array_distinct(zipped)
    parents = [F.col(src).alias(out) for out, src in keep.items()]
    exploded = df.select(*parents, F.inline(zipped))
    return exploded.select(*keep.keys(), *fields.keys())
