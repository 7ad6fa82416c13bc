"""Hand-kept files: CSV sheets with a header line, loaded into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

# A value that never occurs in a sheet, used as the CSV reader's NULL marker so
# that an empty unquoted field reads as NULL while a quoted "" stays ''.
_NO_NULL_TEXT = "\u0000"


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV sheet: header line, RFC 4180 quoting, types inferred, text byte for byte.

    Integer columns are widened to bigint, so an id column has one type whatever
    the magnitude of the ids in a given file. A line with more or fewer fields than the
    header fails the load; by default Spark would cut or fill it up silently.
    """
    df = spark.read.csv(path, header=True, inferSchema=True, mode="FAILFAST", multiLine=True, quote='"',
                        escape='"', nullValue=_NO_NULL_TEXT, emptyValue="", encoding="UTF-8",
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return df.select(*[F.col(f.name).cast(LongType()) if isinstance(f.dataType, IntegerType)
                       else F.col(f.name) for f in df.schema.fields])
