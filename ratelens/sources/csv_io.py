"""Quoted CSV export and typed read-back that preserve every value exactly.

Fields holding the delimiter, quotes or line breaks are quoted, quotes are doubled,
blanks are kept, a null is an empty field and an empty string is ``""``. Read back with
the same options and a declared schema, the rows equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # No null marker string: a null is written as an empty unquoted field and read back
    # as null, while an empty string travels as a quoted "".
    "nullValue": None,
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV files under ``path`` (one file per partition)."""
    writer = df.write.mode(mode)
    for k, v in _COMMON.items():
        writer = writer.option(k, v)
    writer.option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_csv`` with a declared schema."""
    reader = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
    for k, v in _COMMON.items():
        reader = reader.option(k, v)
    return reader.option("emptyValue", "").csv(path)
