"""Declared schemas and readers for the Parquet tables the jobs consume.

Reading with a declared schema keeps the plan independent of file-footer inference
and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "anime": _schema(
        ("mal_id", _L), ("name", _S), ("score", _S), ("genres", _S), ("english_name", _S),
        ("type", _S), ("episodes", _S), ("aired", _S), ("premiered", _S), ("studios", _S),
        ("source", _S), ("duration", _S), ("age_rating", _S), ("members", _L), ("favorites", _L),
        *[(f"score_{s}", _S) for s in range(10, 0, -1)],
    ),
    "anime_synopsis": _schema(
        ("mal_id", _L), ("name", _S), ("score", _S), ("genres", _S), ("synopsis", _S)
    ),
    "watching_status": _schema(("status", _I), ("description", _S)),
    "anime_ratings": _schema(
        ("user_id", _L), ("anime_id", _L), ("rating", T.FloatType()),
        ("rated_at", _TS), ("loaded_at", _TS),
    ),
    "watch_events": _schema(
        ("user_id", _L), ("anime_id", _L), ("watching_status", _I), ("watched_episodes", _I),
        ("event_time", _TS), ("ingest_time", _TS),
    ),
    "rating_lines": _schema(("file_name", _S), ("line_no", _L), ("value", _S)),
    "plant_lines": _schema(("file_name", _S), ("line_no", _L), ("value", _S)),
    "region_codes": _schema(("code", _S), ("name", _S), ("country", _S)),
    "tree_inventory": _schema(
        ("record_id", _L), ("emp_no", _L), ("survey_year", _I), ("arrond", _S), ("rue", _S),
        ("no_civiq", _S), ("nom_parc", _S), ("essence_latin", _S), ("dhp", T.DoubleType()),
        ("date_plantation", _TS),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
