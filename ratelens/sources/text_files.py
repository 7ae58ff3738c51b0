"""Raw text inputs: header CSV in a given charset, and numbered lines of text files.

``read_lines`` numbers the lines of each file (1-based) without collecting anything:
Spark reads each file split in order, so sorting by (file, split start, position in
split) and numbering consecutively gives file order; each file's first id is then
subtracted. The numbered lines feed the same parsers as the Parquet line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.operators.relational import sequential_ids
from ratelens.sources import plant_lines
from ratelens.sources.rating_lines import parse_rating_lines


def read_csv_table(spark: SparkSession, path: str, encoding: str = "UTF-8",
                   schema: T.StructType | None = None) -> DataFrame:
    """Header CSV with quoted fields; all columns as strings unless ``schema`` is given."""
    reader = (spark.read.option("header", True).option("encoding", encoding)
              .option("quote", '"').option("escape", '"').option("multiLine", True)
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str, drop_header: bool = False) -> DataFrame:
    """``file_name, line_no, value`` for every line of the text files under ``path``.

    With ``drop_header`` the lines equal to their file's first line are left out.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    ids = sequential_ids(raw, [F.col("file_name"), F.col("_start"), F.col("_pos")], "_id")
    first = ids.groupBy("file_name").agg(F.min("_id").alias("_first"))
    lines = ids.join(first, "file_name").select(
        "file_name", (F.col("_id") - F.col("_first") + 1).alias("line_no"), "value"
    )
    if drop_header:
        header = lines.where(F.col("line_no") == 1).select("file_name", F.col("value").alias("_header"))
        lines = lines.join(header, "file_name").where(F.col("value") != F.col("_header")).drop("_header")
    return lines


def read_rating_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``user::movie::rating::time`` text files: (ratings, quarantined lines)."""
    return parse_rating_lines(read_lines(spark, path))


def read_basket_files(spark: SparkSession, path: str) -> DataFrame:
    """Ragged ``label,item,item,...`` text files as baskets with line numbers."""
    return plant_lines.baskets(read_lines(spark, path))
