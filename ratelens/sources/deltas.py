"""A keyed table stored as deltas with one commit file per batch, so that a commit costs as much as its batch.

Deltas are staged first and count only once their batch is published, by creating one file under
``<path>/commits``. Batches are published in order, so a stopped job resumes after the last one.
Readers take the rows of all published deltas; compaction replaces the older ones by a single base.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.session import create_file, list_names

BUCKETS = 16


class DeltaTable:
    """``bucket_by`` names a column by whose hash rows are also stored, so that readers can ask for a few buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, bucket_by: str | None = None):
        self.spark, self.path, self.schema, self.bucket_by = spark, path.rstrip("/"), schema, bucket_by
        self.extra = [T.StructField("bucket", T.IntegerType())] if bucket_by else []

    def bucket(self) -> Column:
        return F.pmod(F.hash(self.bucket_by), F.lit(BUCKETS)).alias("bucket")

    def _typed(self, rows: DataFrame, *more: str) -> DataFrame:
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema]
        return rows.select(*more, *columns, *([self.bucket()] if self.bucket_by else []))

    def marks(self) -> list[str]:
        """Published batches, in order."""
        return sorted(name.removesuffix(".json") for name in list_names(self.spark, f"{self.path}/commits"))

    def details(self, mark: str) -> dict:
        """What was recorded when the batch was published."""
        return json.loads(self.spark.read.text(f"{self.path}/commits/{mark}.json").first()[0])

    def stage(self, rows: DataFrame) -> None:
        """Write deltas from rows with a column ``mark``; earlier staged rows of the same marks are replaced.

        A small batch is written as one file, a large one by several tasks.
        """
        parts = ["mark", *(f.name for f in self.extra)]
        self._typed(rows, "mark").hint("rebalance", *parts).write.option("partitionOverwriteMode", "dynamic").partitionBy(
            *parts).mode("overwrite").parquet(f"{self.path}/deltas")

    def publish(self, mark: str, details: dict) -> None:
        create_file(self.spark, f"{self.path}/commits/{mark}.json", json.dumps(details))

    def _base(self) -> str:
        done = [name for name in list_names(self.spark, f"{self.path}/base")
                if "_SUCCESS" in list_names(self.spark, f"{self.path}/base/{name}")]
        return max(done, default="")

    def pending_deltas(self) -> int:
        """Published batches since the last compaction."""
        base = self._base()
        return sum(mark > base for mark in self.marks())

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All published rows: those of the base and of each later delta. A key may occur in several."""
        marks, base = self.marks(), self._base()
        columns = self.schema.names
        wanted = F.lit(True) if buckets is None else F.col("bucket").isin(buckets)
        rows = self.spark.createDataFrame([], self.schema)
        if base:
            stored = self.spark.read.schema(T.StructType([*self.schema, *self.extra])).parquet(f"{self.path}/base/{base}")
            rows = stored.where(wanted).select(columns)
        if marks and marks[-1] > base and "deltas" in list_names(self.spark, self.path):
            schema = T.StructType([*self.schema, T.StructField("mark", T.StringType()), *self.extra])
            deltas = self.spark.read.schema(schema).parquet(f"{self.path}/deltas")
            later = deltas.where((F.col("mark") > base) & (F.col("mark") <= marks[-1]) & wanted).select(columns)
            rows = rows.unionByName(later) if base else later
        return rows

    def compact(self, current: DataFrame) -> None:
        """Store ``current``, one row per key, as the base up to the last published batch."""
        parts = [f.name for f in self.extra]
        rows = self._typed(current)
        writer = (rows.hint("rebalance", *parts) if parts else rows).write.mode("overwrite")
        (writer.partitionBy(*parts) if parts else writer).parquet(f"{self.path}/base/{self.marks()[-1]}")


def batch_mark(batch_id: int) -> str:
    """Marks of streamed batches, which sort like their ids."""
    return f"{batch_id:012d}"
