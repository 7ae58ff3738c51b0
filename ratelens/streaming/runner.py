"""Building blocks for the streaming jobs: table streams, triggers, idempotent batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratelens.session import list_names
from ratelens.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` in ``folder``: ``<name>.parquet`` and arrivals named ``<name>-*.parquet``, files or folders."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")


def start(writer: DataStreamWriter, checkpoint: str, once: bool = True,
          interval: str = "1 minute") -> StreamingQuery:
    """Start with a checkpoint; ``once`` drains what is available and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def run_until_drained(writer: DataStreamWriter, checkpoint: str) -> None:
    query = start(writer, checkpoint, once=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch_id=<id>``; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches_before(spark: SparkSession, path: str, batch_id: int | None, schema, read_as=None) -> DataFrame:
    """Rows written by batches before ``batch_id``, so that a replayed batch ignores itself.

    Empty when there are none yet. ``read_as`` gives the types of the files and of any partition columns.
    """
    if not list_names(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if read_as is not None:
        reader = reader.schema(T.StructType([*read_as, T.StructField("batch_id", T.IntegerType())]))
    rows = reader.parquet(path)
    return (rows if batch_id is None else rows.where(F.col("batch_id") < batch_id)).drop("batch_id")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written under ``path`` (empty when none yet)."""
    return read_batches_before(spark, path, None, schema)
