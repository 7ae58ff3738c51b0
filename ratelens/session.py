"""Session-level helpers: where to put checkpoints and job working folders.

The cluster names a shared folder in ``spark.checkpoint.dir``; jobs read it from the
session. Only a local-mode session without that setting gets a fresh private folder, so
tests and single-machine runs work out of the box while clusters never write to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Setting that has shuffle files deleted at the end of the execution that wrote them.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring one for local sessions when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratelens-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ratelens-work/{job}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run the body with another value of a session setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame, label: str, **options) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only once (a
    reliable checkpoint of an uncached plan computes it twice), and later scans can
    prune columns and push filters into the written files. Shuffle files are of no use once
    the table stands, so executors delete them at once and not when the driver collects garbage.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder`` on any file system that Spark can read; none when it doesn't exist."""
    fs, path = _hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails when it exists already."""
    fs, target = _hadoop_path(spark, path)
    out = fs.create(target, False)
    out.write(bytearray(text.encode()))
    out.close()
