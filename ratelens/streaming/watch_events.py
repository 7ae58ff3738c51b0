"""Streaming jobs over watch-list events: de-duplication, current status, daily counts.

Re-delivered copies are equal in every column, including ``ingest_time``. Distinct events are
stored by the month of that time and sorted by it, and a batch is compared only with events that arrived in
the same span, so files may arrive in any order and as late as they like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.functions.ratings import latest_per_key
from ratelens.operators.merge import append_latest, utc_date
from ratelens.operators.relational import join_dimension, with_scalars
from ratelens.session import materialize
from ratelens.sources.deltas import DeltaTable, batch_mark
from ratelens.sources.tables import SCHEMAS
from ratelens.streaming.runner import read_batches, read_batches_before, run_until_drained, write_batch

EVENT_COLUMNS = [f.name for f in SCHEMAS["watch_events"]]
EVENT_KEYS = ["user_id", "anime_id"]
EVENT_ORDER = ["event_time", "ingest_time", "watched_episodes"]
CURRENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("anime_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("ingest_time", T.TimestampType()),
    T.StructField("watched_episodes", T.IntegerType()), T.StructField("watching_status", T.IntegerType()),
])
COUNT_SCHEMA = "day date, watching_status int, n_events bigint, newest date"
ON_TIME_MICROS = 48 * 3600 * 1_000_000


# ------------------------------------------------------------------ de-duplication

def distinct_batch(path: str):
    """foreachBatch function: append the events that no earlier batch had, by month of arrival."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.date_format(utc_date("ingest_time"), "yyyy-MM").alias("ingest_month")
        rows = batch.select(*EVENT_COLUMNS, F.coalesce(month, F.lit("none")).alias("ingest_month")).distinct()
        # One row per month: which stored events may be copies.
        spans = rows.groupBy("ingest_month").agg(F.min("ingest_time").alias("low"), F.max("ingest_time").alias("high")).collect()
        low, high = min((s.low for s in spans if s.low), default=None), max((s.high for s in spans if s.high), default=None)
        schema = T.StructType([*SCHEMAS["watch_events"], T.StructField("ingest_month", T.StringType())])
        stored = read_batches_before(spark, path, batch_id, schema, schema).where(F.col("ingest_month").isin([s.ingest_month for s in spans]))
        near = stored.where(F.col("ingest_time").isNull() | F.col("ingest_time").between(F.lit(low), F.lit(high)))
        new = rows.exceptAll(near.select(rows.columns)).hint("rebalance", "ingest_month")
        new.sortWithinPartitions("ingest_month", "ingest_time").write.mode("overwrite").partitionBy("ingest_month").parquet(
            f"{path}/batch_id={batch_id}")

    return apply


def run_event_dedup(events: DataFrame, out_dir: str) -> str:
    """Append distinct events to ``out_dir/events``; a restart or a repeated file adds no copy."""
    run_until_drained(events.writeStream.foreachBatch(distinct_batch(f"{out_dir}/events")), f"{out_dir}/_checkpoint")
    return f"{out_dir}/events"


# ------------------------------------------------------------------ current status

def _valid_and_invalid(batch: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = codes.select(F.col("status").alias("watching_status"))
    return (join_dimension(batch, known, "watching_status", "left_semi"),
            join_dimension(batch, known, "watching_status", "left_anti"))


def latest_events(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, EVENT_KEYS, EVENT_ORDER, ["watching_status"])


def current_status_batch(target: DeltaTable, codes: DataFrame, quarantine: str):
    """foreachBatch function: quarantine unknown statuses, append the latest of the rest to ``target``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        mark = batch_mark(batch_id)
        if mark in target.marks():
            return  # already committed: a replay after a restart
        valid, invalid = _valid_and_invalid(batch, codes)
        write_batch(invalid.withColumn("reason", F.lit("unknown watch status")), quarantine, batch_id)
        append_latest(target, latest_events(valid), mark, latest_events)

    return apply


def run_current_status(events: DataFrame, codes: DataFrame, out_dir: str) -> DeltaTable:
    """Keep ``out_dir/current`` up to date; its latest row per pair is the current valid event."""
    target = DeltaTable(events.sparkSession, f"{out_dir}/current", CURRENT_SCHEMA)
    writer = events.writeStream.foreachBatch(current_status_batch(target, codes, f"{out_dir}/quarantine"))
    run_until_drained(writer, f"{out_dir}/_checkpoint")
    return target


def describe_current(target: DeltaTable, codes: DataFrame) -> DataFrame:
    labels = codes.select(F.col("status").alias("watching_status"), "description")
    return join_dimension(latest_events(target.read()), labels, "watching_status").select(
        "user_id", "anime_id", "watching_status", "description", "watched_episodes", "event_time")


# ------------------------------------------------------------------ daily counts

def on_time(max_lag_micros: int = ON_TIME_MICROS):
    lag = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    return lag <= F.lit(max_lag_micros)


def daily_counts(events: DataFrame) -> DataFrame:
    """On-time events per (UTC day of event_time, status), and the newest arrival, from distinct events."""
    return events.groupBy(utc_date("event_time").alias("day"), "watching_status").agg(
        F.count(F.when(on_time(), F.lit(1))).alias("n_events"), F.max(utc_date("ingest_time")).alias("newest"))


def counting_batch(out_dir: str):
    """foreachBatch function: store the batch's new events, their counts per day, and the late ones apart."""
    store = distinct_batch(f"{out_dir}/events")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        schema = T.StructType([*SCHEMAS["watch_events"], T.StructField("ingest_month", T.StringType())])
        new = batch.sparkSession.read.schema(schema).parquet(f"{out_dir}/events/batch_id={batch_id}").select(EVENT_COLUMNS)
        write_batch(daily_counts(new), f"{out_dir}/counts", batch_id)
        write_batch(new.where(~on_time()), f"{out_dir}/late_events", batch_id)

    return apply


def counts_per_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts per day and status. ``closed`` days can't change, going by the newest arrival."""
    partial = read_batches(spark, f"{out_dir}/counts", COUNT_SCHEMA)
    total = partial.groupBy("day", "watching_status").agg(F.sum("n_events").alias("n_events")).where("n_events > 0")
    newest = partial.agg(F.max("newest").alias("newest"))
    return with_scalars(total, newest).select("day", "watching_status", "n_events", (F.date_add("day", 3) <= F.col("newest")).alias("closed"))


def run_daily_counts(events: DataFrame, out_dir: str) -> DataFrame:
    """Take in new events, append days that have closed since to ``out_dir/closed_days``, and return all counts.

    A day is appended once. Should a delayed file still change it, its new counts are appended as well.
    """
    spark = events.sparkSession
    run_until_drained(events.writeStream.foreachBatch(counting_batch(out_dir)), f"{out_dir}/_checkpoint")
    counts = counts_per_day(spark, out_dir)
    closed = counts.where("closed").drop("closed")
    told = read_batches(spark, f"{out_dir}/closed_days", closed.schema).select(closed.columns)
    materialize(closed.exceptAll(told), "closed-days").write.mode("append").parquet(f"{out_dir}/closed_days")
    return counts
