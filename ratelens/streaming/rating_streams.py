"""Streaming jobs over rating arrivals: late-row quarantine, per-title means, line ingest.

Every ``foreachBatch`` function is idempotent per batch id: outputs are written to a
folder named after the batch (a replay overwrites it) or published as a delta marked with
the batch id (a replay of a published batch is skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.functions.ratings import latest_per_key, valid_rating
from ratelens.operators.merge import RATING_KEYS, RATING_ORDER, append_latest
from ratelens.session import materialize
from ratelens.sources.deltas import DeltaTable, batch_mark
from ratelens.sources.rating_lines import parse_rating_lines
from ratelens.streaming.runner import read_batches_before, run_until_drained, write_batch

LATE_MICROS = 7 * 86_400 * 1_000_000
CURRENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("anime_id", T.LongType()),
    T.StructField("rated_at", T.TimestampType()), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("rating", T.DoubleType()),
])
TITLE_SCHEMA = T.StructType([
    T.StructField("anime_id", T.LongType()), T.StructField("version", T.LongType()), T.StructField("n_ratings", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
])
RANGES_SCHEMA = "file_name string, block bigint, first bigint, last bigint"
#: Seen lines are kept as ranges within blocks of so many line numbers, so that a huge file is spread over tasks.
BLOCK_LINES = 100_000


# ------------------------------------------------------------------ late rows

def with_lag(ratings: DataFrame) -> DataFrame:
    lag = F.unix_micros("loaded_at") - F.unix_micros("rated_at")
    return ratings.withColumns({
        "_lag": lag,
        "lag_hours": lag.cast("double") / F.lit(3_600_000_000.0),
    })


def quarantine_batch(quarantine: str, main: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        b = with_lag(batch)
        late = b.where(F.col("_lag") > LATE_MICROS)
        write_batch(late.withColumn("rating", F.col("rating").cast("double")).drop("_lag"), quarantine, batch_id)
        write_batch(b.where(F.col("_lag") <= LATE_MICROS).drop("_lag", "lag_hours"), main, batch_id)

    return apply


def run_late_quarantine(ratings: DataFrame, out_dir: str) -> tuple[str, str]:
    """Split arrivals into ``quarantine`` (more than 7 days late) and ``ratings``."""
    writer = ratings.writeStream.foreachBatch(
        quarantine_batch(f"{out_dir}/quarantine", f"{out_dir}/ratings"))
    run_until_drained(writer, f"{out_dir}/_checkpoint")
    return f"{out_dir}/quarantine", f"{out_dir}/ratings"


# ------------------------------------------------------------------ per-title means

def latest_ratings(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, RATING_KEYS, RATING_ORDER, [])


def latest_titles(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["anime_id"], ["version"], ["n_ratings", "rating_sum"])


def _buckets(table: DeltaTable, rows: DataFrame) -> list[int]:
    """Buckets of ``table`` that ``rows`` fall into; at most as many as a table has."""
    return [r.bucket for r in rows.select(table.bucket()).distinct().collect()]


def title_means_batch(current: DeltaTable, titles: DeltaTable):
    """foreachBatch function: append the batch's latest ratings, and new counts and sums of their titles.

    Only winning rows change a title: a new (user, title) adds one rating, a replaced
    rating adds the difference. Titles are published before the ratings, so a replay
    finds the ratings as they were before the batch.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        mark = batch_mark(batch_id)
        if mark in current.marks():
            return
        valid = batch.where(valid_rating("rating")).withColumn("rating", F.col("rating").cast("double"))
        best = materialize(latest_ratings(valid), "latest-ratings")
        if mark not in titles.marks():
            stored = current.read(_buckets(current, best)).join(best.select(*RATING_KEYS), RATING_KEYS, "left_semi")
            old = latest_ratings(stored).select(*RATING_KEYS, F.struct(*RATING_ORDER).alias("_old"))
            both = best.join(old, RATING_KEYS, "left")
            wins = both.where(F.col("_old").isNull() | (F.struct(*RATING_ORDER) > F.col("_old")))
            change = wins.groupBy("anime_id").agg(
                F.count(F.when(F.col("_old").isNull(), F.lit(1))).alias("_n"),
                F.sum(F.col("rating") - F.coalesce(F.col("_old.rating"), F.lit(0.0))).alias("_sum"))
            before = latest_titles(titles.read(_buckets(titles, best)))
            new = change.join(before, "anime_id", "left").select(
                "anime_id", F.lit(batch_id).alias("version"), (F.coalesce("n_ratings", F.lit(0)) + F.col("_n")).alias("n_ratings"),
                (F.coalesce("rating_sum", F.lit(0.0)) + F.col("_sum")).alias("rating_sum"))
            append_latest(titles, new, mark, latest_titles)
        append_latest(current, best, mark, latest_ratings)

    return apply


def run_title_means(ratings: DataFrame, out_dir: str) -> DeltaTable:
    spark = ratings.sparkSession
    current = DeltaTable(spark, f"{out_dir}/current", CURRENT_SCHEMA, "anime_id")
    titles = DeltaTable(spark, f"{out_dir}/titles", TITLE_SCHEMA, "anime_id")
    writer = ratings.writeStream.foreachBatch(title_means_batch(current, titles))
    run_until_drained(writer, f"{out_dir}/_checkpoint")
    return titles


def title_means(titles: DeltaTable) -> DataFrame:
    t = latest_titles(titles.read()).where(F.col("n_ratings") > 0)
    return t.select("anime_id", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"))


# ------------------------------------------------------------------ line ingest

def line_ranges(lines: DataFrame) -> DataFrame:
    """Unbroken ranges of line numbers per file and block, from distinct ``file_name``, ``line_no``."""
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    place = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("line_no"))
    runs = lines.select("file_name", "line_no", block).withColumn("_run", F.col("line_no") - place)
    return runs.groupBy("file_name", "block", "_run").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last")).drop("_run")


def ingest_batch(out_dir: str):
    """foreachBatch function: parse lines not seen before, and log their places last.

    A line is known by file and number, so a file may arrive in pieces or twice. The log has one row
    per unbroken range of lines.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = read_batches_before(spark, f"{out_dir}/ranges", batch_id, RANGES_SCHEMA).alias("d")
        lines = batch.dropDuplicates(["file_name", "line_no"]).alias("l")
        seen = ((F.col("l.file_name") == F.col("d.file_name")) & (F.floor(F.col("l.line_no") / BLOCK_LINES) == F.col("d.block"))
                & F.col("l.line_no").between(F.col("d.first"), F.col("d.last")))
        lines = lines.join(done, seen, "left_anti").persist()
        good, bad = parse_rating_lines(lines)
        write_batch(good, f"{out_dir}/ratings", batch_id)
        write_batch(bad, f"{out_dir}/quarantine", batch_id)
        write_batch(line_ranges(lines), f"{out_dir}/ranges", batch_id)
        lines.unpersist()

    return apply


def run_line_ingest(lines: DataFrame, out_dir: str) -> str:
    writer = lines.writeStream.foreachBatch(ingest_batch(out_dir))
    run_until_drained(writer, f"{out_dir}/_checkpoint")
    return f"{out_dir}/ratings"
