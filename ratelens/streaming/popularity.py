"""Popular titles of the past week, from ratings and watch lists that arrive as streams.

The stream stores who was active on which title on which day. A replayed batch overwrites its own folder, and copies
in other batches are removed when the days are counted, so a stop, a restart or a repeated file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators.merge import utc_date
from ratelens.operators.relational import join_dimension, top_k_per_group, with_scalars
from ratelens.streaming.runner import read_batches, run_until_drained, write_batch
from ratelens.streaming.watch_events import ON_TIME_MICROS

WEEK = 7
N_TITLES = 10
ACTIVITY_SCHEMA = "anime_id bigint, user_id bigint, day date"


def on_time_activity(rows: DataFrame, time: str, arrival: str) -> DataFrame:
    """User, title and day of rows that arrived at most 48 hours after their time."""
    lag = F.unix_micros(arrival) - F.unix_micros(time)
    return rows.where(lag <= ON_TIME_MICROS).select("anime_id", "user_id", utc_date(time).alias("day"))


def run_activity(ratings: DataFrame, events: DataFrame, out_dir: str) -> None:
    """Store the activity of newly arrived ratings and watch-list events under ``out_dir``."""
    both = on_time_activity(ratings, "rated_at", "loaded_at").union(on_time_activity(events, "event_time", "ingest_time"))
    store = lambda batch, batch_id: write_batch(batch.distinct(), f"{out_dir}/activity", batch_id)
    run_until_drained(both.writeStream.foreachBatch(store), f"{out_dir}/_checkpoint")


def activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """All activity stored so far; a user, title and day may occur once per batch."""
    return read_batches(spark, f"{out_dir}/activity", ACTIVITY_SCHEMA).select("anime_id", "user_id", "day")


def users_of_week(active: DataFrame) -> DataFrame:
    """Distinct users per title over each day and the six before, and over the week before that.

    The days on which a user counts for a title are one set, at most as long as the calendar. Each holds a day once, so
    users need no comparing afterwards, and counts are summed before the shuffle by title and day.
    """
    week = F.transform(F.collect_set("day"), lambda day: F.sequence(day, F.date_add(day, WEEK - 1)))
    counted = active.groupBy("anime_id", "user_id").agg(F.array_distinct(F.flatten(week)).alias("days"))
    days = counted.select("anime_id", F.explode("days").alias("day"))
    n = days.groupBy("anime_id", "day").agg(F.count(F.lit(1)).alias("n"))
    now = F.struct("day", F.col("n").alias("n_users"), F.lit(0).cast("bigint").alias("before"))
    later = F.struct(F.date_add("day", WEEK).alias("day"), F.lit(0).cast("bigint").alias("n_users"), F.col("n").alias("before"))
    return n.select("anime_id", F.inline(F.array(now, later))).groupBy("anime_id", "day").agg(
        F.sum("n_users").alias("n_users"), F.sum("before").alias("before"))


def popular_titles(active: DataFrame, names: DataFrame, n: int = N_TITLES) -> DataFrame:
    """The ``n`` titles with most users for each day up to the last with activity; ``names`` is keyed by title."""
    weeks = with_scalars(users_of_week(active), active.agg(F.max("day").alias("_last"))).where("day <= _last AND n_users > 0")
    best = top_k_per_group(weeks, ["day"], [F.col("n_users").desc(), F.col("anime_id")], n)
    return join_dimension(best, names, "anime_id", "left").select(
        "day", F.col("rank").cast("int").alias("rank"), "anime_id", "name", "n_users", (F.col("n_users") - F.col("before")).alias("change"))
