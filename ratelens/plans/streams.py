"""Streaming jobs run over the tables as arrivals, drained to completion.

Each job reads its table's Parquet files as a stream, runs with an ``availableNow``
trigger and a checkpoint in a fresh working folder, and returns its output table. The
same functions in ``ratelens.streaming`` run continuously with a processing-time
trigger on a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.plans.movies import MOVIE_RATINGS_INGEST_SQL
from ratelens.plans.watch import status_codes
from ratelens.session import work_dir
from ratelens.sources.tables import SCHEMAS, read_table
from ratelens.streaming import popularity
from ratelens.streaming import rating_streams as rs
from ratelens.streaming import watch_events as we
from ratelens.streaming.runner import read_batches, table_stream

_CURRENT_SQL = """
cur AS (SELECT user_id, anime_id,
               arg_max({{'s': watching_status, 'e': watched_episodes, 't': event_time}},
                   (event_time, ingest_time, coalesce(watched_episodes, -2147483648), watched_episodes IS NOT NULL,
                    watching_status)) AS c
        FROM watch_events WHERE watching_status IN (SELECT status FROM watching_status)
        GROUP BY user_id, anime_id)"""

WATCH_STATUS_CURRENT_SQL = "WITH" + _CURRENT_SQL.replace("{{", "{").replace("}}", "}") + """
SELECT user_id, anime_id, c.s AS watching_status, trim(w.description) AS description,
       c.e AS watched_episodes, c.t AS event_time
FROM cur JOIN watching_status w ON w.status = c.s
"""

WATCH_STATUS_DAILY_COUNTS_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, watching_status, count(*)::BIGINT AS n_events
FROM (SELECT DISTINCT * FROM watch_events
      WHERE epoch_us(ingest_time) - epoch_us(event_time) <= 172800000000)
GROUP BY ALL
"""

WATCH_EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM watch_events"

RATING_STREAM_TITLE_MEANS_SQL = """
WITH c AS (SELECT anime_id, rating::DOUBLE AS rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, anime_id
                               ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
  FROM anime_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 10) WHERE rn = 1)
SELECT anime_id, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating FROM c GROUP BY anime_id
"""

LATE_RATING_QUARANTINE_SQL = """
SELECT user_id, anime_id, rating::DOUBLE AS rating, rated_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(rated_at)) / 3600000000.0 AS lag_hours
FROM anime_ratings WHERE epoch_us(loaded_at) - epoch_us(rated_at) > 604800000000
"""

RATING_LINES_STREAM_INGEST_SQL = MOVIE_RATINGS_INGEST_SQL

WEEKLY_POPULAR_TITLES_SQL = """
WITH a AS (SELECT DISTINCT user_id, anime_id, CAST(made AT TIME ZONE 'UTC' AS DATE) AS day FROM (
  SELECT user_id, anime_id, rated_at AS made, loaded_at AS arrived FROM anime_ratings
  UNION ALL SELECT user_id, anime_id, event_time, ingest_time FROM watch_events) WHERE epoch_us(arrived) - epoch_us(made) <= 172800000000),
w AS (SELECT anime_id, (day + i::INT)::DATE AS day, count(DISTINCT user_id) AS n FROM a, range(7) r(i) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, anime_id) AS rank FROM w WHERE day <= (SELECT max(day) FROM a))
SELECT r.day, r.rank::INT AS rank, r.anime_id, name, r.n AS n_users, r.n - coalesce(b.n, 0) AS change
FROM ranked r LEFT JOIN w b ON b.anime_id = r.anime_id AND b.day = r.day - 7 LEFT JOIN anime ON mal_id = r.anime_id WHERE rank <= 10
"""


def watch_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct watch events, each emitted once by a restartable de-duplicating stream."""
    out = work_dir(spark, "watch_event_dedup")
    path = we.run_event_dedup(table_stream(spark, data_dir, "watch_events"), out)
    return read_batches(spark, path, SCHEMAS["watch_events"]).select(SCHEMAS["watch_events"].names)


def watch_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status per (user, title) maintained by a streaming upsert."""
    codes = status_codes(spark, data_dir)
    out = work_dir(spark, "watch_status_current")
    target = we.run_current_status(table_stream(spark, data_dir, "watch_events"), codes, out)
    return we.describe_current(target, codes)


def watch_status_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct on-time events per UTC day and status; late events go to their own output."""
    out = work_dir(spark, "watch_status_daily_counts")
    return we.run_daily_counts(table_stream(spark, data_dir, "watch_events"), out).drop("closed")


def rating_stream_title_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-rating count and mean per title, updated incrementally per micro-batch."""
    out = work_dir(spark, "rating_stream_title_means")
    titles = rs.run_title_means(table_stream(spark, data_dir, "anime_ratings"), out)
    return rs.title_means(titles)


def late_rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that arrived more than seven days after they were made, with the lag."""
    out = work_dir(spark, "late_rating_quarantine")
    quarantine, _ = rs.run_late_quarantine(table_stream(spark, data_dir, "anime_ratings"), out)
    schema = "user_id long, anime_id long, rating double, rated_at timestamp, loaded_at timestamp, lag_hours double"
    return read_batches(spark, quarantine, schema).select(
        "user_id", "anime_id", "rating", "rated_at", "loaded_at", "lag_hours")


def rating_lines_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rating lines, each line applied once, from a restartable stream."""
    out = work_dir(spark, "rating_lines_stream_ingest")
    path = rs.run_line_ingest(table_stream(spark, data_dir, "rating_lines"), out)
    schema = ("file_name string, line_no long, user_id long, movie_id long, rating double, "
              "rated_at timestamp")
    return read_batches(spark, path, schema).select(
        "file_name", "line_no", "user_id", "movie_id", "rating", "rated_at")


def weekly_popular_titles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten titles with most users in the past week, and the change from the week before."""
    out = work_dir(spark, "weekly_popular_titles")
    popularity.run_activity(table_stream(spark, data_dir, "anime_ratings"), table_stream(spark, data_dir, "watch_events"), out)
    names = read_table(spark, data_dir, "anime").select(F.col("mal_id").alias("anime_id"), "name")
    return popularity.popular_titles(popularity.activity(spark, out), names)
