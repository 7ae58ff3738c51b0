"""Anime ratings: loading, profiling, per-user and per-title summaries, splits and samples.

"Clean ratings" are the valid rows (rating present, not NaN, within 1..10) reduced to
one current row per (user, title): the latest ``rated_at``, then the latest
``loaded_at``, then the highest rating. Every recommender reads them. The train/test
split is a seeded md5 hash of (user, title), so it never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.hashing import seeded_bucket, seeded_hash
from ratelens.functions.ratings import (
    TRAIN_SEED,
    clean_ratings,
    split_column,
    train_test,
    valid_rating,
)
from ratelens.operators import profile
from ratelens.operators.merge import utc_date
from ratelens.operators.relational import global_rank, top_k, top_k_per_group, with_scalars
from ratelens.session import work_dir
from ratelens.sources.tables import read_table

# Shared SQL fragments: valid rows, clean (current) ratings and the seeded split.
VALID_RATINGS_SQL = """
valid AS (SELECT user_id, anime_id, rating::DOUBLE AS rating, rated_at, loaded_at
          FROM anime_ratings
          WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 10)"""
CLEAN_RATINGS_SQL = VALID_RATINGS_SQL + """,
clean AS (SELECT user_id, anime_id, rating, rated_at, loaded_at FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id, anime_id
                                         ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
            FROM valid) WHERE rn = 1)"""


def hash_sql(seed: int, a: str = "user_id", b: str = "anime_id") -> str:
    """SQL text of the seeded hash of two keys, as in ``seeded_hash``."""
    return f"('0x' || substr(md5('{seed}:' || {a} || ':' || {b}), 1, 8))::BIGINT"


SPLIT_SQL = CLEAN_RATINGS_SQL + f""",
split AS (SELECT *, CASE WHEN {hash_sql(2000)} % 10000 < 8000 THEN 'train' ELSE 'test' END AS subset
          FROM clean),
train AS (SELECT * FROM split WHERE subset = 'train'),
test AS (SELECT * FROM split WHERE subset = 'test')"""

ANIME_RATINGS_LOAD_SQL = "WITH" + CLEAN_RATINGS_SQL + "\nSELECT * FROM clean"

RATINGS_EDA_REPORT_SQL = "WITH" + VALID_RATINGS_SQL + """
SELECT (SELECT count(*) FROM anime_ratings)::BIGINT AS n_rows,
       (SELECT count(*) FROM anime_ratings WHERE rating IS NULL OR isnan(rating))::BIGINT AS n_missing,
       (SELECT count(*) FROM (SELECT 1 FROM anime_ratings GROUP BY user_id, anime_id
                              HAVING count(*) > 1))::BIGINT AS n_repeated_keys,
       count(*)::BIGINT AS n_valid,
       count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT anime_id)::BIGINT AS n_items,
       100.0 * (1 - count(*)::DOUBLE / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT anime_id))) AS sparsity,
       avg(rating) AS mean, stddev_samp(rating) AS stddev, min(rating) AS min, max(rating) AS max
FROM valid
"""

RATING_DESCRIBE_SQL = """
SELECT 'user_id' AS column_name, count(user_id)::BIGINT AS count, avg(user_id::DOUBLE) AS mean,
       stddev_samp(user_id::DOUBLE) AS stddev, min(user_id)::DOUBLE AS min, max(user_id)::DOUBLE AS max
FROM anime_ratings
UNION ALL
SELECT 'anime_id', count(anime_id), avg(anime_id::DOUBLE), stddev_samp(anime_id::DOUBLE),
       min(anime_id)::DOUBLE, max(anime_id)::DOUBLE FROM anime_ratings
UNION ALL
SELECT 'rating', count(r), avg(r), stddev_samp(r), min(r), max(r)
FROM (SELECT CASE WHEN NOT isnan(rating) THEN rating::DOUBLE END AS r FROM anime_ratings)
"""

RATINGS_MISSING_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('user_id', (SELECT count(*) FROM anime_ratings WHERE user_id IS NULL)::BIGINT),
  ('anime_id', (SELECT count(*) FROM anime_ratings WHERE anime_id IS NULL)::BIGINT),
  ('rating', (SELECT count(*) FROM anime_ratings WHERE rating IS NULL OR isnan(rating))::BIGINT),
  ('rated_at', (SELECT count(*) FROM anime_ratings WHERE rated_at IS NULL)::BIGINT),
  ('loaded_at', (SELECT count(*) FROM anime_ratings WHERE loaded_at IS NULL)::BIGINT)
) AS t(column_name, n_missing)
"""

DUPLICATE_RATING_KEYS_SQL = """
SELECT user_id, anime_id, count(*)::BIGINT AS n_rows FROM anime_ratings
GROUP BY user_id, anime_id HAVING count(*) > 1
"""

RATING_MATRIX_SHAPE_SQL = "WITH" + SPLIT_SQL + """
SELECT 'all' AS subset, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT anime_id)::BIGINT AS n_items, count(*)::BIGINT AS n_ratings FROM split
UNION ALL
SELECT subset, count(DISTINCT user_id), count(DISTINCT anime_id), count(*) FROM split GROUP BY subset
"""

RATING_MATRIX_SPARSITY_SQL = """
SELECT count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT anime_id)::BIGINT AS n_items,
       100.0 * (1 - count(*)::DOUBLE / nullif(count(DISTINCT user_id)::DOUBLE * count(DISTINCT anime_id), 0))
         AS sparsity
FROM anime_ratings
"""

USER_MEAN_RATINGS_SQL = "WITH" + CLEAN_RATINGS_SQL + """
SELECT user_id, avg(rating) AS user_mean, count(*)::BIGINT AS n_ratings FROM clean GROUP BY user_id
"""

ANIME_MEAN_RATINGS_SQL = "WITH" + CLEAN_RATINGS_SQL + """
SELECT anime_id, avg(rating) AS item_mean, count(*)::BIGINT AS n_ratings FROM clean GROUP BY anime_id
"""

RATING_DISTRIBUTION_SQL = "WITH" + SPLIT_SQL + """
SELECT rating, count(*)::BIGINT AS n_ratings FROM train GROUP BY rating ORDER BY rating
"""

ANIME_RATER_LISTS_SQL = "WITH" + CLEAN_RATINGS_SQL + """
SELECT anime_id, list({'user_id': user_id, 'rating': rating} ORDER BY user_id) AS raters,
       count(*)::BIGINT AS n_raters
FROM clean GROUP BY anime_id
"""

USER_PROFILE_SQL = "WITH" + SPLIT_SQL + """
SELECT user_id, avg(rating) AS user_mean, count(DISTINCT anime_id)::BIGINT AS n_titles
FROM train GROUP BY user_id
"""

ANIME_PROFILE_SQL = "WITH" + SPLIT_SQL + """
SELECT anime_id, avg(rating) AS item_mean, count(DISTINCT user_id)::BIGINT AS n_users
FROM train GROUP BY anime_id
"""

USER_ACTIVITY_RANKING_SQL = "WITH" + VALID_RATINGS_SQL + """
SELECT user_id, count(*)::BIGINT AS n_ratings,
       row_number() OVER (ORDER BY count(*) DESC, user_id)::BIGINT AS rank
FROM valid GROUP BY user_id
"""

ANIME_POPULARITY_RANKING_SQL = "WITH" + VALID_RATINGS_SQL + """
SELECT anime_id, count(*)::BIGINT AS n_ratings,
       row_number() OVER (ORDER BY count(*) DESC, anime_id)::BIGINT AS rank,
       count(*) / (SELECT count(*) FROM valid)::DOUBLE AS share
FROM valid GROUP BY anime_id
"""

LATEST_RATINGS_SQL = "WITH" + VALID_RATINGS_SQL + """
SELECT row_number() OVER (ORDER BY rated_at DESC, user_id, anime_id, loaded_at)::INT AS position,
       user_id, anime_id, rating, rated_at, loaded_at
FROM valid ORDER BY position LIMIT 100
"""

RATINGS_SPLIT_SQL = "WITH" + SPLIT_SQL + """
SELECT user_id, anime_id, rating, subset FROM split
"""

RATINGS_SAMPLE_SQL = "WITH" + CLEAN_RATINGS_SQL + f"""
SELECT user_id, anime_id, rating FROM clean WHERE {hash_sql(77)} % 10000 < 1000
"""

CAP_RATINGS_PER_ANIME_SQL = "WITH" + CLEAN_RATINGS_SQL + f"""
SELECT user_id, anime_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY {hash_sql(10)}, user_id) AS rn FROM clean)
WHERE rn <= 10
"""

GLOBAL_MEAN_RATING_SQL = "WITH" + SPLIT_SQL + """
SELECT avg(rating) AS mu, count(*)::BIGINT AS n_train FROM train
"""

USER_RATING_STATS_SQL = "WITH" + CLEAN_RATINGS_SQL + """
SELECT user_id, count(*)::BIGINT AS n_ratings, avg(rating) AS mean, min(rating) AS min,
       max(rating) AS max, median(rating)::DOUBLE AS median
FROM clean GROUP BY user_id
"""

ANIME_GLOBAL_MEAN_RMSE_SQL = "WITH" + SPLIT_SQL + """
SELECT sqrt(avg((rating - (SELECT avg(rating) FROM train)) ^ 2)) AS rmse, count(*)::BIGINT AS n_scored
FROM test
"""


def raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anime_ratings")


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a usable rating (repeats kept), rating widened to double."""
    return raw_ratings(spark, data_dir).where(valid_rating("rating")).withColumn(
        "rating", F.col("rating").cast("double")
    )


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(raw_ratings(spark, data_dir))


def training_ratings(spark: SparkSession, data_dir: str, seed: int = TRAIN_SEED) -> DataFrame:
    return train_test(load_clean_ratings(spark, data_dir), seed)[0]


def anime_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current-ratings table every recommender reads, and a report of the rows dropped."""
    out = work_dir(spark, "anime_ratings_load")
    write_clean_ratings(spark, data_dir, f"{out}/ratings").write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/ratings")


def ratings_load_report(ratings: DataFrame) -> DataFrame:
    """One row: input rows, rows dropped as invalid, rows superseded, rows kept."""
    per_key = ratings.groupBy("user_id", "anime_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(valid_rating("rating"), F.lit(1))).alias("nv"),
    )
    return per_key.agg(
        F.sum("n").alias("n_input"),
        (F.sum("n") - F.sum("nv")).alias("n_invalid"),
        F.sum(F.greatest(F.col("nv") - 1, F.lit(0))).alias("n_superseded"),
        F.count(F.when(F.col("nv") > 0, F.lit(1))).alias("n_kept"),
    )


def write_clean_ratings(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the current-ratings table to ``out_path`` and return the load report."""
    raw = raw_ratings(spark, data_dir)
    clean_ratings(raw).write.mode("overwrite").parquet(out_path)
    return ratings_load_report(raw)


def ratings_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: size, missing, repeated keys, matrix shape, sparsity, rating stats."""
    raw = raw_ratings(spark, data_dir)
    ok = valid_rating("rating")
    valid = F.when(ok, F.col("rating").cast("double"))
    # Each distinct count is an aggregation of its own: together they would copy every key with all statistics.
    report = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(profile.missing(raw, "rating"), F.lit(1))).alias("n_missing"),
        F.count(valid).alias("n_valid"), F.avg(valid).alias("mean"), F.stddev_samp(valid).alias("stddev"),
        F.min(valid).alias("min"), F.max(valid).alias("max"),
    )
    repeated = profile.duplicate_keys(raw.select("user_id", "anime_id"), ["user_id", "anime_id"])
    report = with_scalars(report, repeated.agg(F.count(F.lit(1)).alias("n_repeated_keys")))
    for column, name in (("user_id", "n_users"), ("anime_id", "n_items")):
        report = with_scalars(report, raw.where(ok).select(column).distinct().agg(F.count(column).alias(name)))
    return report.select(
        "n_rows", "n_missing", "n_repeated_keys", "n_valid", "n_users", "n_items",
        profile.sparsity(F.col("n_valid"), F.col("n_users"), F.col("n_items")).alias("sparsity"),
        "mean", "stddev", "min", "max",
    )


def rating_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, max of user_id, anime_id and rating."""
    return profile.describe_columns(raw_ratings(spark, data_dir), ["user_id", "anime_id", "rating"])


def ratings_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column (NaN counts as missing for the rating)."""
    return profile.missing_counts(raw_ratings(spark, data_dir))


def duplicate_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, title) pairs on more than one row, whatever their rating."""
    return profile.duplicate_keys(raw_ratings(spark, data_dir), ["user_id", "anime_id"])


def rating_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, titles and ratings for all clean ratings and for each side of the split."""
    split = load_clean_ratings(spark, data_dir).withColumn("subset", split_column())
    shape = profile.matrix_shape_by(split, "user_id", "anime_id", "subset")
    labels = spark.createDataFrame([("all",), ("train",), ("test",)], "subset string")
    return labels.join(shape, "subset", "left").na.fill(0)


def rating_matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsity of the raw rating matrix, every row counted."""
    return profile.matrix_sparsity(raw_ratings(spark, data_dir), "user_id", "anime_id")


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_ratings(spark, data_dir).groupBy("user_id").agg(
        F.avg("rating").alias("user_mean"), F.count(F.lit(1)).alias("n_ratings")
    )


def anime_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_ratings(spark, data_dir).groupBy("anime_id").agg(
        F.avg("rating").alias("item_mean"), F.count(F.lit(1)).alias("n_ratings")
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings per rating value, by rating."""
    return (
        training_ratings(spark, data_dir)
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .orderBy("rating")
    )


def anime_rater_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, its raters as (user_id, rating) structs sorted by user."""
    lists = load_clean_ratings(spark, data_dir).groupBy("anime_id").agg(
        F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("raters")
    )
    return lists.withColumn("n_raters", F.size("raters").cast("bigint"))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and titles rated in training, per user."""
    # Clean ratings hold one row per (user, title), so the row count is the distinct count.
    return training_ratings(spark, data_dir).groupBy("user_id").agg(
        F.avg("rating").alias("user_mean"), F.count(F.lit(1)).alias("n_titles")
    )


def anime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and training raters, per title."""
    return training_ratings(spark, data_dir).groupBy("anime_id").agg(
        F.avg("rating").alias("item_mean"), F.count(F.lit(1)).alias("n_users")
    )


def user_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by number of valid rating rows, most active first; ranks are unique."""
    counts = valid_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    return global_rank(counts, [F.col("n_ratings").desc(), F.col("user_id").asc()])


def anime_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles by number of valid rating rows, with their share of all valid rows."""
    counts = valid_ratings(spark, data_dir).groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    ranked = global_rank(counts, [F.col("n_ratings").desc(), F.col("anime_id").asc()])
    total = counts.agg(F.sum("n_ratings").alias("_total"))
    return with_scalars(ranked, total).select(
        "anime_id", "n_ratings", "rank", (F.col("n_ratings") / F.col("_total")).alias("share")
    )


def latest_ratings(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most recent valid rating rows by rated_at."""
    order = [F.col("rated_at").desc(), F.col("user_id"), F.col("anime_id"), F.col("loaded_at")]
    top = top_k(valid_ratings(spark, data_dir), order, n, "position")
    return top.select(
        F.col("position").cast("int").alias("position"),
        "user_id", "anime_id", "rating", "rated_at", "loaded_at",
    )


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings labelled 'train' or 'test' by the seeded hash (seed 2000)."""
    return load_clean_ratings(spark, data_dir).select(
        "user_id", "anime_id", "rating", split_column().alias("subset")
    )


def ratings_sample(spark: SparkSession, data_dir: str, seed: int = 77,
                   per_10000: int = 1000) -> DataFrame:
    """Reproducible sample of clean ratings, independent of the train/test split."""
    clean = load_clean_ratings(spark, data_dir)
    return clean.where(seeded_bucket(seed, "user_id", "anime_id") < per_10000).select(
        "user_id", "anime_id", "rating"
    )


def cap_ratings_per_anime(spark: SparkSession, data_dir: str, n: int = 10,
                          seed: int = 10) -> DataFrame:
    """At most ``n`` pseudo-randomly chosen clean ratings per title."""
    clean = load_clean_ratings(spark, data_dir).withColumn(
        "_h", seeded_hash(seed, "user_id", "anime_id")
    )
    kept = top_k_per_group(clean, ["anime_id"], [F.col("_h"), F.col("user_id")], n)
    return kept.select("user_id", "anime_id", "rating")


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: mean training rating and the number of training ratings."""
    return training_ratings(spark, data_dir).agg(
        F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n_train")
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count, mean, min, max and exact median of clean ratings.

    ``median`` keeps a value → count map per group, so a heavy user costs as many
    entries as distinct rating values, not as many ratings.
    """
    return load_clean_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean"),
        F.min("rating").alias("min"),
        F.max("rating").alias("max"),
        F.median("rating").cast("double").alias("median"),
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per title from HLL sketches over valid rows."""
    from ratelens.operators.approx import approx_distinct

    return approx_distinct(valid_ratings(spark, data_dir), ["anime_id"], "user_id", "approx_raters")


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the clean ratings (rank error well under 1 %)."""
    from ratelens.operators.approx import approx_quantiles

    return approx_quantiles(load_clean_ratings(spark, data_dir), "rating", DECILES)


def approx_user_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median clean rating per user, with the exact rating count."""
    from ratelens.operators.approx import approx_group_median

    return approx_group_median(load_clean_ratings(spark, data_dir), "user_id", "rating")


TITLE_RATING_TREND_SQL = """
WITH one AS (SELECT anime_id, rated_at, arg_max(rating::DOUBLE, (loaded_at, rating)) AS rating FROM anime_ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 10 GROUP BY user_id, anime_id, rated_at),
m AS (SELECT anime_id, date_trunc('month', rated_at)::DATE AS month, count(*) AS n_ratings, avg(rating) AS mean_rating FROM one GROUP BY ALL)
SELECT *, mean_rating - lag(mean_rating) OVER (PARTITION BY anime_id ORDER BY month) AS change FROM m
"""


def title_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rating per title and its change, to spot titles whose reception moves."""
    valid = raw_ratings(spark, data_dir).where(valid_rating("rating")).withColumn("rating", F.col("rating").cast("double"))
    single = valid.groupBy("user_id", "anime_id", "rated_at").agg(F.max(F.struct("loaded_at", "rating"))["rating"].alias("rating"))
    month = F.trunc(utc_date("rated_at"), "month")
    means = single.groupBy("anime_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    earlier = F.lag("mean_rating").over(Window.partitionBy("anime_id").orderBy("month"))
    return means.withColumn("change", F.col("mean_rating") - earlier)
