"""Movie ratings from raw text lines: ingest with quarantine, baselines and ALS (seed 123).

The movie ratings keep, per (user, movie), the line with the largest time and then the
highest rating. The split is the seeded md5 hash of (user, movie) with seed 123.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.ratings import latest_per_key, train_test
from ratelens.operators import als as als_ops
from ratelens.operators import baseline
from ratelens.session import work_dir
from ratelens.sources.rating_lines import parse_rating_lines
from ratelens.sources.tables import read_table

MOVIE_SEED = 123
MOVIE_ALS = {"rank": 70, "max_iter": 5, "reg_param": 0.01, "seed": MOVIE_SEED}

PARSED_LINES_SQL = """
f AS (SELECT file_name, line_no, value,
             list_transform(string_split(value, '::'), lambda x: trim(x)) AS p FROM rating_lines),
parsed AS (SELECT file_name, line_no, p[1]::BIGINT AS user_id, p[2]::BIGINT AS movie_id,
                  p[3]::BIGINT::DOUBLE AS rating, to_timestamp(p[4]::BIGINT) AS rated_at,
                  p[4]::BIGINT AS t
           FROM f
           WHERE len(p) = 4
             AND len(list_filter(p, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0
             AND len(list_filter(p, lambda x: TRY_CAST(x AS BIGINT) IS NULL)) = 0
             AND p[3]::BIGINT BETWEEN 1 AND 5)"""

MOVIE_SPLIT_SQL = PARSED_LINES_SQL + """,
movies AS (SELECT user_id, movie_id, rating FROM (
             SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY t DESC, rating DESC) AS rn
             FROM parsed) WHERE rn = 1),
split AS (SELECT *, ('0x' || substr(md5('123:' || user_id || ':' || movie_id), 1, 8))::BIGINT % 10000 < 8000
                 AS is_train FROM movies),
train AS (SELECT user_id, movie_id, rating FROM split WHERE is_train),
test AS (SELECT user_id, movie_id, rating FROM split WHERE NOT is_train)"""

MOVIE_RATINGS_INGEST_SQL = "WITH" + PARSED_LINES_SQL + """
SELECT file_name, line_no, user_id, movie_id, rating, rated_at FROM parsed
"""

MOVIE_GLOBAL_MEAN_SQL = "WITH" + MOVIE_SPLIT_SQL + """
SELECT avg(rating) AS mu, count(*)::BIGINT AS n_train FROM train
"""

MOVIE_GLOBAL_MEAN_RMSE_SQL = "WITH" + MOVIE_SPLIT_SQL + """
SELECT sqrt(avg((rating - (SELECT avg(rating) FROM train)) ^ 2)) AS rmse, count(*)::BIGINT AS n_scored
FROM test
"""

MOVIE_BIAS_RESIDUALS_SQL = "WITH" + MOVIE_SPLIT_SQL + """,
u AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY user_id),
i AS (SELECT movie_id, avg(rating) AS item_mean FROM train GROUP BY movie_id)
SELECT t.user_id, t.movie_id, t.rating, u.user_mean, i.item_mean,
       t.rating - (u.user_mean + i.item_mean - (SELECT avg(rating) FROM train)) AS user_item_interaction
FROM train t JOIN u USING (user_id) JOIN i USING (movie_id)
ORDER BY t.user_id, t.movie_id LIMIT 20
"""


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def movie_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every valid rating line as a typed row, and invalid lines with a reason to a quarantine."""
    out = work_dir(spark, "movie_ratings_ingest")
    ingest_rating_lines(spark, data_dir, out)
    return spark.read.parquet(f"{out}/ratings")


def ingest_rating_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write parsed ratings and quarantined lines under ``out_dir``; return counts by outcome."""
    good, bad = parse_rating_lines(movie_lines(spark, data_dir))
    good.write.mode("overwrite").parquet(f"{out_dir}/ratings")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine").groupBy("reason").count()


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (user, movie): the largest time, then the highest rating."""
    parsed = parse_rating_lines(movie_lines(spark, data_dir), keep_seconds=True)[0]
    latest = latest_per_key(parsed, ["user_id", "movie_id"], ["epoch_seconds", "rating"], ["rated_at"])
    return latest.select("user_id", "movie_id", "rating", "rated_at")


def movie_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test(movie_ratings(spark, data_dir), MOVIE_SEED, "user_id", "movie_id")


def movie_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.global_mean(movie_split(spark, data_dir)[0])


def movie_global_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the training mean on every test rating (cold users included)."""
    train, test = movie_split(spark, data_dir)
    return baseline.rmse(baseline.predict_global_mean(train, test))


def movie_bias_residuals(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Training rows with user mean, item mean and residual; first ``n`` by user, movie."""
    train = movie_split(spark, data_dir)[0]
    res = baseline.bias_residuals(train, "user_id", "movie_id")
    return res.select(
        "user_id", "movie_id", "rating", "user_mean", "item_mean", "user_item_interaction"
    ).orderBy("user_id", "movie_id").limit(n)


def movie_als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of explicit ALS (rank 70, 5 iterations, reg 0.01) on warm test pairs."""
    train, test = movie_split(spark, data_dir)
    model = als_ops.fit_als(train, "user_id", "movie_id", **MOVIE_ALS)
    return baseline.rmse(als_ops.predict_pairs(model, test))


def movie_als_bias_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of ALS fitted on bias residuals, biases added back, unclipped."""
    train, test = movie_split(spark, data_dir)
    res = baseline.bias_residuals(train, "user_id", "movie_id").select(
        "user_id", "movie_id", F.col("user_item_interaction").alias("residual")
    )
    model = als_ops.fit_als(res, "user_id", "movie_id", "residual", nonnegative=False, **MOVIE_ALS)
    scored = als_ops.predict_pairs(model, test.select("user_id", "movie_id", "rating"))
    with_bias = baseline.predict_biases(
        train, scored.withColumnRenamed("prediction", "residual_hat"), "user_id", "movie_id"
    )
    return baseline.rmse(
        with_bias.withColumn("prediction", F.col("prediction") + F.col("residual_hat"))
    )
