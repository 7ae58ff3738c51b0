"""Anime recommenders on the seed-2000 split: mean baseline, ALS, item neighbours.

Training data is the clean ratings whose seeded hash falls in the first 80 %. Item
neighbours use co-rater cosine on ratings and damped adjusted cosine (damping 0.5) on
user-centred ratings; each title keeps its five best neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.hashing import seeded_hash
from ratelens.functions.ratings import train_test
from ratelens.operators import als as als_ops
from ratelens.operators import baseline
from ratelens.operators import neighbors as nb
from ratelens.operators.relational import global_rank, join_dimension, top_k, top_k_per_group, with_scalars
from ratelens.plans.ratings import SPLIT_SQL, load_clean_ratings
from ratelens.plans.watch import current_status, status_codes
from ratelens.session import materialize, work_dir
from ratelens.sources.tables import read_table

ANIME_ALS = {"rank": 50, "max_iter": 10, "reg_param": 0.01, "seed": 2000}
#: Liked pairs weigh 41 times as much as others, the usual setting for sparse implicit feedback.
WATCH_ALS = {**ANIME_ALS, "implicit": True, "alpha": 40.0}
LIKED = ["Completed", "Currently Watching"]
N_NEIGHBORS = 5
N_RECS = 5
DAMPING = 0.5
#: Similarity metrics: the column they compare and their damping.
METRICS = {"cosine": ("rating", 0.0), "adjusted": ("deviation", DAMPING)}
GRID = {"ranks": [5, 10, 20], "max_iters": [5, 50, 150], "reg_params": [0.1, 0.01]}
FOLD_SEED = 31

ANIME_GLOBAL_MEAN_RMSE_SQL = "WITH" + SPLIT_SQL + """
SELECT sqrt(avg((rating - (SELECT avg(rating) FROM train)) ^ 2)) AS rmse, count(*)::BIGINT AS n_scored
FROM test
"""

_PAIRS_SQL = SPLIT_SQL + """,
um AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY user_id),
ct AS (SELECT t.*, um.user_mean, t.rating - um.user_mean AS deviation FROM train t JOIN um USING (user_id)),
pairs AS (SELECT a.anime_id AS i, b.anime_id AS j, a.rating AS x, b.rating AS y,
                 a.deviation AS dx, b.deviation AS dy
          FROM ct a JOIN ct b ON a.user_id = b.user_id AND a.anime_id <> b.anime_id),
sims AS (SELECT i, j, count(*)::BIGINT AS n_common,
                coalesce(sum(x * y) / (sqrt(sum(x * x)) * sqrt(sum(y * y))), 0) AS cos,
                coalesce(sum(dx * dy) / (sqrt(sum(dx * dx)) * sqrt(sum(dy * dy)) + 0.5), 0) AS adj
         FROM pairs GROUP BY i, j),
both_metrics AS (SELECT 'cosine' AS metric, i, j, cos AS similarity, n_common FROM sims
                 UNION ALL SELECT 'adjusted', i, j, adj, n_common FROM sims),
best AS (SELECT * FROM (
           SELECT *, row_number() OVER (PARTITION BY metric, i
                     ORDER BY round(similarity, 9) DESC, n_common DESC, j) AS rank
           FROM both_metrics) WHERE rank <= 5),
im AS (SELECT anime_id, avg(rating) AS item_mean FROM train GROUP BY anime_id),
scored AS (SELECT b.*, CASE WHEN similarity <> 0 THEN
                         im.item_mean * CASE WHEN metric = 'cosine' THEN 0.5 ELSE 1.0 END END AS score
           FROM best b JOIN im ON b.i = im.anime_id)"""

CORATING_COUNTS_SQL = "WITH" + SPLIT_SQL + """
SELECT a.anime_id, b.anime_id AS other_id, count(*)::BIGINT AS n_common
FROM train a JOIN train b ON a.user_id = b.user_id AND a.anime_id <> b.anime_id
GROUP BY a.anime_id, b.anime_id
"""

ITEM_COSINE_SIMILARITY_SQL = "WITH" + _PAIRS_SQL + """
SELECT i AS anime_id, j AS neighbor_id, cos AS similarity, n_common FROM sims
"""

USER_CENTERED_RATINGS_SQL = "WITH" + _PAIRS_SQL + """
SELECT user_id, anime_id, rating, user_mean, deviation FROM ct
"""

ITEM_ADJUSTED_COSINE_SQL = "WITH" + _PAIRS_SQL + """
SELECT i AS anime_id, j AS neighbor_id, adj AS similarity, n_common FROM sims
"""

ITEM_BEST_NEIGHBORS_SQL = "WITH" + _PAIRS_SQL + """
SELECT metric, i AS anime_id, rank::INT AS rank, j AS neighbor_id, similarity, n_common FROM best
"""

NEIGHBOR_SCORES_SQL = "WITH" + _PAIRS_SQL + """
SELECT metric, i AS anime_id, j AS neighbor_id, score FROM scored
"""

NEIGHBOR_SCORE_RMSE_SQL = "WITH" + _PAIRS_SQL + """
SELECT metric, sqrt(avg((t.rating - coalesce(s.score, 0)) ^ 2)) AS rmse, count(*)::BIGINT AS n_pairs
FROM scored s JOIN test t ON t.anime_id = s.j GROUP BY metric
"""

SIMILAR_TITLES_SQL = "WITH" + _PAIRS_SQL + """,
hot AS (SELECT anime_id FROM train GROUP BY anime_id ORDER BY count(*) DESC, anime_id LIMIT 1)
SELECT metric, rank::INT AS rank, j AS neighbor_id, similarity, a.name, a.genres
FROM best JOIN anime a ON best.j = a.mal_id WHERE i = (SELECT anime_id FROM hot)
"""

_KNN_RECS_SQL = """,
rated AS (SELECT user_id, anime_id FROM train),
cands AS (SELECT r.user_id, s.j AS anime_id, max(s.score) AS score
          FROM rated r JOIN scored s ON s.i = r.anime_id AND s.metric = '{metric}'
          WHERE s.score IS NOT NULL GROUP BY r.user_id, s.j),
unseen AS (SELECT * FROM cands c WHERE NOT EXISTS
             (SELECT 1 FROM rated r WHERE r.user_id = c.user_id AND r.anime_id = c.anime_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, anime_id) AS rank FROM unseen)
SELECT user_id, rank::INT AS rank, anime_id, ranked.score, a.name FROM ranked
LEFT JOIN anime a ON ranked.anime_id = a.mal_id WHERE rank <= 5
"""

KNN_RECOMMENDATION_JOB_SQL = "WITH" + _PAIRS_SQL + _KNN_RECS_SQL.format(metric="cosine")
KNN_USER_RECOMMENDATIONS_ADJUSTED_SQL = "WITH" + _PAIRS_SQL + _KNN_RECS_SQL.format(metric="adjusted")

_KNN_PREDICT_SQL = _PAIRS_SQL + """,
nbr AS (SELECT i, j, similarity FROM best WHERE metric = 'adjusted' AND similarity <> 0),
tp AS (SELECT t.user_id, t.anime_id, t.rating, um.user_mean FROM test t JOIN um USING (user_id)),
contrib AS (SELECT tp.user_id, tp.anime_id, tp.rating, tp.user_mean,
                   sum(n.similarity * (r.rating - tp.user_mean)) AS num,
                   sum(CASE WHEN r.rating IS NOT NULL THEN abs(n.similarity) END) AS den
            FROM tp LEFT JOIN nbr n ON n.i = tp.anime_id
            LEFT JOIN train r ON r.user_id = tp.user_id AND r.anime_id = n.j
            GROUP BY tp.user_id, tp.anime_id, tp.rating, tp.user_mean),
knn AS (SELECT user_id, anime_id, rating,
               CASE WHEN den > 0 THEN user_mean + num / den ELSE user_mean END AS prediction FROM contrib)"""

KNN_RATING_PREDICT_SQL = "WITH" + _KNN_PREDICT_SQL + """
SELECT user_id, anime_id, rating, prediction FROM knn
"""

MODEL_COMPARISON_EXACT_SQL = "WITH" + _KNN_PREDICT_SQL + """,
im2 AS (SELECT anime_id, avg(rating) AS item_mean FROM train GROUP BY anime_id),
mu AS (SELECT avg(rating) AS mu FROM train),
n_test AS (SELECT count(*)::DOUBLE AS n FROM test)
SELECT 'global_mean' AS model, sqrt(avg((rating - (SELECT mu FROM mu)) ^ 2)) AS rmse,
       count(*)::BIGINT AS n_scored, count(*) / (SELECT n FROM n_test) AS coverage FROM test
UNION ALL
SELECT 'bias', sqrt(avg((t.rating - (um.user_mean + im2.item_mean - (SELECT mu FROM mu))) ^ 2)),
       count(*)::BIGINT, count(*) / (SELECT n FROM n_test)
FROM test t JOIN um USING (user_id) JOIN im2 USING (anime_id)
UNION ALL
SELECT 'knn', sqrt(avg((rating - prediction) ^ 2)), count(*)::BIGINT, count(*) / (SELECT n FROM n_test) FROM knn
"""

TOP_N_EVALUATION_EXACT_SQL = "WITH" + _PAIRS_SQL + """,
warm AS (SELECT user_id FROM train INTERSECT SELECT user_id FROM test),
popular AS (SELECT anime_id, count(*)::DOUBLE AS score FROM train GROUP BY anime_id),
cands AS (SELECT 'popular' AS model, user_id, anime_id, score FROM warm, popular
          UNION ALL
          SELECT 'knn', r.user_id, s.j, max(s.score) FROM train r
          JOIN scored s ON s.i = r.anime_id AND s.metric = 'cosine' JOIN warm ON warm.user_id = r.user_id
          WHERE s.score IS NOT NULL GROUP BY r.user_id, s.j),
unseen AS (SELECT * FROM cands c WHERE NOT EXISTS
             (SELECT 1 FROM train r WHERE r.user_id = c.user_id AND r.anime_id = c.anime_id)),
listed AS (SELECT * FROM unseen
           QUALIFY row_number() OVER (PARTITION BY model, user_id ORDER BY score DESC, anime_id) <= 5)
SELECT model, (SELECT count(*) FROM warm)::BIGINT AS n_users, count(t.user_id) / count(*) AS precision,
       count(t.user_id) / (SELECT count(*) FROM test JOIN warm USING (user_id)) AS recall,
       count(DISTINCT l.anime_id) / (SELECT count(DISTINCT anime_id) FROM train) AS title_coverage
FROM listed l LEFT JOIN test t ON t.user_id = l.user_id AND t.anime_id = l.anime_id GROUP BY model
"""


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test(load_clean_ratings(spark, data_dir))


def _materialized_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings written once to the shared checkpoint folder, for jobs that reread them.

    Model jobs scan the clean ratings several times (fit, seen titles, evaluation); the
    written table runs the de-duplicating shuffle once and cuts the lineage.
    """
    return materialize(load_clean_ratings(spark, data_dir).select("user_id", "anime_id", "rating"), "clean-ratings")


def _materialized_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test(_materialized_clean(spark, data_dir))


def _labels(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "anime").select(F.col("mal_id").alias("anime_id"), *cols)


# ---------------------------------------------------------------- baselines and ALS

def anime_global_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the training mean over every test rating: the bar for all models."""
    train, test = _split(spark, data_dir)
    return baseline.rmse(baseline.predict_global_mean(train, test))


def fit_anime_als(train: DataFrame, **overrides):
    params = {**ANIME_ALS, **overrides}
    return als_ops.fit_als(train, "user_id", "anime_id", **params)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS prediction for every warm test pair (user and title both in training)."""
    train, test = _materialized_split(spark, data_dir)
    model = fit_anime_als(train)
    return als_ops.predict_pairs(model, test.select("user_id", "anime_id", "rating"))


def als_best_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-scored training titles per training user that the user never rated."""
    clean = _materialized_clean(spark, data_dir)
    train, _ = train_test(clean)
    model = fit_anime_als(train)
    seen = clean.select("user_id", "anime_id")
    return als_ops.top_n_unseen(model, seen, N_RECS)


def run_als_recommendation_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fit ALS, write metrics, recommendations and the model under ``out_dir``.

    Returns the written recommendation table: five titles per training user (seen
    titles allowed), ranked by score, with the title's name and genres.
    """
    train, test = _materialized_split(spark, data_dir)
    model = fit_anime_als(train)
    model.save(f"{out_dir}/model")
    baseline.rmse(als_ops.predict_pairs(model, test)).write.mode("overwrite").parquet(
        f"{out_dir}/metrics"
    )
    recs = als_ops.top_n_all(model, N_RECS)
    labelled = join_dimension(recs, _labels(spark, data_dir, "name", "genres"), "anime_id", "left")
    labelled.select("user_id", "rank", "anime_id", "score", "name", "genres").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def als_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_als_recommendation_job(spark, data_dir, work_dir(spark, "als_recommendation"))


def als_bias_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Warm test pairs scored by ALS on bias residuals plus user mean + item mean − mu."""
    # The fit reads its ratings several times; each time would shuffle them twice for the means.
    res = materialize(baseline.bias_residuals(train, "user_id", "anime_id").select(
        "user_id", "anime_id", F.col("user_item_interaction").alias("residual")
    ), "residuals")
    model = als_ops.fit_als(res, "user_id", "anime_id", "residual", nonnegative=False, **ANIME_ALS)
    scored = als_ops.predict_pairs(model, test.select("user_id", "anime_id", "rating"))
    with_bias = baseline.predict_biases(
        train, scored.withColumnRenamed("prediction", "residual_hat"), "user_id", "anime_id"
    )
    return with_bias.withColumn("prediction", F.col("prediction") + F.col("residual_hat"))


def run_als_bias_job(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the bias-corrected ALS metrics row (rmse, n_scored) to ``out_path``."""
    train, test = _materialized_split(spark, data_dir)
    baseline.rmse(als_bias_predictions(train, test)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def als_bias_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: RMSE and count of warm test pairs for bias-corrected ALS."""
    return run_als_bias_job(spark, data_dir, f"{work_dir(spark, 'als_bias')}/metrics")


def als_grid_search(spark: SparkSession, data_dir: str, parallelism: int = 9) -> DataFrame:
    """3-fold cross-validated RMSE of non-negative ALS over rank × maxIter × regParam."""
    train, _ = _materialized_split(spark, data_dir)
    folds = train.withColumn("fold", F.pmod(seeded_hash(FOLD_SEED, "user_id", "anime_id"), F.lit(3)).cast("int"))
    return als_ops.grid_search(
        folds, "user_id", "anime_id", "fold", GRID["ranks"], GRID["max_iters"], GRID["reg_params"],
        nonnegative=True, seed=2000, parallelism=parallelism,
    )


# ---------------------------------------------------------------- item neighbours

def _cosine(train: DataFrame) -> DataFrame:
    return nb.similarity(train, "user_id", "anime_id", "rating")


def _adjusted(train: DataFrame) -> DataFrame:
    centred = nb.center_by_user(train, "user_id")
    return nb.similarity(centred, "user_id", "anime_id", "deviation", damping=DAMPING)


def _as_pairs(sims: DataFrame) -> DataFrame:
    return sims.select(F.col("item").alias("anime_id"), F.col("neighbor").alias("neighbor_id"),
                       "similarity", "n_common")


def corating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who rated both titles, for every ordered pair of co-rated titles."""
    train = _split(spark, data_dir)[0]
    c = nb.corating_counts(train, "user_id", "anime_id")
    return c.select(F.col("item").alias("anime_id"), F.col("neighbor").alias("other_id"), "n_common")


def item_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_pairs(_cosine(_split(spark, data_dir)[0]))


def user_centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _materialized_split(spark, data_dir)[0]
    return nb.center_by_user(train.select("user_id", "anime_id", "rating"), "user_id").select(
        "user_id", "anime_id", "rating", "user_mean", "deviation"
    )


def item_adjusted_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_pairs(_adjusted(_materialized_split(spark, data_dir)[0]))


def _best(train: DataFrame) -> DataFrame:
    """Top neighbours for both metrics: metric, item, rank, neighbor, similarity, n_common.

    Both metrics come from one pass over the co-rater pairs.
    """
    centred = nb.center_by_user(train.select("user_id", "anime_id", "rating"), "user_id")
    best = nb.nearest(centred, "user_id", "anime_id", METRICS, N_NEIGHBORS)
    return best.withColumn("rank", F.col("rank").cast("int"))


def _nearest(train: DataFrame, metric: str) -> DataFrame:
    """Top neighbours for one metric: item, neighbor, similarity, n_common, rank."""
    rows = nb.center_by_user(train, "user_id") if metric == "adjusted" else train
    return nb.nearest(rows, "user_id", "anime_id", {metric: METRICS[metric]}, N_NEIGHBORS).drop("metric")


def item_best_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    best = _best(_materialized_split(spark, data_dir)[0])
    return best.select("metric", F.col("item").alias("anime_id"), "rank",
                       F.col("neighbor").alias("neighbor_id"), "similarity", "n_common")


def _scored(train: DataFrame, best: DataFrame) -> DataFrame:
    factor = F.when(F.col("metric") == "cosine", F.lit(0.5)).otherwise(F.lit(1.0))
    means = nb.item_means(train, "anime_id")
    j = best.join(means, best["item"] == means["_item"]).drop("_item")
    return j.withColumn("score", F.when(F.col("similarity") != 0, F.col("_mean") * factor)).drop("_mean")


def neighbor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbour edge: half (cosine) or all (adjusted) of the source title's mean."""
    train = _materialized_split(spark, data_dir)[0]
    s = _scored(train, _best(train))
    return s.select("metric", F.col("item").alias("anime_id"), F.col("neighbor").alias("neighbor_id"), "score")


def neighbor_score_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric, RMSE of edge scores against all test ratings of the neighbour title."""
    train, test = _materialized_split(spark, data_dir)
    return nb.edge_score_rmse(_scored(train, _best(train)), test, "anime_id", by=("metric",))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued neighbours of the most-rated training title, for both metrics."""
    train = _materialized_split(spark, data_dir)[0]
    counts = train.groupBy("anime_id").agg(F.count(F.lit(1)).alias("_n"))
    hot = top_k(counts, [F.col("_n").desc(), F.col("anime_id").asc()], 1).select("anime_id")
    centred = nb.center_by_user(train.select("user_id", "anime_id", "rating"), "user_id")
    sims = nb.similarities_of(centred, "user_id", "anime_id", hot, METRICS)
    best = nb.best_neighbors(sims, N_NEIGHBORS, by=("metric", "item")).withColumn("rank", F.col("rank").cast("int"))
    labelled = best.join(_labels(spark, data_dir, "name", "genres"),
                         F.col("neighbor") == F.col("anime_id"))
    return labelled.select("metric", "rank", F.col("neighbor").alias("neighbor_id"), "similarity",
                           "name", "genres")


def _neighbor_lists(train: DataFrame, edges: DataFrame, factor: float) -> DataFrame:
    """Five unseen titles per user from neighbour ``edges`` scored by ``factor`` times the source title's mean."""
    # The neighbour table is small but costly: materialise it once for the size check and use.
    scored = materialize(nb.edge_scores(edges, nb.item_means(train, "anime_id"), factor), "neighbor-edges")
    return nb.recommend_from_neighbors(train, scored, "user_id", "anime_id", N_RECS)


def _named_lists(spark: SparkSession, data_dir: str, recs: DataFrame) -> DataFrame:
    labelled = join_dimension(recs, _labels(spark, data_dir, "name"), "anime_id", "left")
    return labelled.select("user_id", F.col("rank").cast("int").alias("rank"), "anime_id", "score", "name")


def run_knn_recommendation_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the cosine neighbour table and the user recommendations under ``out_dir``."""
    train = _materialized_split(spark, data_dir)[0]
    best = _nearest(train, "cosine")
    best.select(F.col("item").alias("anime_id"), F.col("rank").cast("int").alias("rank"),
                F.col("neighbor").alias("neighbor_id"), "similarity", "n_common").write.mode(
        "overwrite").parquet(f"{out_dir}/neighbors")
    edges = spark.read.parquet(f"{out_dir}/neighbors").select(
        F.col("anime_id").alias("item"), F.col("neighbor_id").alias("neighbor"), "similarity")
    _named_lists(spark, data_dir, _neighbor_lists(train, edges, 0.5)).write.mode("overwrite").parquet(
        f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def knn_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unseen titles per user from cosine neighbours of the titles they rated."""
    return run_knn_recommendation_job(spark, data_dir, work_dir(spark, "knn_recommendation"))


def knn_user_recommendations_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unseen titles per user from damped adjusted-cosine neighbours."""
    train = _materialized_split(spark, data_dir)[0]
    edges = _nearest(train, "adjusted").drop("rank")
    return _named_lists(spark, data_dir, _neighbor_lists(train, edges, 1.0))


def _knn_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    best = materialize(_nearest(train, "adjusted"), "neighbor-edges")
    return nb.predict_from_neighbors(
        train, best, test.select("user_id", "anime_id", "rating"), "user_id", "anime_id"
    )


def knn_rating_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based prediction for test pairs of training users from rated neighbours."""
    train, test = _materialized_split(spark, data_dir)
    return _knn_predictions(train, test)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, scored rows and coverage of four models on the shared test split."""
    train, test = _materialized_split(spark, data_dir)
    test = test.select("user_id", "anime_id", "rating")
    models = {
        "global_mean": baseline.predict_global_mean(train, test),
        "bias": baseline.predict_biases(train, test, "user_id", "anime_id"),
        "knn": _knn_predictions(train, test),
        "als": als_ops.predict_pairs(fit_anime_als(train), test),
    }
    parts = [
        baseline.rmse(df.select("rating", "prediction")).withColumn("model", F.lit(name))
        for name, df in models.items()
    ]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    n_test = test.agg(F.count(F.lit(1)).alias("_n_test"))
    return with_scalars(table, n_test).select(
        "model", "rmse", "n_scored", (F.col("n_scored") / F.col("_n_test")).alias("coverage")
    )


def als_user_recs(spark: SparkSession, data_dir: str, users: tuple[int, ...] = (7, 19)) -> DataFrame:
    """The factor model's five best titles for chosen users, with name and genres."""
    model = fit_anime_als(_materialized_split(spark, data_dir)[0])
    chosen = spark.createDataFrame([(user,) for user in users], "user_id long")
    return als_ops.recommend_for_users(model, chosen, _labels(spark, data_dir, "name", "genres"), N_RECS)


def popular_unseen(train: DataFrame, user: str, item: str, n: int) -> DataFrame:
    """Per user, the ``n`` most rated items that the user has not rated; ties go to the smaller id.

    Among the first ``n + rated`` items at least ``n`` are new to a user, so no more are looked at.
    """
    counts = train.groupBy(item).agg(F.count(F.lit(1)).alias("_times"))
    places = materialize(global_rank(counts, [F.col("_times").desc(), F.col(item)], "_place"), "popular-items")
    first = F.sequence(F.lit(1).cast("bigint"), F.count(F.lit(1)) + F.lit(n))
    looked_at = train.groupBy(user).agg(first.alias("_first")).select(user, F.explode("_first").alias("_place"))
    unseen = join_dimension(looked_at, places, "_place").join(train.select(user, item), [user, item], "left_anti")
    return top_k_per_group(unseen, [user], [F.col("_place")], n)


def top_n_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the five-title lists of three recommenders match what users rated in the test data.

    Users with training and test ratings count. A hit is a listed title that the user rated in the test data.
    """
    train, test = _materialized_split(spark, data_dir)
    seen = train.select("user_id", "anime_id")
    rated = test.join(seen.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id", "anime_id", F.lit(1).alias("hit"))
    lists = {
        "popular": popular_unseen(train, "user_id", "anime_id", N_RECS),
        "knn": _neighbor_lists(train, _nearest(train, "cosine").drop("rank"), 0.5),
        "als": als_ops.top_n_unseen(fit_anime_als(train), seen, N_RECS),
    }
    listed = reduce(DataFrame.union, [
        recs.select(F.lit(model).alias("model"), "user_id", "anime_id") for model, recs in lists.items()])
    listed = listed.join(rated.select("user_id").distinct(), "user_id", "left_semi")
    found = listed.join(rated, ["user_id", "anime_id"], "left").groupBy("model").agg(
        F.count(F.lit(1)).alias("listed"), F.count("hit").alias("hits"), F.countDistinct("anime_id").alias("titles"))
    totals = rated.agg(F.countDistinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rated"))
    every = spark.createDataFrame([(model,) for model in lists], "model string").join(found, "model", "left")
    every = with_scalars(with_scalars(every, totals), train.agg(F.countDistinct("anime_id").alias("n_titles")))
    hits, titles = F.coalesce("hits", F.lit(0)), F.coalesce("titles", F.lit(0))
    return every.select(
        "model", "n_users", F.try_divide("hits", "listed").alias("precision"),
        F.try_divide(hits, "n_rated").alias("recall"), F.try_divide(titles, "n_titles").alias("title_coverage"))


def liked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of user and title that the user watches or has finished, with a preference of 1."""
    codes = status_codes(spark, data_dir)
    liked = codes.where(F.col("description").isin(LIKED)).select(F.col("status").alias("watching_status"))
    now = current_status(read_table(spark, data_dir, "watch_events"), codes)
    return join_dimension(now, liked, "watching_status", "left_semi").select("user_id", "anime_id", F.lit(1.0).alias("liked"))


def run_watch_list_recommendation(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fit implicit-feedback ALS on liked pairs; write the model and the recommendations under ``out_dir``.

    Titles that the user has rated or had on a watch list, in whatever status, are left out.
    """
    model = als_ops.fit_als(materialize(liked_pairs(spark, data_dir), "liked-pairs"), "user_id", "anime_id", "liked", **WATCH_ALS)
    model.save(f"{out_dir}/model")
    pairs = lambda table: read_table(spark, data_dir, table).select("user_id", "anime_id")
    known = materialize(pairs("watch_events").union(pairs("anime_ratings")).distinct(), "known-titles")
    recs = als_ops.top_n_unseen(model, known, N_RECS)
    join_dimension(recs, _labels(spark, data_dir, "name"), "anime_id", "left").select(
        "user_id", "rank", "anime_id", "score", "name").write.mode("overwrite").parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def watch_list_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five new titles for every user who watches or has finished something, even without any rating."""
    return run_watch_list_recommendation(spark, data_dir, work_dir(spark, "watch-list-recommendation"))
