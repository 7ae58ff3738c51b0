import pytest
from pyspark.sql import functions as F

from ratelens.plans import recommenders as RC
from tests.oracle import assert_rows, assert_same, duck

CASES = [
    (RC.anime_global_mean_rmse, RC.ANIME_GLOBAL_MEAN_RMSE_SQL, False),
    (RC.corating_counts, RC.CORATING_COUNTS_SQL, False),
    (RC.item_cosine_similarity, RC.ITEM_COSINE_SIMILARITY_SQL, False),
    (RC.user_centered_ratings, RC.USER_CENTERED_RATINGS_SQL, False),
    (RC.item_adjusted_cosine, RC.ITEM_ADJUSTED_COSINE_SQL, False),
    (RC.item_best_neighbors, RC.ITEM_BEST_NEIGHBORS_SQL, False),
    (RC.neighbor_scores, RC.NEIGHBOR_SCORES_SQL, False),
    (RC.neighbor_score_rmse, RC.NEIGHBOR_SCORE_RMSE_SQL, False),
    (RC.similar_titles, RC.SIMILAR_TITLES_SQL, False),
    (RC.knn_recommendation_job, RC.KNN_RECOMMENDATION_JOB_SQL, False),
    (RC.knn_user_recommendations_adjusted, RC.KNN_USER_RECOMMENDATIONS_ADJUSTED_SQL, False),
    (RC.knn_rating_predict, RC.KNN_RATING_PREDICT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommender_jobs_match_sql(spark, data_root, job, sql, ordered, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql, ordered=ordered)


def test_model_comparison_exact_rows(spark, sf_dir):
    got = RC.model_comparison(spark, sf_dir)
    exact = got.where("model <> 'als'").collect()
    _, rows = duck(sf_dir, RC.MODEL_COMPARISON_EXACT_SQL)
    assert_rows([tuple(r) for r in exact], rows)
    als = got.where("model = 'als'").collect()[0]
    glob = got.where("model = 'global_mean'").collect()[0]
    assert 0 < als.coverage <= 1 and als.rmse > 0 and glob.coverage == 1.0


def test_als_predict_scores_warm_pairs_with_factor_dot(spark, sf_dir):
    train, test = RC._split(spark, sf_dir)
    model = RC.fit_anime_als(train, rank=8, max_iter=5)
    pred = model.transform(test.select("user_id", "anime_id", "rating"))
    warm = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("anime_id").distinct(), "anime_id", "left_semi")
    assert pred.count() == warm.count()
    u = model.userFactors.withColumnRenamed("features", "uf").withColumnRenamed("id", "user_id")
    i = model.itemFactors.withColumnRenamed("features", "if").withColumnRenamed("id", "anime_id")
    dot = pred.join(u, "user_id").join(i, "anime_id").select(
        "prediction", F.aggregate(F.zip_with("uf", "if", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x).alias("d"))
    assert dot.where(F.abs(F.col("prediction") - F.col("d")) > 1e-3).count() == 0


def test_top_n_evaluation(spark, sf_dir):
    got = RC.top_n_evaluation_job(spark, sf_dir)
    assert dict(got.dtypes) == {"model": "string", "n_users": "bigint", "precision": "double", "recall": "double", "title_coverage": "double"}
    found = {r.model: r for r in got.collect()}
    _, rows = duck(sf_dir, RC.TOP_N_EVALUATION_EXACT_SQL)
    assert_rows([tuple(found[m]) for m in ("popular", "knn")], rows)
    assert found["als"].n_users == found["knn"].n_users and 0 <= found["als"].recall <= 1


def test_knn_job_writes_neighbors_and_recommendations(spark, sf_dir, tmp_dir):
    from tests.oracle import duck

    got = RC.run_knn_recommendation_job(spark, sf_dir, tmp_dir)
    _, rows = duck(sf_dir, RC.KNN_RECOMMENDATION_JOB_SQL)
    assert_rows([tuple(r) for r in got.collect()], rows)
    assert spark.read.parquet(f"{tmp_dir}/neighbors").count() > 0


def test_pairs_of_items_are_not_shuffled(spark, small_dir):
    for job in (RC.item_cosine_similarity, RC.item_adjusted_cosine):
        assert "Aggregate" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


#: Jobs that use the training ratings more than once.
CLEANED_ONCE = [
    RC.knn_user_recommendations_adjusted,
    RC.neighbor_scores, RC.item_best_neighbors, RC.similar_titles,
    RC.neighbor_score_rmse,
    RC.item_adjusted_cosine, RC.user_centered_ratings,
    RC.knn_recommendation_job,
    RC.knn_rating_predict,
]


@pytest.mark.parametrize("job", CLEANED_ONCE, ids=[j.__name__ for j in CLEANED_ONCE])
def test_ratings_are_cleaned_once(spark, small_dir, monkeypatch, job):
    written, write = [], RC.materialize
    monkeypatch.setattr(RC, "materialize", lambda df, label: written.append(label) or write(df, label))
    assert "loaded_at" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert written.count("clean-ratings") == 1


def test_residuals_are_computed_once(spark, small_dir, monkeypatch):
    plans, fit = [], RC.als_ops.fit_als

    def fit_als(train, *args, **params):
        plans.append(train._jdf.queryExecution().executedPlan().toString())
        return fit(train, *args, **{**params, "rank": 2, "max_iter": 1})

    monkeypatch.setattr(RC.als_ops, "fit_als", fit_als)
    assert RC.als_bias_recommendation_job(spark, small_dir).count() == 1
    assert len(plans) == 1 and "Join" not in plans[0] and "Aggregate" not in plans[0]
