import pytest

from ratelens.plans import ratings as R
from tests.oracle import assert_same

CASES = [
    (R.anime_ratings_load, R.ANIME_RATINGS_LOAD_SQL, False),
    (R.ratings_eda_report, R.RATINGS_EDA_REPORT_SQL, False),
    (R.rating_describe, R.RATING_DESCRIBE_SQL, False),
    (R.ratings_missing_counts, R.RATINGS_MISSING_COUNTS_SQL, False),
    (R.duplicate_rating_keys, R.DUPLICATE_RATING_KEYS_SQL, False),
    (R.rating_matrix_shape, R.RATING_MATRIX_SHAPE_SQL, False),
    (R.rating_matrix_sparsity, R.RATING_MATRIX_SPARSITY_SQL, False),
    (R.user_mean_ratings, R.USER_MEAN_RATINGS_SQL, False),
    (R.anime_mean_ratings, R.ANIME_MEAN_RATINGS_SQL, False),
    (R.rating_distribution, R.RATING_DISTRIBUTION_SQL, True),
    (R.anime_rater_lists, R.ANIME_RATER_LISTS_SQL, False),
    (R.user_profile, R.USER_PROFILE_SQL, False),
    (R.anime_profile, R.ANIME_PROFILE_SQL, False),
    (R.user_activity_ranking, R.USER_ACTIVITY_RANKING_SQL, False),
    (R.anime_popularity_ranking, R.ANIME_POPULARITY_RANKING_SQL, False),
    (R.latest_ratings, R.LATEST_RATINGS_SQL, True),
    (R.ratings_split, R.RATINGS_SPLIT_SQL, False),
    (R.ratings_sample, R.RATINGS_SAMPLE_SQL, False),
    (R.cap_ratings_per_anime, R.CAP_RATINGS_PER_ANIME_SQL, False),
    (R.global_mean_rating, R.GLOBAL_MEAN_RATING_SQL, False),
    (R.user_rating_stats, R.USER_RATING_STATS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_jobs_match_sql(spark, data_root, job, sql, ordered, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql, ordered=ordered)


def test_clean_ratings_ignore_order_and_copies(spark):
    from datetime import datetime as D

    from ratelens.functions.ratings import clean_ratings

    # Made-up rows: re-ratings, a re-delivered copy, invalid ratings and a late arrival.
    rows = [
        (1, 1, 5.0, D(2019, 1, 1), D(2019, 1, 2)),
        (1, 1, 7.0, D(2019, 1, 1), D(2019, 1, 3)),   # same rated_at, later arrival wins
        (1, 1, 7.0, D(2019, 1, 1), D(2019, 1, 3)),   # re-delivered copy
        (1, 2, float("nan"), D(2019, 1, 1), D(2019, 1, 1)),
        (1, 2, 11.0, D(2019, 1, 1), D(2019, 1, 1)),
        (2, 1, None, D(2019, 1, 1), D(2019, 1, 1)),
        (2, 1, 3.0, D(2018, 1, 1), D(2020, 1, 1)),   # late arrival of an older rating
        (2, 1, 4.0, D(2019, 1, 1), D(2019, 1, 1)),
        (2, 2, 2.0, D(2019, 1, 1), D(2019, 1, 1)),
        (2, 2, 9.0, D(2019, 1, 1), D(2019, 1, 1)),   # full tie: higher rating wins
    ]
    df = spark.createDataFrame(rows, "user_id long, anime_id long, rating float, rated_at timestamp, loaded_at timestamp")
    got = {(r.user_id, r.anime_id): r.rating for r in clean_ratings(df).collect()}
    assert got == {(1, 1): 7.0, (2, 1): 4.0, (2, 2): 9.0}
    again = {(r.user_id, r.anime_id): r.rating for r in clean_ratings(df.repartition(3).union(df)).collect()}
    assert again == got
