from datetime import datetime as D

import pytest

from ratelens.operators.history import known_before, rating_features
from ratelens.plans import histories as H
from tests.oracle import assert_same

CASES = [
    (H.rating_history_features_job, H.RATING_HISTORY_FEATURES_SQL),
    (H.watch_status_history_job, H.WATCH_STATUS_HISTORY_SQL),
    (H.tree_survey_comparison_job, H.TREE_SURVEY_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


RATINGS = "user_id long, anime_id long, rated_at timestamp, loaded_at timestamp, rating float"


def test_only_earlier_arrivals_are_known(spark):
    # Made-up ratings: a tie in time, a late arrival, and one that arrived before it was made.
    rows = [
        (1, 1, D(2020, 1, 1), D(2020, 1, 2), 4.0),
        (1, 2, D(2020, 1, 2), D(2020, 1, 9), 8.0),            # the first arrives at this very moment
        (1, 3, D(2020, 1, 2, 0, 0, 1), D(2020, 1, 3), 6.0),   # a second later it is known
        (1, 4, D(2020, 1, 10), D(2020, 1, 5), 10.0),          # does not know itself
        (2, 1, D(2020, 1, 10), D(2020, 1, 11), 2.0),
    ]
    found = {(r.user_id, r.anime_id): tuple(r)[4:] for r in rating_features(spark.createDataFrame(rows, RATINGS)).collect()}
    assert found == {(1, 1): (0, None, 0, None), (1, 2): (0, None, 0, None), (1, 3): (1, 4.0, 0, None),
                     (1, 4): (3, 6.0, 0, None), (2, 1): (0, None, 1, 4.0)}


def test_later_rows_never_change_features(spark):
    # Made-up ratings of one title, an hour apart; the second half arrives later.
    rows = [(u, 7, D(2020, 1, 1 + u // 24, u % 24), D(2020, 1, 1 + u // 24, u % 24, 30), float(u % 10 + 1)) for u in range(96)]
    features = lambda part: {r.user_id: tuple(r) for r in rating_features(spark.createDataFrame(part, RATINGS)).collect()}
    early, all_rows = features(rows[:48]), features(rows[::-1] + rows[:5])
    assert early == {user: row for user, row in all_rows.items() if user < 48}


def test_a_hot_key_is_spread_by_the_hour(spark):
    rows = spark.createDataFrame([(1, 1, D(2020, 1, 1), D(2020, 1, 2), 4.0)], RATINGS)
    plan = known_before(rows, "anime_id", "rating", "rated_at", "loaded_at", "title")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "_hour" in next(line for line in plan.splitlines() if "Exchange hashpartitioning(anime_id" in line)


def test_a_users_events_are_shuffled_once(spark):
    # Made-up rating; only the order of its times matters.
    rows = spark.sql("SELECT 1L AS user_id, 2L AS anime_id, timestamp'2020-01-02' AS rated_at, timestamp'2020-01-03' AS loaded_at, 5D AS rating")
    found = known_before(rows, "user_id", "rating", "rated_at", "loaded_at", "user", spread=False)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r)[5:] for r in found.collect()] == [(0, None)]


def test_repeated_tree_records_are_set_aside(spark, small_dir, tmp_dir):
    found = H.run_tree_survey_comparison(spark, small_dir, tmp_dir)
    aside = spark.read.parquet(f"{tmp_dir}/repeated_records")
    trees = spark.read.parquet(f"{small_dir}/tree_inventory.parquet").where("survey_year IN (2015, 2016)")
    counting = trees.select("emp_no", "survey_year").distinct().count()
    assert aside.count() == trees.count() - counting
    assert found.where("change <> 'new'").count() == trees.where("survey_year = 2015").select("emp_no").distinct().count()
