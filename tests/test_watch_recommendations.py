import os
from collections import defaultdict

import pytest
from pyspark.ml.recommendation import ALSModel

from ratelens.plans import recommenders as RC
from tests.oracle import duck

LIKED_SQL = """
SELECT user_id, anime_id FROM (
  SELECT e.*, trim(description) AS d, row_number() OVER (PARTITION BY user_id, anime_id ORDER BY event_time DESC, ingest_time DESC,
    watched_episodes DESC NULLS LAST, watching_status DESC) AS rn
  FROM watch_events e JOIN watching_status s ON e.watching_status = s.status)
WHERE rn = 1 AND d IN ('Completed', 'Currently Watching')
"""
KNOWN_SQL = "SELECT user_id, anime_id FROM watch_events UNION SELECT user_id, anime_id FROM anime_ratings"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lists_are_new_to_the_user_and_as_long_as_possible(spark, data_root, tmp_dir, folder):
    d = f"{data_root}/{folder}"
    recs = RC.run_watch_list_recommendation(spark, d, tmp_dir)
    assert [t for _, t in recs.dtypes] == ["bigint", "int", "bigint", "float", "string"]
    liked, known = duck(d, LIKED_SQL)[1], defaultdict(set)
    for user, title in duck(d, KNOWN_SQL)[1]:
        known[user].add(title)
    titles, lists = {title for _, title in liked}, defaultdict(list)
    for row in recs.orderBy("user_id", "rank").collect():
        lists[row.user_id].append(row)
    for user in {user for user, _ in liked}:
        found = lists.pop(user, [])
        assert [r.rank for r in found] == list(range(1, min(5, len(titles - known[user])) + 1))
        assert {r.anime_id for r in found} <= titles - known[user]
        assert [(-r.score, r.anime_id) for r in found] == sorted((-r.score, r.anime_id) for r in found)
    assert not lists
    assert os.listdir(f"{tmp_dir}/model/factors") and ALSModel.load(f"{tmp_dir}/model/factors").rank == 50


def test_liked_pairs_score_far_higher_than_others(spark, small_dir):
    liked = RC.liked_pairs(spark, small_dir)
    model = RC.als_ops.fit_als(liked, "user_id", "anime_id", "liked", **RC.WATCH_ALS)
    mean = lambda pairs: RC.als_ops.predict_pairs(model, pairs).agg({"prediction": "avg"}).first()[0]
    some_users = liked.select("user_id").distinct().where("user_id % 10 = 1")
    others = some_users.join(liked.select("anime_id").distinct(), how="cross").join(liked, ["user_id", "anime_id"], "left_anti")
    assert mean(liked.select("user_id", "anime_id")) > 0.6 > 0.3 > mean(others)
