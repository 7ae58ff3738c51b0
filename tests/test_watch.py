from datetime import datetime as D

import pytest


def test_a_large_batch_is_written_by_several_tasks(spark, tmp_dir):
    from ratelens.session import list_names
    from ratelens.sources.deltas import DeltaTable

    rows = spark.range(0, 300_000, 1, 8).selectExpr("id", "if(id % 1000 = 0, '2019-01-02', '2019-01-01') AS mark")
    target, size = DeltaTable(spark, f"{tmp_dir}/t", spark.range(0).schema), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "100k")
    try:
        target.stage(rows)
    finally:
        spark.conf.unset(size)
    files = [sum(name.endswith(".parquet") for name in list_names(spark, f"{tmp_dir}/t/deltas/mark=2019-01-0{day}")) for day in (1, 2)]
    assert files[0] > 2 and files[1] == 1
    assert spark.read.parquet(f"{tmp_dir}/t/deltas").distinct().count() == 300_000


def test_small_batch_merge_equals_aggregate_merge(spark):
    from ratelens.operators.merge import RATING_KEYS, RATING_ORDER, upsert_latest

    # Made-up stored rows and a small batch with a newer, an older and a brand-new key.
    stored = spark.createDataFrame(
        [(u, 1, D(2019, 1, 1), D(2019, 1, 2), float(u % 10 + 1)) for u in range(200)],
        "user_id long, anime_id long, rated_at timestamp, loaded_at timestamp, rating double")
    batch = spark.createDataFrame(
        [(1, 1, D(2020, 1, 1), D(2020, 1, 2), 9.0), (2, 1, D(2018, 1, 1), D(2020, 1, 2), 1.0),
         (999, 5, D(2020, 1, 1), D(2020, 1, 1), 4.0), (999, 5, D(2020, 1, 1), D(2020, 1, 1), 6.0)],
        "user_id long, anime_id long, rated_at timestamp, loaded_at timestamp, rating double")
    small = upsert_latest(stored, batch, RATING_KEYS, RATING_ORDER, batch_rows=4, stored_rows=200)
    plain = upsert_latest(stored, batch, RATING_KEYS, RATING_ORDER)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert sorted(small.collect()) == sorted(plain.collect())
    got = {(r.user_id, r.anime_id): r.rating for r in small.collect()}
    assert got[(1, 1)] == 9.0 and got[(2, 1)] == 3.0 and got[(999, 5)] == 6.0 and len(got) == 201
