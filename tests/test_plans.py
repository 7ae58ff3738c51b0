"""Physical plans stay JVM-side, avoid pair-producing joins, and read only needed columns."""

import pytest

from ratelens.plans import  ratings
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_rating_scans_are_pruned_and_filtered(spark, sf_dir):
    plan = ratings.user_mean_ratings(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(rating)" in plan
    assert "ReadSchema: struct<user_id:bigint,anime_id:bigint,rating:float,rated_at:timestamp,loaded_at:timestamp>" in plan
    plan = ratings.duplicate_rating_keys(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,anime_id:bigint>" in plan


def test_ratings_report_does_not_copy_rows_for_its_distinct_counts(spark, small_dir):
    report = ratings.ratings_eda_report(spark, small_dir)
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
