"""Trends, affinities, completion, uncatalogued titles and raw tree files."""

import csv

import pytest

from ratelens.plans import  recommenders


def test_recommendations_for_chosen_users(spark, small_dir):
    found = recommenders.als_user_recs(spark, small_dir)
    assert [t for _, t in found.dtypes] == ["bigint", "int", "bigint", "float", "string", "string"]
    assert {r.user_id for r in found.collect()} <= {7, 19}
