import pytest
from pyspark.sql import functions as F

from ratelens.plans import ratings as R
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_raters_within_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.anime_id: r.approx_raters for r in R.approx_distinct_raters(spark, d).collect()}
    _, rows = duck(d, "WITH" + R.VALID_RATINGS_SQL + " SELECT anime_id, count(DISTINCT user_id) FROM valid GROUP BY anime_id")
    assert set(got) == {a for a, _ in rows}
    for a, exact in rows:
        if exact <= 100:
            assert got[a] == exact
        assert abs(got[a] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deciles_within_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = R.approx_rating_quantiles(spark, d).collect()
    _, vals = duck(d, "WITH" + R.CLEAN_RATINGS_SQL + " SELECT rating FROM clean")
    vals = sorted(v for (v,) in vals)
    n = len(vals)
    assert [r.probability for r in got] == pytest.approx([0.1 * i for i in range(1, 10)])
    for r in got:
        assert r.value in vals
        assert sum(v < r.value for v in vals) <= (r.probability + 0.01) * n
        assert sum(v <= r.value for v in vals) >= (r.probability - 0.01) * n


def test_user_medians_within_rank_error(spark, sf_dir):
    got = {r.user_id: (r.approx_median, r.n_ratings) for r in R.approx_user_median_rating(spark, sf_dir).collect()}
    _, rows = duck(sf_dir, "WITH" + R.CLEAN_RATINGS_SQL + " SELECT user_id, list(rating) FROM clean GROUP BY user_id")
    assert len(got) == len(rows)
    for u, vals in rows:
        med, n = got[u]
        assert n == len(vals) and med in vals
        assert sum(v < med for v in vals) < (0.5 + 0.01) * n
        assert sum(v <= med for v in vals) >= (0.5 - 0.01) * n
