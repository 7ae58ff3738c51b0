import pytest
from pyspark.sql import functions as F

from ratelens.plans import movies as M
from ratelens.sources.rating_lines import parse_rating_lines
from tests.oracle import assert_same, duck

CASES = [
    (M.movie_ratings_ingest, M.MOVIE_RATINGS_INGEST_SQL, False),
    (M.movie_global_mean, M.MOVIE_GLOBAL_MEAN_SQL, False),
    (M.movie_global_mean_rmse, M.MOVIE_GLOBAL_MEAN_RMSE_SQL, False),
    (M.movie_bias_residuals, M.MOVIE_BIAS_RESIDUALS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movie_jobs_match_sql(spark, data_root, job, sql, ordered, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql, ordered=ordered)


def test_line_rules_and_conservation(spark, sf_dir):
    # Made-up lines covering each way a line can be malformed.
    lines = ["1::2::3::1000", " 1 :: 2 :: 5 :: 0 ", "", "1::2::3", "1::2::3::4::5", "1::2::3.5::9",
             "1::-2::3::9", "1::2::6::9", "1::2::0::9", "1::::3::9", "a::2::3::9",
             "1::2::3::99999999999999999999", "9223372036854775807::2::1::9", "1::2::3::9"]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    good, bad = parse_rating_lines(df)
    assert sorted(r.line_no for r in good.collect()) == [0, 1, 12, 13]
    assert good.count() + bad.count() == len(lines)
    assert bad.where(F.col("reason").isNull()).count() == 0
    raw = spark.read.parquet(f"{sf_dir}/rating_lines.parquet")
    g, b = parse_rating_lines(raw)
    assert g.count() + b.count() == raw.count()


def test_movie_als_scores_exactly_the_warm_pairs(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = M.movie_als_rmse(spark, d).collect()[0]
    _, rows = duck(d, "WITH" + M.MOVIE_SPLIT_SQL + """
        SELECT count(*) FROM test WHERE user_id IN (SELECT user_id FROM train)
        AND movie_id IN (SELECT movie_id FROM train)""")
    assert got.n_scored == rows[0][0]
    assert 0 < got.rmse < 3
    bias = M.movie_als_bias_rmse(spark, d).collect()[0]
    assert bias.n_scored == rows[0][0]
    assert 0 < bias.rmse < 3
