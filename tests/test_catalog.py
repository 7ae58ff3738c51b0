import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.plans import catalog as C
from tests.oracle import assert_rows, assert_same

CASES = [
    (C.anime_catalog_load, C.ANIME_CATALOG_LOAD_SQL, False),
    (C.catalog_csv_export, C.CATALOG_CSV_EXPORT_SQL, False),
    (C.score_votes_unpivot, C.SCORE_VOTES_UNPIVOT_SQL, False),
    (C.catalog_features_unpivot, C.CATALOG_FEATURES_UNPIVOT_SQL, False),
    (C.genre_explode, C.GENRE_EXPLODE_SQL, False),
    (C.unknown_score_cleanup, C.UNKNOWN_SCORE_CLEANUP_SQL, False),
    (C.aired_date_normalize, C.AIRED_DATE_NORMALIZE_SQL, False),
    (C.ratings_with_titles, C.RATINGS_WITH_TITLES_SQL, False),
    (C.title_rating_lookup, C.TITLE_RATING_LOOKUP_SQL, False),
    (C.user_title_sample, C.USER_TITLE_SAMPLE_SQL, False),
    (C.user_rating_history, C.USER_RATING_HISTORY_SQL, True),
    (C.title_synopsis_lookup, C.TITLE_SYNOPSIS_LOOKUP_SQL, False),
    (C.top_bottom_titles, C.TOP_BOTTOM_TITLES_SQL, False),
    (C.top_bottom_by_genre, C.TOP_BOTTOM_BY_GENRE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_jobs_match_sql(spark, data_root, job, sql, ordered, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql, ordered=ordered)


def test_aired_forms(spark):
    from ratelens.functions.dates import aired_start

    texts = ["Apr 3, 1998 to Jul 3, 1999", "Apr 3, 1998", "1998-04-03", "03/04/1998", "Apr 1998",
             "1998", "Not available", "Feb 30, 2001", "31/02/2001", None, "apr 1998", "  1998  "]
    df = spark.createDataFrame([(t,) for t in texts], "aired string")
    d, p = aired_start("aired")
    got = [(str(r.d) if r.d else None, r.p) for r in df.select(d.alias("d"), p.alias("p")).collect()]
    assert got == [("1998-04-03", "day")] * 4 + [("1998-04-01", "month"), ("1998-01-01", "year")] + \
        [(None, None)] * 5 + [("1998-01-01", "year")]


def test_csv_round_trip_of_awkward_values_and_empty_input(spark, tmp_dir):
    # Made-up rows with the awkward cases: commas, quotes, line breaks, blanks, empty vs null.
    rows = [(1, "a, b", None), (2, "", 'say "hi"'), (3, "  lead and trail  ", "é\nﾅﾙﾄ"), (4, None, "")]
    df = spark.createDataFrame(rows, "mal_id long, name string, genres string")
    back = C.export_catalog_csv(df, f"{tmp_dir}/csv")
    assert sorted(back.collect()) == sorted(df.collect())
    empty = C.export_catalog_csv(df.limit(0), f"{tmp_dir}/empty")
    assert empty.count() == 0


def test_pca_matches_numpy(spark, sf_dir):
    got = C.catalog_feature_pca(spark, sf_dir).orderBy("anime_id").collect()
    a = spark.read.parquet(f"{sf_dir}/anime.parquet").orderBy("mal_id").toPandas()
    vocab = {}
    rows = []
    for _, r in a.iterrows():
        toks = set()
        if r.genres is not None and r.genres != "Unknown":
            toks |= {"g=" + t.strip() for t in r.genres.split(",") if t.strip() and t.strip() != "Unknown"}
        if r.type is not None and r.type != "Unknown":
            toks.add("t=" + r.type)
        if r.source is not None and r.source != "Unknown":
            toks.add("s=" + r.source)
        rows.append(toks)
        for t in toks:
            vocab.setdefault(t, len(vocab))
    x = np.zeros((len(rows), len(vocab)))
    for i, toks in enumerate(rows):
        for t in toks:
            x[i, vocab[t]] = 1.0
    xc = x - x.mean(axis=0)
    cov = xc.T @ xc / (len(rows) - 1)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:5]
    w, v = w[order], v[:, order]
    for j in range(5):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    coords = xc @ v
    assert [r.anime_id for r in got] == list(a.mal_id)
    np.testing.assert_allclose(np.array([r.components for r in got]), coords, atol=1e-6)
    np.testing.assert_allclose(got[0].explained, w / np.trace(cov), atol=1e-9)
    assert all(np.diff(got[0].explained) <= 1e-12)
