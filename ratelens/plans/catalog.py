"""Anime catalogue: typed loading, CSV export, unpivots, genres, dates and title lookups.

The catalogue is a dimension table; joins to ratings aggregate the ratings first (so a
hot title is reduced map-side) and broadcast the catalogue only after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.dates import aired_start
from ratelens.functions.ratings import valid_rating
from ratelens.functions.text import (
    UNKNOWN,
    null_if_sentinel,
    parse_decimal,
    parse_integer,
    split_tags,
    word_count,
)
from ratelens.operators.features import explode_tags, fill_with_mean, indicator_pca, unpivot_columns
from ratelens.operators.relational import join_dimension, top_k_per_group, with_scalars
from ratelens.plans.ratings import CLEAN_RATINGS_SQL, VALID_RATINGS_SQL, load_clean_ratings, valid_ratings
from ratelens.session import work_dir
from ratelens.sources.csv_io import read_csv, write_csv
from ratelens.sources.tables import SCHEMAS, read_table

CATEGORICAL_FEATURES = ["type", "source", "age_rating", "premiered", "episodes", "duration"]
EXPORT_COLUMNS = ["mal_id", "name", "score", "genres", "english_name", "type", "members"]

# SQL for the shared parsing rules (same patterns as ratelens.functions.text).
_DEC = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
_INT = r"^ *[+-]?[0-9]+ *$"


def _sql_decimal(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DEC}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _sql_integer(c: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_INT}') THEN TRY_CAST(trim({c}) AS {t}) END"


def _sql_tags(c: str, drop: str = "") -> str:
    extra = f" AND x <> '{drop}'" if drop else ""
    return f"list_filter(list_transform(string_split({c}, ','), lambda x: trim(x)), lambda x: x <> ''{extra})"


ANIME_CATALOG_LOAD_SQL = f"""
SELECT mal_id AS anime_id, name, {_sql_decimal("nullif(score, 'Unknown')")} AS score,
       {_sql_integer("nullif(episodes, 'Unknown')")} AS episodes,
       CASE WHEN genres = 'Unknown' THEN NULL ELSE {_sql_tags("genres")} END AS genres,
       nullif(type, 'Unknown') AS type, members
FROM anime
"""

CATALOG_CSV_EXPORT_SQL = "SELECT " + ", ".join(EXPORT_COLUMNS) + " FROM anime"

SCORE_VOTES_UNPIVOT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT mal_id AS anime_id, {s}::INTEGER AS score, {_sql_integer(f'score_{s}', 'BIGINT')} AS votes FROM anime"
    for s in range(1, 11)
) + ")"

CATALOG_FEATURES_UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT mal_id AS anime_id, '{c}' AS feature, {c} AS value FROM anime "
    f"WHERE {c} IS NOT NULL AND {c} <> 'Unknown'"
    for c in CATEGORICAL_FEATURES
)

GENRE_EXPLODE_SQL = f"""
SELECT DISTINCT mal_id AS anime_id, unnest({_sql_tags("genres")}) AS genre
FROM anime WHERE genres IS NOT NULL AND genres <> 'Unknown'
"""

UNKNOWN_SCORE_CLEANUP_SQL = f"""
WITH s AS (SELECT mal_id AS anime_id, {_sql_decimal("nullif(score, 'Unknown')")} AS score FROM anime)
SELECT anime_id, score, coalesce(score, (SELECT avg(score) FROM s)) AS score_filled,
       score IS NULL AS is_imputed
FROM s
"""

AIRED_DATE_NORMALIZE_SQL = r"""
WITH s AS (SELECT mal_id, trim(split_part(aired, ' to ', 1)) AS t FROM anime),
p AS (SELECT mal_id,
  CASE WHEN regexp_full_match(t, '([A-Z][a-z]{2}) ([0-9]{1,2}), ([0-9]{4})') THEN
         TRY_CAST(printf('%04d-%02d-%02d', regexp_extract(t, '([0-9]{4})$', 1)::INT,
              (instr('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', left(t, 3)) - 1) // 4 + 1,
              regexp_extract(t, ' ([0-9]{1,2}),', 1)::INT) AS DATE) END AS d1,
  CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t AS DATE) END AS d2,
  CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN
         TRY_CAST(printf('%s-%s-%s', substr(t, 7, 4), substr(t, 4, 2), substr(t, 1, 2)) AS DATE) END AS d3,
  CASE WHEN regexp_full_match(t, '([A-Z][a-z]{2}) ([0-9]{4})') THEN
         TRY_CAST(printf('%s-%02d-01', right(t, 4),
              (instr('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', left(t, 3)) - 1) // 4 + 1) AS DATE) END AS dm,
  CASE WHEN regexp_full_match(t, '[0-9]{4}') THEN TRY_CAST(t || '-01-01' AS DATE) END AS dy
FROM s)
SELECT mal_id AS anime_id, coalesce(d1, d2, d3, dm, dy) AS aired_start,
       CASE WHEN coalesce(d1, d2, d3) IS NOT NULL THEN 'day' WHEN dm IS NOT NULL THEN 'month'
            WHEN dy IS NOT NULL THEN 'year' END AS precision
FROM p
"""

RATINGS_WITH_TITLES_SQL = "WITH" + VALID_RATINGS_SQL + """
SELECT v.user_id, v.anime_id, v.rating, v.rated_at, a.name, a.genres
FROM valid v JOIN anime a ON v.anime_id = a.mal_id
"""

TITLE_RATING_LOOKUP_SQL = "WITH" + VALID_RATINGS_SQL + """
SELECT a.mal_id AS anime_id, a.name, count(v.rating)::BIGINT AS n_ratings, avg(v.rating) AS mean_rating
FROM anime a LEFT JOIN valid v ON v.anime_id = a.mal_id GROUP BY a.mal_id, a.name
"""

USER_TITLE_SAMPLE_SQL = "WITH" + VALID_RATINGS_SQL + """,
d AS (SELECT DISTINCT v.user_id, v.anime_id FROM valid v JOIN anime a ON v.anime_id = a.mal_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY anime_id) AS rn FROM d)
SELECT r.user_id, r.anime_id, a.name, a.genres FROM r JOIN anime a ON r.anime_id = a.mal_id WHERE rn <= 5
"""

USER_RATING_HISTORY_SQL = "WITH" + CLEAN_RATINGS_SQL + """
SELECT c.anime_id, c.rating, a.name, a.genres FROM clean c JOIN anime a ON c.anime_id = a.mal_id
WHERE c.user_id = 7 ORDER BY c.rating DESC, c.anime_id
"""

TITLE_SYNOPSIS_LOOKUP_SQL = r"""
SELECT a.mal_id AS anime_id, a.name, s.synopsis,
       coalesce(len(regexp_extract_all(s.synopsis, '\S+')), 0)::BIGINT AS n_words
FROM anime a LEFT JOIN anime_synopsis s ON a.mal_id = s.mal_id
"""

_TITLE_STATS_SQL = "WITH" + CLEAN_RATINGS_SQL + """,
st AS (SELECT anime_id, count(*)::BIGINT AS n_raters, avg(rating) AS mean_rating FROM clean GROUP BY anime_id),
el AS (SELECT * FROM st WHERE n_raters > (SELECT avg(n_raters) FROM st))"""

TOP_BOTTOM_TITLES_SQL = _TITLE_STATS_SQL + """
SELECT side, rank::INT AS rank, anime_id, name, n_raters, mean_rating FROM (
  SELECT 'top' AS side, row_number() OVER (ORDER BY mean_rating DESC, n_raters DESC, anime_id) AS rank, * FROM el
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY mean_rating, n_raters DESC, anime_id), * FROM el) x
LEFT JOIN (SELECT mal_id, name FROM anime) a ON x.anime_id = a.mal_id
WHERE rank <= 10
"""

TOP_BOTTOM_BY_GENRE_SQL = _TITLE_STATS_SQL + f""",
g AS (SELECT DISTINCT mal_id, name, unnest({_sql_tags("genres", "Unknown")}) AS genre FROM anime
      WHERE genres IS NOT NULL),
j AS (SELECT g.genre, el.anime_id, g.name, el.mean_rating, el.n_raters FROM el JOIN g ON el.anime_id = g.mal_id)
SELECT genre, side, rank::INT AS rank, anime_id, name, mean_rating FROM (
  SELECT 'top' AS side, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_raters DESC, anime_id) AS rank, * FROM j
  UNION ALL
  SELECT 'bottom', row_number() OVER (PARTITION BY genre ORDER BY mean_rating, n_raters DESC, anime_id), * FROM j)
WHERE rank <= 5
"""


def _anime(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anime")


def typed_catalog(anime: DataFrame) -> DataFrame:
    """Typed catalogue: numeric score and episodes, genre arrays, 'Unknown' as null."""
    return anime.select(
        F.col("mal_id").alias("anime_id"),
        "name",
        parse_decimal(null_if_sentinel("score")).alias("score"),
        parse_integer(null_if_sentinel("episodes")).alias("episodes"),
        F.when(F.col("genres") != F.lit(UNKNOWN), split_tags("genres")).alias("genres"),
        null_if_sentinel("type").alias("type"),
        "members",
    )


def anime_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed catalogue, the lookup table for title labels."""
    return write_typed_catalog(spark, data_dir, f"{work_dir(spark, 'anime_catalog_load')}/catalog")


def write_typed_catalog(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the typed catalogue table to ``out_path`` and return it as written."""
    typed_catalog(_anime(spark, data_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def export_catalog_csv(anime: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as quoted CSV under ``path`` and read it back typed."""
    write_csv(anime, path)
    return read_csv(anime.sparkSession, path, anime.schema)


def catalog_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the whole catalogue through CSV files in a fresh working folder."""
    back = export_catalog_csv(_anime(spark, data_dir), work_dir(spark, "catalog_csv"))
    return back.select(*EXPORT_COLUMNS)


def score_votes_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows per title: votes for each score 1..10 (null when not an integer)."""
    cols = [f"score_{s}" for s in range(1, 11)]
    long = unpivot_columns(_anime(spark, data_dir), ["mal_id"], cols, "col", "text")
    return long.select(
        F.col("mal_id").alias("anime_id"),
        F.substring("col", 7, 2).cast("int").alias("score"),
        parse_integer("text", "bigint").alias("votes"),
    )


def catalog_features_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title, feature, value) rows for known categorical values."""
    long = unpivot_columns(_anime(spark, data_dir), ["mal_id"], CATEGORICAL_FEATURES, "feature", "value")
    return long.where(F.col("value").isNotNull() & (F.col("value") != F.lit(UNKNOWN))).select(
        F.col("mal_id").alias("anime_id"), "feature", "value"
    )


def genre_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (title, genre) rows from the comma-separated genre text."""
    a = _anime(spark, data_dir).where(F.col("genres") != F.lit(UNKNOWN))
    return explode_tags(a.withColumnRenamed("mal_id", "anime_id"), "anime_id", split_tags("genres"), "genre")


def unknown_score_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric score with 'Unknown' as null, plus a mean-filled score and a flag."""
    scores = _anime(spark, data_dir).select(
        F.col("mal_id").alias("anime_id"), parse_decimal(null_if_sentinel("score")).alias("score")
    )
    return fill_with_mean(scores, "score", "score_filled", "is_imputed")


def aired_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start date of the air-date text and its precision ('day', 'month', 'year')."""
    date, precision = aired_start("aired")
    return _anime(spark, data_dir).select(
        F.col("mal_id").alias("anime_id"), date.alias("aired_start"), precision.alias("precision")
    )


def _labels(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return _anime(spark, data_dir).select(F.col("mal_id").alias("anime_id"), *cols)


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating rows of catalogued titles with the title's name and genres."""
    v = valid_ratings(spark, data_dir).select("user_id", "anime_id", "rating", "rated_at")
    joined = join_dimension(v, _labels(spark, data_dir, "name", "genres"), "anime_id")
    return joined.select("user_id", "anime_id", "rating", "rated_at", "name", "genres")


def title_rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued title with its valid rating count and mean (0 and null if unrated)."""
    per_title = valid_ratings(spark, data_dir).groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    titles = _labels(spark, data_dir, "name")
    return titles.join(per_title, "anime_id", "left").select(
        "anime_id", "name", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating"
    )


def user_title_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Up to ``n`` smallest distinct catalogued titles each user rated, with labels."""
    labels = _labels(spark, data_dir, "name", "genres")
    pairs = valid_ratings(spark, data_dir).select("user_id", "anime_id").distinct()
    rated = join_dimension(pairs, labels, "anime_id")
    kept = top_k_per_group(rated, ["user_id"], [F.col("anime_id")], n)
    return kept.select("user_id", "anime_id", "name", "genres")


def user_rating_history(spark: SparkSession, data_dir: str, user_id: int = 7) -> DataFrame:
    """One user's clean ratings of catalogued titles with labels, best first."""
    mine = load_clean_ratings(spark, data_dir).where(F.col("user_id") == user_id)
    labelled = join_dimension(mine, _labels(spark, data_dir, "name", "genres"), "anime_id")
    return labelled.select("anime_id", "rating", "name", "genres").orderBy(
        F.col("rating").desc(), "anime_id"
    )


def title_synopsis_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued title with its synopsis (if any) and its length in words."""
    syn = read_table(spark, data_dir, "anime_synopsis").select("mal_id", "synopsis")
    joined = _anime(spark, data_dir).select("mal_id", "name").join(syn, "mal_id", "left")
    return joined.select(
        F.col("mal_id").alias("anime_id"), "name", "synopsis", word_count("synopsis").alias("n_words")
    )


def eligible_title_stats(clean: DataFrame) -> DataFrame:
    """Per-title raters and mean rating, for titles with more raters than the mean title."""
    stats = clean.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("n_raters"), F.avg("rating").alias("mean_rating")
    )
    bar = stats.agg(F.avg("n_raters").alias("_bar"))
    return with_scalars(stats, bar).where(F.col("n_raters") > F.col("_bar")).drop("_bar")


def _two_sided(df: DataFrame, group: list[str], k: int) -> DataFrame:
    top = top_k_per_group(
        df, group, [F.col("mean_rating").desc(), F.col("n_raters").desc(), F.col("anime_id")], k
    ).withColumn("side", F.lit("top"))
    bottom = top_k_per_group(
        df, group, [F.col("mean_rating").asc(), F.col("n_raters").desc(), F.col("anime_id")], k
    ).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).withColumn("rank", F.col("rank").cast("int"))


def top_bottom_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Best and worst ``k`` titles by mean rating among those with above-average raters."""
    el = eligible_title_stats(load_clean_ratings(spark, data_dir)).withColumn("_all", F.lit(1))
    ranked = _two_sided(el, ["_all"], k)
    labelled = join_dimension(ranked, _labels(spark, data_dir, "name"), "anime_id", "left")
    return labelled.select("side", "rank", "anime_id", "name", "n_raters", "mean_rating")


def top_bottom_by_genre(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per genre, best and worst ``k`` eligible catalogued titles by mean rating."""
    el = eligible_title_stats(load_clean_ratings(spark, data_dir))
    a = _anime(spark, data_dir).withColumnRenamed("mal_id", "anime_id")
    genres = a.select("anime_id", "name", F.explode(split_tags("genres", drop=[UNKNOWN])).alias("genre")).distinct()
    j = el.join(genres, "anime_id")
    ranked = _two_sided(j, ["genre"], k)
    return ranked.select("genre", "side", "rank", "anime_id", "name", "mean_rating")


def catalog_feature_pca(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` principal components of genre, type and source indicators per title."""
    a = _anime(spark, data_dir)
    tokens = F.concat(
        F.transform(F.coalesce(split_tags("genres", drop=[UNKNOWN]), F.array().cast("array<string>")),
                    lambda g: F.concat(F.lit("genre="), g)),
        F.array_compact(F.array(
            F.when(F.col("type") != F.lit(UNKNOWN), F.concat(F.lit("type="), F.col("type"))),
            F.when(F.col("source") != F.lit(UNKNOWN), F.concat(F.lit("source="), F.col("source"))),
        )),
    )
    features = a.select(F.col("mal_id").alias("anime_id"), F.array_distinct(tokens).alias("tokens"))
    return indicator_pca(features, "anime_id", "tokens", k)


USER_GENRE_AFFINITY_SQL = """
WITH""" + CLEAN_RATINGS_SQL + """,
c AS (SELECT * FROM clean),
g AS (SELECT DISTINCT mal_id AS anime_id, trim(unnest(string_split(genres, ',')), ' ') AS genre FROM anime WHERE genres <> 'Unknown'),
u AS (SELECT user_id, avg(rating) AS user_mean FROM c GROUP BY user_id)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS genre_mean, any_value(user_mean) AS user_mean,
       genre_mean - any_value(user_mean) AS affinity
FROM c JOIN g USING (anime_id) JOIN u USING (user_id) WHERE genre <> '' GROUP BY user_id, genre
"""


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean rating per genre against their overall mean."""
    clean = load_clean_ratings(spark, data_dir).select("user_id", "anime_id", "rating")
    means = clean.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    genres = _anime(spark, data_dir).where("genres != 'Unknown'").select(
        F.col("mal_id").alias("anime_id"), F.explode(split_tags("genres")).alias("genre")).distinct()
    per = clean.join(genres, "anime_id").groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("genre_mean"))
    return per.join(means, "user_id").select(
        "user_id", "genre", "n_ratings", "genre_mean", "user_mean", (F.col("genre_mean") - F.col("user_mean")).alias("affinity"))
