"""Titles that resemble each other by what the catalogue says of them, whether anybody has rated them or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import UNKNOWN, split_tags
from ratelens.operators.relational import join_dimension
from ratelens.operators.similar_texts import nearest_entries, unit_weights
from ratelens.session import work_dir
from ratelens.sources.tables import read_table

N_NEIGHBORS = 5
WORD = r"[\p{L}\p{Nd}]+"

TITLE_CONTENT_NEIGHBORS_SQL = r"""
WITH g AS (SELECT DISTINCT mal_id AS id, 'genre ' || trim(unnest(string_split(genres, ','))) AS term FROM anime),
t AS (SELECT * FROM g WHERE term NOT IN ('genre ', 'genre Unknown')
      UNION ALL SELECT mal_id, 'word ' || unnest(regexp_extract_all(lower(synopsis), '[\p{L}\p{Nd}]+')) FROM anime_synopsis
                WHERE mal_id IN (SELECT mal_id FROM anime)),
c AS (SELECT id, term, count(*) AS tf FROM t GROUP BY ALL),
w AS (SELECT id, term, tf * ln((SELECT count(*) FROM anime) / count(*) OVER (PARTITION BY term)) AS w FROM c),
l AS (SELECT id, sqrt(sum(w * w)) AS length FROM w GROUP BY id),
p AS (SELECT a.id, b.id AS other, sum(a.w * b.w) AS dot FROM w a JOIN w b ON a.term = b.term AND a.id <> b.id GROUP BY ALL HAVING dot > 0),
s AS (SELECT p.id, other, round(dot / (x.length * y.length), 6) AS similarity FROM p JOIN l x ON x.id = p.id JOIN l y ON y.id = other),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other) AS rank FROM s WHERE similarity > 0)
SELECT id AS anime_id, rank::INT AS rank, other AS neighbor_id, similarity, name FROM r JOIN anime ON mal_id = other WHERE rank <= 5
"""


def title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres (once each) and synopsis words (as often as they occur) of catalogued titles; the two never mix."""
    titles = read_table(spark, data_dir, "anime")
    genres = titles.select(F.col("mal_id").alias("anime_id"), F.explode(F.array_distinct(split_tags("genres", drop=[UNKNOWN]))).alias("term"))
    texts = read_table(spark, data_dir, "anime_synopsis").join(titles.select("mal_id"), "mal_id", "left_semi")
    words = texts.select(F.col("mal_id").alias("anime_id"),
                         F.explode(F.regexp_extract_all(F.lower("synopsis"), F.lit(WORD), F.lit(0))).alias("term"))
    named = lambda rows, kind: rows.select("anime_id", F.concat(F.lit(kind), "term").alias("term"))
    return named(genres, "genre ").unionByName(named(words, "word "))


def run_title_content_neighbors(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the neighbour table to ``out_path`` and return it."""
    titles = read_table(spark, data_dir, "anime")
    nearest = nearest_entries(unit_weights(title_terms(spark, data_dir), titles, "anime_id"), "anime_id", N_NEIGHBORS)
    names = titles.select(F.col("mal_id").alias("neighbor_id"), "name")
    join_dimension(nearest, names, "neighbor_id").select("anime_id", "rank", "neighbor_id", "similarity", "name").write.mode(
        "overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def title_content_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, the five others most similar by genres and synopsis, so that unrated titles can be recommended too."""
    return run_title_content_neighbors(spark, data_dir, work_dir(spark, "content-neighbors"))
