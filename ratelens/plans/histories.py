"""Jobs that look back in time: leak-free rating features, watch-list periods and tree surveys compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.ratings import latest_per_key, valid_rating
from ratelens.operators.history import compare_snapshots, rating_features, state_periods
from ratelens.operators.relational import join_dimension
from ratelens.plans.watch import EVENT_KEYS, status_codes
from ratelens.session import work_dir
from ratelens.sources.tables import read_table

SURVEYS = (2015, 2016)
COMPARED = ["arrond", "date_plantation", "dhp", "essence_latin", "no_civiq", "nom_parc", "rue"]

RATING_HISTORY_FEATURES_SQL = """
WITH r AS (SELECT user_id, anime_id, rated_at, loaded_at, rating::DOUBLE AS rating FROM anime_ratings
           WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 10
           QUALIFY row_number() OVER (PARTITION BY user_id, anime_id, rated_at ORDER BY loaded_at, rating DESC) = 1),
same_user AS (SELECT b.user_id, b.anime_id, b.rated_at, count(*) AS n, avg(a.rating) AS mean FROM r b JOIN r a
      ON a.user_id = b.user_id AND a.loaded_at < b.rated_at AND (a.anime_id, a.rated_at) <> (b.anime_id, b.rated_at) GROUP BY ALL),
same_title AS (SELECT b.user_id, b.anime_id, b.rated_at, count(*) AS n, avg(a.rating) AS mean FROM r b JOIN r a
      ON a.anime_id = b.anime_id AND a.loaded_at < b.rated_at AND (a.user_id, a.rated_at) <> (b.user_id, b.rated_at) GROUP BY ALL)
SELECT user_id, anime_id, rated_at, rating, coalesce(u.n, 0) AS user_n, u.mean AS user_mean,
       coalesce(t.n, 0) AS title_n, t.mean AS title_mean
FROM r LEFT JOIN same_user u USING (user_id, anime_id, rated_at) LEFT JOIN same_title t USING (user_id, anime_id, rated_at)
"""

WATCH_STATUS_HISTORY_SQL = """
WITH e AS (SELECT * FROM watch_events WHERE watching_status IN (SELECT status FROM watching_status)
           QUALIFY row_number() OVER (PARTITION BY user_id, anime_id, event_time
             ORDER BY ingest_time DESC, watched_episodes DESC NULLS LAST, watching_status DESC) = 1),
c AS (SELECT *, watching_status IS DISTINCT FROM lag(watching_status) OVER (PARTITION BY user_id, anime_id ORDER BY event_time) AS changed
      FROM e),
p AS (SELECT *, sum(changed::INT) OVER (PARTITION BY user_id, anime_id ORDER BY event_time) AS period FROM c),
g AS (SELECT user_id, anime_id, period, any_value(watching_status) AS watching_status, min(event_time) AS valid_from, count(*) AS n_events
      FROM p GROUP BY user_id, anime_id, period)
SELECT user_id, anime_id, watching_status, trim(description) AS description, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id, anime_id ORDER BY period) AS valid_to, n_events
FROM g JOIN watching_status s ON s.status = g.watching_status
"""

TREE_SURVEY_COMPARISON_SQL = """
WITH t AS (SELECT emp_no, survey_year, nullif(arrond, '') AS arrond, date_plantation, CASE WHEN NOT isnan(dhp) THEN dhp END AS dhp,
                  nullif(essence_latin, '') AS essence_latin, nullif(no_civiq, '') AS no_civiq, nullif(nom_parc, '') AS nom_parc,
                  nullif(rue, '') AS rue
           FROM tree_inventory WHERE survey_year IN (2015, 2016)
           QUALIFY row_number() OVER (PARTITION BY emp_no, survey_year ORDER BY record_id DESC) = 1),
b AS (SELECT coalesce(o.emp_no, n.emp_no) AS emp_no, o.emp_no IS NULL AS is_new, n.emp_no IS NULL AS is_gone, n.dhp - o.dhp AS dhp_growth,
        CASE WHEN o.emp_no IS NULL OR n.emp_no IS NULL THEN [] ELSE list_filter([
          CASE WHEN o.arrond IS DISTINCT FROM n.arrond THEN 'arrond' END,
          CASE WHEN o.date_plantation IS DISTINCT FROM n.date_plantation THEN 'date_plantation' END,
          CASE WHEN o.dhp IS DISTINCT FROM n.dhp THEN 'dhp' END,
          CASE WHEN o.essence_latin IS DISTINCT FROM n.essence_latin THEN 'essence_latin' END,
          CASE WHEN o.no_civiq IS DISTINCT FROM n.no_civiq THEN 'no_civiq' END,
          CASE WHEN o.nom_parc IS DISTINCT FROM n.nom_parc THEN 'nom_parc' END,
          CASE WHEN o.rue IS DISTINCT FROM n.rue THEN 'rue' END], lambda x: x IS NOT NULL) END AS changed_columns
      FROM (FROM t WHERE survey_year = 2015) o FULL JOIN (FROM t WHERE survey_year = 2016) n ON o.emp_no = n.emp_no)
SELECT emp_no, CASE WHEN is_new THEN 'new' WHEN is_gone THEN 'gone' WHEN len(changed_columns) > 0 THEN 'changed' ELSE 'unchanged' END
         AS change, changed_columns, dhp_growth
FROM b
"""


def run_rating_history_features(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the feature table to ``out_path`` and return it."""
    valid = read_table(spark, data_dir, "anime_ratings").where(valid_rating())
    rating_features(valid).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def rating_history_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating, what was known about its user and its title when it was made; a training table without leaks."""
    return run_rating_history_features(spark, data_dir, work_dir(spark, "rating-features"))


def run_watch_status_history(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the periods to ``out_path`` and return them."""
    codes = status_codes(spark, data_dir).withColumnRenamed("status", "watching_status")
    valid = join_dimension(read_table(spark, data_dir, "watch_events"), codes.select("watching_status"), "watching_status", "left_semi")
    each = latest_per_key(valid, [*EVENT_KEYS, "event_time"], ["ingest_time", "watched_episodes"], ["watching_status"])
    periods = state_periods(each.select(*EVENT_KEYS, "event_time", "watching_status"), EVENT_KEYS, "watching_status", "event_time")
    join_dimension(periods, codes, "watching_status").select(
        *EVENT_KEYS, "watching_status", "description", "valid_from", "valid_to", "n_events").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def watch_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged watch status per user and title, to look up a watch list at any past moment."""
    return run_watch_status_history(spark, data_dir, work_dir(spark, "watch-history"))


def run_tree_survey_comparison(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write ``comparison`` and ``repeated_records`` (set aside within a survey) under ``out_dir``; return the first."""
    trees = read_table(spark, data_dir, "tree_inventory")
    old, new = SURVEYS
    found = compare_snapshots(trees, "emp_no", "survey_year", "record_id", COMPARED, old, new)
    found.write.mode("overwrite").parquet(f"{out_dir}/records")
    found = spark.read.parquet(f"{out_dir}/records")
    counting = found.select(F.explode(F.array("_old.record_id", "_new.record_id")).alias("record_id")).where("record_id IS NOT NULL")
    trees.where(F.col("survey_year").isin(old, new)).join(counting, "record_id", "left_anti").write.mode("overwrite").parquet(
        f"{out_dir}/repeated_records")
    found.select("emp_no", "change", "changed_columns", (F.col("_new.dhp") - F.col("_old.dhp")).alias("dhp_growth")).write.mode(
        "overwrite").parquet(f"{out_dir}/comparison")
    return spark.read.parquet(f"{out_dir}/comparison")


def tree_survey_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees that are new, gone, changed or unchanged between the two surveys, and what changed."""
    return run_tree_survey_comparison(spark, data_dir, work_dir(spark, "tree-comparison"))
