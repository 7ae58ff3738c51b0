"""Streams fed file by file, stopped and restarted, must equal the batch answers."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from ratelens.plans import streams as S
from ratelens.sources.tables import SCHEMAS, read_table
from ratelens.streaming import popularity
from ratelens.streaming import rating_streams as rs
from ratelens.streaming import watch_events as we
from ratelens.streaming.runner import read_batches, table_stream
from tests.oracle import assert_rows, duck


def _land(df, folder, name, parts, key):
    """Write ``df`` as ``parts`` arrival files ordered by ``key`` into ``folder``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(*key)))
    paths = []
    for p in range(1, parts + 1):
        out = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        path = os.path.join(folder, f"{name}-{p:03d}.parquet")
        os.rename(glob.glob(os.path.join(out, "part-*.parquet"))[0], path)
        paths.append(path)
    return paths


def _stage(spark, src, tmp, name, parts, key, first):
    """Land the first ``first`` arrival files now and return a function landing the rest."""
    landing = os.path.join(tmp, "landing")
    staging = os.path.join(tmp, "staging")
    os.makedirs(landing)
    paths = _land(read_table(spark, src, name), staging, name, parts, key)
    for p in paths[:first]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))

    def rest():
        for p in paths[first:]:
            os.rename(p, os.path.join(landing, os.path.basename(p)))

    return landing, rest


def test_title_means_across_batches_and_restart(spark, small_dir, tmp_dir):
    landing, rest = _stage(spark, small_dir, tmp_dir, "anime_ratings", 6, ["loaded_at", "user_id", "anime_id"], 3)
    out = os.path.join(tmp_dir, "out")
    rs.run_title_means(table_stream(spark, landing, "anime_ratings", max_files_per_trigger=1), out)
    rest()
    titles = rs.run_title_means(table_stream(spark, landing, "anime_ratings", max_files_per_trigger=1), out)
    assert len(titles.marks()) == 6
    _, rows = duck(small_dir, S.RATING_STREAM_TITLE_MEANS_SQL)
    assert_rows([tuple(r) for r in rs.title_means(titles).collect()], rows)


def test_daily_counts_across_batches(spark, small_dir, tmp_dir):
    landing, rest = _stage(spark, small_dir, tmp_dir, "watch_events", 8, ["ingest_time", "user_id", "anime_id"], 5)
    out = os.path.join(tmp_dir, "out")
    we.run_daily_counts(table_stream(spark, landing, "watch_events", max_files_per_trigger=2), out)
    rest()
    counts = we.run_daily_counts(table_stream(spark, landing, "watch_events", max_files_per_trigger=1), out)
    final, late = counts.drop("closed"), os.path.join(out, "late_events")
    _, rows = duck(small_dir, S.WATCH_STATUS_DAILY_COUNTS_SQL)
    assert_rows([tuple(r) for r in final.collect()], rows)
    told = spark.read.parquet(os.path.join(out, "closed_days"))
    assert told.count() == told.select("day", "watching_status").distinct().count() == counts.where("closed").count() > 0
    _, distinct = duck(small_dir, "SELECT count(*) FROM (SELECT DISTINCT * FROM watch_events)")
    assert final.groupBy().sum("n_events").collect()[0][0] + spark.read.parquet(late).count() == distinct[0][0]


def test_line_ingest_applies_each_file_once(spark, data_root, tmp_dir):
    src = f"{data_root}/sf0.1"
    lines = read_table(spark, src, "rating_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    assert len(names) > 2
    landing, staging = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "staging")
    os.makedirs(landing)
    arrivals = []
    for i, name in enumerate(names):
        out = os.path.join(staging, f"f{i}")
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(out)
        arrivals.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    for i, p in enumerate(arrivals[:2]):
        os.rename(p, os.path.join(landing, f"rating_lines-{i:03d}.parquet"))
    out = os.path.join(tmp_dir, "out")
    rs.run_line_ingest(table_stream(spark, landing, "rating_lines", max_files_per_trigger=1), out)
    # The first file arrives again under another name, then the remaining files.
    again = os.path.join(tmp_dir, "again")
    spark.read.parquet(os.path.join(landing, "rating_lines-000.parquet")).coalesce(1).write.parquet(again)
    os.rename(glob.glob(os.path.join(again, "part-*.parquet"))[0], os.path.join(landing, "rating_lines-900.parquet"))
    for i, p in enumerate(arrivals[2:], start=2):
        os.rename(p, os.path.join(landing, f"rating_lines-{i:03d}.parquet"))
    path = rs.run_line_ingest(table_stream(spark, landing, "rating_lines", max_files_per_trigger=1), out)
    schema = "file_name string, line_no long, user_id long, movie_id long, rating double, rated_at timestamp"
    got = read_batches(spark, path, schema).select("file_name", "line_no", "user_id", "movie_id", "rating", "rated_at")
    _, rows = duck(src, S.RATING_LINES_STREAM_INGEST_SQL)
    assert_rows([tuple(r) for r in got.collect()], rows)
    bad = read_batches(spark, os.path.join(out, "quarantine"), "file_name string, line_no long, value string, reason string")
    assert got.count() + bad.count() == lines.count()


def test_late_split_keeps_every_row(spark, small_dir, tmp_dir):
    landing, rest = _stage(spark, small_dir, tmp_dir, "anime_ratings", 3, ["loaded_at", "user_id", "anime_id"], 3)
    out = os.path.join(tmp_dir, "out")
    quarantine, main = rs.run_late_quarantine(table_stream(spark, landing, "anime_ratings", max_files_per_trigger=1), out)
    schema = "user_id long, anime_id long, rating double, rated_at timestamp, loaded_at timestamp"
    late = read_batches(spark, quarantine, schema + ", lag_hours double")
    ok = read_batches(spark, main, schema)
    total = spark.read.parquet(f"{small_dir}/anime_ratings.parquet").count()
    assert late.count() + ok.count() == total
    assert late.where("lag_hours <= 168").count() == 0
    assert dict(spark.read.parquet(main).dtypes)["rating"] == "float"
    assert ok.where("(unix_micros(loaded_at) - unix_micros(rated_at)) > 604800000000").count() == 0


def test_dedup_emits_no_copy_twice_across_restart(spark, small_dir, tmp_dir):
    landing, rest = _stage(spark, small_dir, tmp_dir, "watch_events", 4, ["ingest_time", "user_id", "anime_id"], 2)
    out = os.path.join(tmp_dir, "out")
    we.run_event_dedup(table_stream(spark, landing, "watch_events", max_files_per_trigger=1), out)
    # The second arrival file is delivered again under another name after the restart.
    again = os.path.join(tmp_dir, "again")
    spark.read.parquet(os.path.join(landing, "watch_events-002.parquet")).coalesce(1).write.parquet(again)
    os.rename(glob.glob(os.path.join(again, "part-*.parquet"))[0], os.path.join(landing, "watch_events-900.parquet"))
    rest()
    path = we.run_event_dedup(table_stream(spark, landing, "watch_events", max_files_per_trigger=1), out)
    got = read_batches(spark, path, SCHEMAS["watch_events"]).select(SCHEMAS["watch_events"].names)
    _, rows = duck(small_dir, S.WATCH_EVENT_DEDUP_SQL)
    assert got.count() == len(rows)
    assert_rows([tuple(r) for r in got.collect()], rows)


def test_a_commit_writes_only_its_batch_and_deltas_are_merged_in_time(spark, tmp_dir, monkeypatch):
    from ratelens.operators import merge
    from ratelens.sources.deltas import DeltaTable, batch_mark

    monkeypatch.setattr(merge, "MERGE_AFTER", 3)
    table = DeltaTable(spark, os.path.join(tmp_dir, "t"), rs.TITLE_SCHEMA, "anime_id")
    rows = lambda version, ids: spark.createDataFrame([(i, version, version, 1.0) for i in ids], "anime_id long, version long, n_ratings long, rating_sum double")
    for version, ids in enumerate([range(200), [5], [5, 900]]):
        merge.append_latest(table, rows(version, ids), batch_mark(version), rs.latest_titles)
        assert spark.read.parquet(f"{table.path}/deltas").where(F.col("version") == version).count() == len(ids)
    assert table.pending_deltas() == 0 and table.read().count() == 201
    merge.append_latest(table, rows(3, [7]), batch_mark(3), rs.latest_titles)
    found = {r.anime_id: r.version for r in rs.latest_titles(table.read(rs._buckets(table, rows(0, [5, 7])))).collect()}
    assert found[5] == 2 and found[7] == 3 and len(found) < 201


def test_ranges_name_every_line_once(spark):
    places = [("a", i) for i in [*range(1, 9), 12, 13, *range(99_990, 100_011)]] + [("b", 5)]
    found = rs.line_ranges(spark.createDataFrame(places, "file_name string, line_no long")).collect()
    assert sorted((r.file_name, i) for r in found for i in range(r.first, r["last"] + 1)) == sorted(places)
    assert len(found) == 5


def test_popular_titles_across_batches_restart_and_repeated_files(spark, small_dir, tmp_dir):
    landing, rest = _stage(spark, small_dir, tmp_dir, "anime_ratings", 4, ["loaded_at", "user_id", "anime_id"], 2)
    out = os.path.join(tmp_dir, "out")

    def run():
        popularity.run_activity(table_stream(spark, landing, "anime_ratings", max_files_per_trigger=1),
                                table_stream(spark, small_dir, "watch_events"), out)

    run()
    rest()
    read_table(spark, small_dir, "anime_ratings").limit(500).write.parquet(os.path.join(landing, "anime_ratings-again.parquet"))
    run()
    run()  # nothing new
    names = read_table(spark, small_dir, "anime").select(F.col("mal_id").alias("anime_id"), "name")
    got = popularity.popular_titles(popularity.activity(spark, out), names)
    assert_rows([tuple(r) for r in got.collect()], duck(small_dir, S.WEEKLY_POPULAR_TITLES_SQL)[1])
