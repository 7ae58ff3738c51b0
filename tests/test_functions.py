"""Column helpers: seeded draws agree with a plain md5, strict parsing, broadcast checks."""

import hashlib

from pyspark.sql import functions as F

from ratelens.functions.hashing import seeded_bucket, seeded_hash
from ratelens.functions.text import parse_decimal, parse_integer, split_tags, word_count
from ratelens.operators.relational import fits_broadcast, join_dimension


def test_seeded_hash_is_the_md5_prefix(spark):
    rows = [(0, 0), (1, 2), (7, 384), (2**40, 17), (123456789, 987654321)]
    df = spark.createDataFrame(rows, "u long, i long")
    got = df.select("u", "i", seeded_hash(2000, "u", "i").alias("h"), seeded_bucket(77, "u", "i").alias("b")).collect()
    for r in got:
        assert r.h == int(hashlib.md5(f"2000:{r.u}:{r.i}".encode()).hexdigest()[:8], 16)
        assert r.b == int(hashlib.md5(f"77:{r.u}:{r.i}".encode()).hexdigest()[:8], 16) % 10000


def test_strict_number_parsing(spark):
    texts = ["8.78", " 7 ", "-1.5", ".5", "5.", "Unknown", "", None, "NaN", "1e3", "Infinity", "12A", "3,5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_decimal("t").alias("d"), parse_integer("t").alias("i")).collect()
    assert [r.d for r in got] == [8.78, 7.0, -1.5, 0.5, 5.0] + [None] * 8
    assert [r.i for r in got] == [None, 7] + [None] * 11


def test_tags_and_words(spark):
    df = spark.createDataFrame([("Action,  Drama ,,Comedy", "two  words\tand\nthree"), (None, None), ("Unknown", " ")],
                               "g string, s string")
    got = df.select(split_tags("g", drop=["Unknown"]).alias("tags"), word_count("s").alias("n")).collect()
    assert got[0].tags == ["Action", "Drama", "Comedy"] and got[0].n == 4
    assert got[1].tags is None and got[1].n == 0
    assert got[2].tags == [] and got[2].n == 0


def test_lookup_joins_with_and_without_broadcast(spark):
    facts = spark.range(100).select((F.col("id") % 5).alias("k"), F.col("id").alias("v"))
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(3)], "k long, name string")
    assert fits_broadcast(dim, 3) and not fits_broadcast(dim, 2)
    small = join_dimension(facts, dim, "k", "left", max_rows=10)
    large = join_dimension(facts, dim, "k", "left", max_rows=1)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert sorted(small.collect()) == sorted(large.collect())
    assert small.where("name IS NULL").count() == 40
