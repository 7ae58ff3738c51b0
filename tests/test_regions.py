import hashlib

import numpy as np
import pytest


def test_ids_are_consecutive_across_many_partitions(spark):
    from pyspark.sql import functions as F

    from ratelens.operators.relational import sequential_ids

    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("f"), (F.col("id") * 13 % 5000).alias("n")
    ).repartition(11)
    got = sequential_ids(df, [F.col("f"), F.col("n")], "id").orderBy("id").collect()
    assert [r.id for r in got] == list(range(5000))
    assert [(r.f, r.n) for r in got] == sorted((r.f, r.n) for r in got)


def test_tiny_rules(spark):
    from ratelens.operators import patterns

    # Baskets abc, ab, ac, a, bc with support 0.4.
    rows = [(["a", "b", "c"],), (["a", "b"],), (["a", "c"],), (["a"],), (["b", "c"],)]
    b = spark.createDataFrame(rows, "items array<string>")
    model = patterns.fit_fpgrowth(b, "items", 0.4, 0.5)
    assert patterns.frequent_itemsets(model).count() == 6
    assert patterns.association_rules(model).count() == 6
    assert patterns.association_rules(patterns.fit_fpgrowth(b, "items", 0.4, 0.6)).count() == 4
    n = spark.range(1).selectExpr("5L AS n")
    ri = patterns.rule_interest(patterns.association_rules(model), patterns.frequent_itemsets(model), n)
    ab = ri.where("antecedent = array('a') AND consequent = 'b'").collect()[0]
    assert ab.signed_interest == pytest.approx(-0.1)
    assert patterns.min_count(30, 0.1) == 3


def _numpy_kmeans(sf_dir, k, seed):
    import duckdb

    c = duckdb.connect()
    lines = [r[0] for r in c.execute(f"select value from '{sf_dir}/plant_lines.parquet'").fetchall()]
    codes = sorted(r[0] for r in c.execute(f"select code from '{sf_dir}/region_codes.parquet'").fetchall())
    plants = sorted({v.split(",")[0] for v in lines})
    pi = {p: i for i, p in enumerate(plants)}
    ci = {cd: i for i, cd in enumerate(codes)}
    x = np.zeros((len(codes), len(plants)))
    for v in lines:
        parts = v.split(",")
        for r in parts[1:]:
            r = r.strip().lower()
            if r in ci:
                x[ci[r], pi[parts[0]]] = 1
    seeds = sorted(codes, key=lambda cd: (int(hashlib.md5(f"{seed}:{cd}".encode()).hexdigest()[:8], 16), cd))[:k]
    labels = sorted(seeds)
    cent = {l: x[ci[l]].copy() for l in labels}
    assign = None
    for _ in range(100):
        new = [min((float(((x[i] - cent[l]) ** 2).sum()), l) for l in labels)[1] for i in range(len(codes))]
        if new == assign:
            break
        assign = new
        for l in labels:
            members = [i for i in range(len(codes)) if assign[i] == l]
            if members:
                cent[l] = x[members].mean(axis=0)
    return dict(zip(codes, assign))
