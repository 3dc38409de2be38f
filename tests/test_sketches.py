"""Bounded-memory estimates, checked against exact answers within their stated errors."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from termspark.functions import tags
from termspark.plans import sketches


def test_distinct_estimate_within_bound(spark, sf_mid):
    est = {(r["corpus"], r["n"]): r["distinct_terms"] for r in sketches.approx_distinct_terms(spark, sf_mid).collect()}
    rows = spark.read.parquet(os.path.join(sf_mid, "ngram_rows.parquet"))
    exact = {(r["corpus"], r["n"]): r["c"] for r in rows.groupBy("corpus", "n").agg(F.count_distinct("term").alias("c")).collect()}
    assert est.keys() == exact.keys()
    for key, value in exact.items():
        if value <= 1000:
            assert est[key] == value
        assert abs(est[key] - value) <= 0.05 * value


def test_large_distinct_estimate(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 150_000).cast("string").alias("term"), F.lit("c").alias("corpus"), F.lit(1).alias("n"))
    est = df.groupBy("corpus", "n").agg(F.theta_sketch_estimate(F.theta_sketch_agg("term", sketches.THETA_LG_K)).alias("e")).first()["e"]
    assert abs(est - 150_000) <= 0.05 * 150_000


def test_small_groups_are_exact(spark):
    df = spark.range(0, 20_000).select(
        (F.col("id") % 997).cast("string").alias("term"), (F.col("id") % 20).cast("string").alias("corpus")
    )
    sizes = df.groupBy("corpus").agg(F.theta_sketch_estimate(F.theta_sketch_agg("term", sketches.THETA_LG_K)).alias("e"))
    exact = df.groupBy("corpus").agg(F.count_distinct("term").alias("x"))
    assert sizes.join(exact, "corpus").where("e <> x").count() == 0


def test_quantile_positions_within_bound(spark, sf_mid):
    got = {(r["corpus"], r["n"]): r for r in sketches.approx_frequency_quantiles(spark, sf_mid).collect()}
    values = defaultdict(list)
    for r in spark.read.parquet(os.path.join(sf_mid, "ngram_rows.parquet")).select("corpus", "n", "term_frequency").collect():
        values[(r["corpus"], r["n"])].append(r["term_frequency"])
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[key][col]
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (key, col)
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions), (key, col, v)


def test_heavy_hitters_guarantees(spark):
    rng = np.random.default_rng(1)
    # Zipf-like weights over many terms; one term holds a third of all weight.
    terms = [f"w{i}" for i in rng.zipf(1.3, 60_000) % 20_000]
    rows = [("c", t, int(w)) for t, w in zip(terms, rng.integers(1, 5, len(terms)))] + [("c", "hot", 70_000)]
    df = spark.createDataFrame(rows, "corpus string, term string, weight bigint").repartition(6)
    got = {r["term"]: r["total"] for r in sketches.heavy_hitters(df, counters=500, report_share=0.01).collect()}
    exact = Counter()
    for _, t, w in rows:
        exact[t] += w
    total = sum(exact.values())
    err = total / 501
    for t, w in exact.items():
        if w >= 0.01 * total:
            assert t in got
    for t, est in got.items():
        assert exact[t] - err <= est <= exact[t]
        assert exact[t] >= 0.01 * total - 2 * err


def test_heavy_terms_job_bounds(spark, sf_mid):
    got = {(r["corpus"], r["term"]): r["total"] for r in sketches.approx_heavy_terms(spark, sf_mid).collect()}
    words = spark.read.parquet(os.path.join(sf_mid, "ngram_rows.parquet")).where("n = 1").where(tags.untagged(F.col("tokens")))
    exact = {(r["corpus"], r["term"]): r["t"] for r in words.groupBy("corpus", "term").agg(F.sum("term_frequency").alias("t")).collect()}
    totals = Counter()
    for (c, _), v in exact.items():
        totals[c] += v
    for key, value in exact.items():
        if value >= 0.002 * totals[key[0]]:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.0005 * totals[key[0]]
        assert abs(est - exact[key]) <= 0.0005 * totals[key[0]]


def test_the_empty_term_counts(spark, tmp_path):
    rows = spark.createDataFrame([("c", 1, t) for t in ("a", "", "b", "")], "corpus string, n int, term string")
    rows.write.parquet(f"{tmp_path}/ngram_rows.parquet")
    assert sketches.approx_distinct_terms(spark, str(tmp_path)).first()["distinct_terms"] == 3


def test_heavy_hitters_read_their_input_once(spark, tmp_path):
    spark.createDataFrame([("c", "a", 5), ("c", "", 3)], "corpus string, term string, weight long").write.parquet(f"{tmp_path}/w")
    found = sketches.heavy_hitters(spark.read.parquet(f"{tmp_path}/w"), counters=10, report_share=0.3)
    assert {(r["term"], r["total"]) for r in found.collect()} == {("a", 5), ("", 3)}
    assert f"{tmp_path}/w" not in found._jdf.queryExecution().executedPlan().toString()
