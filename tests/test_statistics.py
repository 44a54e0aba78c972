"""Exact quantiles, the stratified split, standardization and sketches, against NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tablecraft.operators import features, profile


def _values(spark, n=5000, seed=3):
    rng = np.random.default_rng(seed)
    g = rng.choice(["a", "b", "c"], size=n, p=[0.8, 0.15, 0.05])  # a hot group
    v = np.round(rng.normal(size=n), 2)
    rows = [(int(i), str(gi), float(vi)) for i, (gi, vi) in enumerate(zip(g, v))]
    return spark.createDataFrame(rows, "id bigint, g string, value double").repartition(7), g, v


def test_exact_quantiles_match_numpy(spark):
    df, g, v = _values(spark)
    q = {r["g"]: r for r in profile.exact_quantiles(df, ["g"], {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}
    for grp in "abc":
        x = v[g == grp]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert abs(q[grp][name] - np.quantile(x, p)) < 1e-9


def test_ranks_are_a_permutation_per_group(spark):
    df, g, _ = _values(spark)
    ranked = profile.ranked_values(df, ["g"], ["value", "id"]).groupBy("g").agg(
        F.min("rank0").alias("lo"), F.max("rank0").alias("hi"), F.count_distinct("rank0").alias("d"), F.count("*").alias("n"))
    for r in ranked.collect():
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"]


def test_split_puts_ceil_three_quarters_of_each_class_in_training(spark):
    rows = [(i, q) for i, q in enumerate([5] * 101 + [6] * 40 + [9] * 1)]
    df = spark.createDataFrame(rows, "sample_id bigint, quality int")
    s1 = features.stratified_split(df)
    counts = {r["quality"]: r["n"] for r in s1.where("split = 'train'").groupBy("quality").agg(F.count("*").alias("n")).collect()}
    assert counts == {5: 76, 6: 30, 9: 1}
    again = features.stratified_split(df.repartition(3))
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, again.collect()))


def test_standardized_training_values_have_mean_zero_and_unit_deviation(spark):
    rng = np.random.default_rng(1)
    rows = [(i, 5 + i % 2, float(rng.normal(10, 3)), float(rng.normal())) for i in range(400)]
    df = spark.createDataFrame(rows, "sample_id bigint, quality int, a double, b double")
    split = features.stratified_split(df)
    z = features.standardize(df, split, ["a", "b"]).join(split.where("split='train'"), "sample_id")
    for r in z.groupBy("feature").agg(F.avg("z").alias("m"), F.stddev_samp("z").alias("s")).collect():
        assert abs(r["m"]) < 1e-9 and abs(r["s"] - 1) < 1e-9


def test_sketch_quartiles_are_within_the_rank_error(spark):
    df, _, v = _values(spark)
    got = profile.summary_stats_approx(df, ["value"]).first()
    xs = np.sort(v)
    n = len(xs)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        ranks = np.nonzero(xs == got[name])[0] + 1
        target = int(np.ceil(p * n))
        assert ranks.size and np.min(np.abs(ranks - target)) <= 0.001 * n + 1


def test_correlation_is_symmetric_and_bounded(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=300)
    rows = [(float(x), float(2 * x + rng.normal() * 0.1), 1.0) for x in a]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["feature_a"], x["feature_b"]): x["r"] for x in features.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == r[("b", "a")] and r[("a", "a")] == 1.0 and r[("a", "c")] is None
    assert abs(r[("a", "b")] - np.corrcoef(a, [x[1] for x in rows])[0, 1]) < 1e-9
