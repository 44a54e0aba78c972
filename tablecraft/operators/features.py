"""Feature screening over labelled samples: class labels, near-zero variance, correlation,
a reproducible stratified split, standardization, histograms and kernel densities.

Wide work is one aggregate over all columns (correlations, moments); per-value work is
pre-aggregated to ``(column, value, count)`` before anything else, so repeated
measurements cost a counter, not a row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.profile import exact_quantiles, long_values, ranked_values


def encode_label(samples: DataFrame, label_col: str = "quality", prefix: str = "X") -> DataFrame:
    """``label`` is the prefix and the number (6 becomes ``X6``); ``label_index`` is its
    0-based position among the distinct labels sorted as text."""
    labelled = samples.withColumn("label", F.concat(F.lit(prefix), F.col(label_col).cast("string")))
    classes = labelled.select("label").distinct()
    # The class list holds one row per distinct label, so it is numbered in one task and broadcast.
    idx = classes.withColumn("label_index", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))
    return labelled.join(F.broadcast(idx), "label")


def near_zero_variance(samples: DataFrame, columns: list[str], freq_cut: float = 19.0, unique_cut: float = 10.0) -> DataFrame:
    """Per column: ratio of the two commonest value counts, percent distinct values, and
    the zero-variance and near-zero-variance flags. Nulls are ignored."""
    counts = (long_values(samples, columns, as_text=False).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c")))
    top = counts.groupBy("column_name").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
        F.max("c").alias("c1"), F.max_by("value", "c").alias("v1"))
    second = (counts.join(top.select("column_name", "v1"), "column_name")
              .where(F.col("value") != F.col("v1")).groupBy("column_name").agg(F.max("c").alias("c2")))
    j = top.join(second, "column_name", "left")
    ratio = F.when(F.col("n_distinct") <= 1, F.lit(0.0)).otherwise(F.col("c1") / F.col("c2"))
    pct = 100.0 * F.col("n_distinct") / F.col("n")
    out = j.select("column_name", ratio.alias("freq_ratio"), pct.alias("percent_unique"), (F.col("n_distinct") == 1).alias("zero_var"))
    nzv = F.col("zero_var") | ((F.col("freq_ratio") > freq_cut) & (F.col("percent_unique") <= unique_cut))
    return out.withColumn("nzv", nzv)


def correlation_matrix(samples: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of every ordered feature pair, diagonal included, over rows
    where both are present; null with fewer than two such rows or a constant column.

    Each batch of rows gives one row per unordered pair: how many rows have both values,
    their extremes and means, and the sums of squares and products around the means. These
    merge in any order, so all pairs come from one pass.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]

    def moments(batches):
        left, right = np.triu_indices(len(features))
        for batch in batches:
            x = batch.to_numpy(np.float64)
            held = (~np.isnan(x)).astype(np.float64)
            both = [held * held[:, [b]] > 0 for b in range(len(features))]
            low = np.stack([np.where(rows, x, np.inf).min(axis=0, initial=np.inf) for rows in both], axis=1)
            high = np.stack([np.where(rows, x, -np.inf).max(axis=0, initial=-np.inf) for rows in both], axis=1)
            x = np.nan_to_num(x)
            n = held.T @ held
            around = x.sum(axis=0) / np.maximum(held.sum(axis=0), 1)
            x = (x - around) * held  # near zero, so that the sums below lose no digits
            sums, squares, products = x.T @ held, (x * x).T @ held, x.T @ x
            share = 1 / np.maximum(n, 1)
            yield pd.DataFrame({"pair": np.arange(len(left), dtype=np.int32), "n": n[left, right].astype(np.int64),
                                "x": (around[:, None] + sums * share)[left, right], "y": (around[:, None] + sums * share)[right, left],
                                "xx": (squares - sums * sums * share)[left, right], "yy": (squares - sums * sums * share)[right, left], "xy": (products - sums * sums.T * share)[left, right],
                                "x_low": low[left, right], "x_high": high[left, right], "y_low": low[right, left], "y_high": high[right, left]})

    parts = samples.select(*[F.col(f).cast("double") for f in features]).mapInPandas(moments, "pair int, n long, x double, y double, xx double, yy double, xy double, x_low double, x_high double, y_low double, y_high double").where("n > 0")
    n, weighted = F.sum("n"), lambda c: F.sum(F.col("n") * F.col(c))
    spread = lambda own, a, b: F.sum(own) + F.sum(F.col("n") * F.col(a) * F.col(b)) - weighted(a) * weighted(b) / n
    agg = parts.groupBy("pair").agg(n.alias("n_pairs"), spread("xx", "x", "x").alias("xx"), spread("yy", "y", "y").alias("yy"), spread("xy", "x", "y").alias("cov"),
                                    ((F.min("x_low") < F.max("x_high")) & (F.min("y_low") < F.max("y_high"))).alias("varying"))
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    agg = agg.withColumn("_p", F.element_at(names, F.col("pair") + 1))
    r = F.when((F.col("n_pairs") >= 2) & F.col("varying"),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cov") / (F.sqrt("xx") * F.sqrt("yy")))))
    r = F.when(F.col("_p.a") == F.col("_p.b"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    one = agg.select(F.col("_p.a").alias("feature_a"), F.col("_p.b").alias("feature_b"), r.alias("r"), "n_pairs")
    mirror = one.where(F.col("feature_a") != F.col("feature_b")).select(
        F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"), "r", "n_pairs")
    return one.unionByName(mirror)


def high_correlation_pairs(corr: DataFrame, features: list[str], cutoff: float = 0.9) -> DataFrame:
    """Upper-triangle pairs (in column order) with ``abs(r) > cutoff``."""
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    return corr.where((order[F.col("feature_a")] < order[F.col("feature_b")]) & (F.abs("r") > cutoff)).select("feature_a", "feature_b", "r")


def stratified_split(samples: DataFrame, label_col: str = "quality", id_col: str = "sample_id",
                     train_fraction: float = 0.75, seed: int = 2510) -> DataFrame:
    """Puts ``ceil(train_fraction * n)`` rows of each class in ``train``, the rest in
    ``validation``. Rows are ordered within their class by a seeded hash of the id, so the
    split is the same on every run and for any partitioning, and a large class is ranked
    across many tasks rather than in one window."""
    keyed = samples.select(id_col, label_col, F.xxhash64(F.lit(seed), F.col(id_col)).alias("_h"))
    ranked = ranked_values(keyed, [label_col], ["_h", id_col])
    n = samples.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    cut = F.ceil(F.col("_n") * F.lit(train_fraction))
    # One row per class, so the class sizes are broadcast to the ranked rows.
    j = ranked.join(F.broadcast(n), label_col)
    return j.select(id_col, label_col, F.when(F.col("rank0") < cut, "train").otherwise("validation").alias("split"))


def standardize(samples: DataFrame, split: DataFrame, features: list[str], id_col: str = "sample_id") -> DataFrame:
    """``z = (value - mean) / sd`` with the training rows' mean and sample deviation;
    null when the value is null or the deviation is 0. One row per sample and feature."""
    lng = samples.select(id_col, *features).unpivot([id_col], features, "feature", "value")
    train_ids = split.where(F.col("split") == "train").select(id_col)
    stats = lng.join(train_ids, id_col, "left_semi").groupBy("feature").agg(
        F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"))
    # One row per feature, broadcast to every sample.
    j = lng.join(F.broadcast(stats), "feature")
    z = F.when(F.col("value").isNotNull() & (F.col("_sd") != 0), (F.col("value") - F.col("_mean")) / F.col("_sd"))
    return j.select(id_col, "feature", "value", z.alias("z"))


def sturges_histogram(samples: DataFrame, columns: list[str]) -> DataFrame:
    """Equal-width bins per column, ``ceil(log2(n) + 1)`` of them, closed on the right
    (the first also holds the minimum); a constant column has one bin. Empty bins kept."""
    counts = (long_values(samples, columns, as_text=False).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c")))
    stats = counts.groupBy("column_name").agg(F.sum("c").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    k = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.ceil(F.log2(F.col("n")) + 1)).cast("int")
    stats = stats.withColumn("k", k).withColumn("w", (F.col("hi") - F.col("lo")) / F.col("k"))

    def edge(i):
        return F.col("lo") + i * F.col("w")

    j = counts.join(F.broadcast(stats), "column_name")
    guess = F.greatest(F.lit(1), F.least(F.col("k"), F.ceil((F.col("value") - F.col("lo")) / F.col("w")).cast("int")))
    j = j.withColumn("b", F.when(F.col("w") == 0, F.lit(1)).otherwise(guess))
    # Settle values that land on an edge by rounding: the bin must satisfy lower < x <= upper.
    b = F.col("b")
    b = F.when((b > 1) & (F.col("value") <= edge(b - 1)), b - 1).when((b < F.col("k")) & (F.col("value") > edge(b)), b + 1).otherwise(b)
    binned = j.withColumn("bin_no", b).groupBy("column_name", "bin_no").agg(F.sum("c").alias("n"))
    spine = stats.select("column_name", "lo", "hi", "w", "k", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin_no"))
    out = spine.join(binned, ["column_name", "bin_no"], "left")
    lower = F.when(F.col("bin_no") == 1, F.col("lo")).otherwise(edge(F.col("bin_no") - 1))
    upper = F.when(F.col("bin_no") == F.col("k"), F.col("hi")).otherwise(edge(F.col("bin_no")))
    return out.select("column_name", F.col("bin_no").cast("int"), lower.alias("lower"), upper.alias("upper"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


GRID_POINTS = 512


def group_density(samples: DataFrame, group: str, value: str, id_col: str = "sample_id", points: int = GRID_POINTS) -> DataFrame:
    """Per group: mean, a rule-of-thumb bandwidth and a Gaussian kernel density on an
    evenly spaced grid from ``min - 3 bw`` to ``max + 3 bw``.

    Values are first counted per distinct value; each distinct value then meets the
    group's grid (a fixed number of points), so the work is distinct values × points,
    however many rows repeat a value.
    """
    x = samples.where(F.col(value).isNotNull()).select(group, id_col, F.col(value).alias("x"))
    mom = x.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"),
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.min_by("x", id_col).alias("x1"))
    q = exact_quantiles(x.withColumnRenamed("x", "value"), [group], {"q1": 0.25, "q3": 0.75})
    p = mom.where(F.col("n") >= 2).join(q, group)
    iqr = (F.col("q3") - F.col("q1")) / 1.34
    base = F.least(F.col("sd"), iqr)
    base = (F.when(base > 0, base).when(F.col("sd") > 0, F.col("sd")).when(iqr > 0, iqr)
            .when(F.abs("x1") > 0, F.abs("x1")).otherwise(F.lit(1.0)))
    p = p.withColumn("bw", 0.9 * base * F.pow(F.col("n"), F.lit(-0.2)))
    p = p.withColumn("g0", F.col("lo") - 3 * F.col("bw")).withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("bw")) / (points - 1))
    counts = x.groupBy(group, "x").agg(F.count(F.lit(1)).alias("c"))
    # One parameter row per group, broadcast to the distinct values.
    j = counts.join(F.broadcast(p.select(group, "n", "bw", "g0", "step")), group)
    j = j.select(group, "x", "c", "n", "bw", "g0", "step", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point_no"))
    g = F.col("g0") + (F.col("point_no") - 1) * F.col("step")
    u = (g - F.col("x")) / F.col("bw")
    kern = F.col("c") * F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    dens = j.groupBy(group, "point_no").agg(F.sum(kern).alias("_k"))
    out = dens.join(F.broadcast(p.select(group, "n", "mean", "bw", "g0", "step")), group)
    return out.select(
        F.col(group), F.col("point_no").cast("int"), (F.col("g0") + (F.col("point_no") - 1) * F.col("step")).alias(value),
        (F.col("_k") / (F.col("n") * F.col("bw"))).alias("density"), F.col("mean").alias(f"mean_{value}"), "bw")
