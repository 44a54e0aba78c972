"""Quality rules: fixed limits, then robust multivariate outliers per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.tables import broadcast_if_few, staged
from tablecraft.session import read_table

#: Transformed statistics and the spread each one has at least, so that a statistic that is
#: the same in most documents (no symbols, no repeated lines) gives finite distances.
STATISTICS = {
    "ln(n_words + 1)": 1.0,
    "ln((word_chars + 1) / (n_words + 1))": 0.08,
    "ln(1 + 20 * n_symbols / (word_chars + 1))": 0.1,
    "ln(1 + n_dup_lines)": 0.7,
    "sqrt(n_repeat_words / (n_words + 1))": 0.25,
}
#: Share of each group that the covariance with the smallest determinant describes.
CORE_SHARE = 0.75
CONCENTRATION_STEPS = 3
#: Groups with fewer documents give no estimate and reject nothing.
SMALLEST_GROUP = 50
#: Median of a chi-square with five degrees of freedom: distances are scaled down to it where they are larger. One in a million normal rows lies beyond the cut.
CHI_SQUARE_MEDIAN = 4.351
CHI_SQUARE_CUT = 35.9


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of every whole text.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines that hold a word
    and equal an earlier line. ``n_repeat_words`` counts words inside three-word windows that
    occur at least twice. A null text has no words.

    Repeated windows are found by sorting: each window is one long of hash bits above and its
    position below, so equal windows become neighbours. The position takes as many bits as
    the text's word count needs.
    """
    space = r"[\x20\x09-\x0D]+"
    base = docs.withColumn("_t", F.coalesce(F.col(text), F.lit("")))
    base = base.withColumn("_w", F.array_remove(F.split("_t", space), "")).withColumn("_lines", F.filter(F.split("_t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    base = base.withColumns({
        "n_words": F.size("_w").cast("long"), "word_chars": F.length(F.array_join("_w", "")).cast("long"),
        "n_symbols": (F.length("_t") - F.length(F.regexp_replace("_t", r"[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_low": F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(F.size("_w") + 1)).cast("int")) - 1,
    })
    w, low = F.col("_w"), F.col("_low")
    window = lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))
    base = base.withColumn("_grams", F.when(F.size("_w") >= 4, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("_w") - 3), window))))
    g = F.col("_grams")
    same = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(F.bitwise_not(low)) == 0, F.lit(False))
    base = base.withColumn("_places", F.sort_array(F.transform(F.filter(g, lambda x, i: same(x, F.get(g, i - 1)) | same(x, F.get(g, i + 1))), lambda x: x.bitwiseAND(low))))
    covered = F.aggregate("_places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                          lambda s, p: F.struct((s["n"] + p + 3 - F.greatest(p, s["end"])).alias("n"), (p + 3).alias("end")), lambda s: s["n"])
    return base.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_t", "_w", "_lines", "_low", "_grams", "_places")


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of ``x0..`` from centre ``m0..`` under the Cholesky factor ``l<i>_<j>``."""
    solved: list[Column] = []
    for i in range(p):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _with_factor(estimates: DataFrame, p: int) -> DataFrame:
    """Replaces covariances ``c<i>_<j>`` by their Cholesky factor, column by column."""
    for j in range(p):
        square = F.col(f"c{j}_{j}")
        for k in range(j):
            square = square - F.col(f"l{j}_{k}") * F.col(f"l{j}_{k}")
        estimates = estimates.withColumn(f"l{j}_{j}", F.sqrt(F.greatest(square, F.lit(1e-12))))
        for i in range(j + 1, p):
            rest = F.col(f"c{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            estimates = estimates.withColumn(f"l{i}_{j}", rest / F.col(f"l{j}_{j}"))
    return estimates.drop(*[f"c{i}_{j}" for i in range(p) for j in range(i + 1)])


def robust_distances(rows: DataFrame, group: list[str], floors: list[float], fit_on: Column) -> DataFrame:
    """Adds ``distance``: squared robust Mahalanobis distance of ``x0..`` within each group.

    Minimum covariance determinant by concentration: starting from medians and quartiles,
    each step keeps the ``CORE_SHARE`` of rows nearest to the current estimate and takes
    their mean and covariance, which never raises the determinant. Estimates use only rows
    where ``fit_on`` holds. All of a group's rows count; aggregates are combined in the tasks
    first, so a group holding most rows is no bottleneck. The core's edge comes from a
    quantile sketch. Distance is null in groups below ``SMALLEST_GROUP`` rows.
    """
    p, fitted = len(floors), rows.where(fit_on)
    quartiles = fitted.groupBy(*group).agg(F.count("*").alias("n"), *[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(p)]).where(F.col("n") >= SMALLEST_GROUP)
    start = quartiles.select(*group, *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(p)], *[
        (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + floors[i] ** 2 if i == j else F.lit(0.0)).alias(f"c{i}_{j}") for i in range(p) for j in range(i + 1)])
    estimate = broadcast_if_few(staged(_with_factor(start, p), "quality"))
    for _ in range(CONCENTRATION_STEPS):
        near = fitted.join(estimate, group).withColumn("distance", _distance(p)).select(*group, *[f"x{i}" for i in range(p)], "distance")
        edge = broadcast_if_few(staged(near.groupBy(*group).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("edge")), "quality"))
        core = near.join(edge, group).where("distance <= edge").groupBy(*group)
        moments = core.agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(p)], *[(F.covar_pop(f"x{i}", f"x{j}") + (floors[i] ** 2 if i == j else 0.0)).alias(f"c{i}_{j}") for i in range(p) for j in range(i + 1)])
        estimate = broadcast_if_few(staged(_with_factor(moments, p), "quality"))
    middle = fitted.join(estimate, group).groupBy(*group).agg(F.percentile_approx(_distance(p), 0.5, 1000).alias("middle"))
    scaled = broadcast_if_few(staged(middle, "quality"))
    return (rows.join(estimate, group, "left").join(scaled, group, "left")
            .withColumn("distance", _distance(p) * CHI_SQUARE_MEDIAN / F.greatest("middle", F.lit(CHI_SQUARE_MEDIAN))).select(*rows.columns, "distance"))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``<key>, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, distance``. A document fails the fixed limits with fewer than 50 words
    or more than half its words in repeated windows. Of the others, those whose statistics
    lie too far from the robust centre of their language and source are rejected. A
    language's sources with fewer than ``SMALLEST_GROUP`` such documents form one group. Null
    languages or sources form groups of their own.
    """
    plain = docs.select(F.col(key).alias("key"), F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source"), F.col(text).alias("text"))
    counted = text_statistics(plain).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = staged(counted.withColumn("base_failed", failed).withColumns({f"x{i}": F.expr(statistic) for i, statistic in enumerate(STATISTICS)}), "quality")
    sizes = rows.where(~F.col("base_failed")).groupBy("lang", "source").count()
    small = broadcast_if_few(staged(sizes.where(F.col("count") < SMALLEST_GROUP).select("lang", "source", F.lit(True).alias("small")), "quality"))
    rows = rows.join(small, ["lang", "source"], "left").withColumn("source", F.when(F.col("small"), None).otherwise(F.col("source")))
    rows = rows.withColumn("source", F.coalesce("source", F.lit("\0few documents"))).drop("small")
    far = robust_distances(rows, ["lang", "source"], list(STATISTICS.values()), ~F.col("base_failed"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CHI_SQUARE_CUT)
    return far.select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")


def judge_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"))
