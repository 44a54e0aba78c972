"""Profiling: shapes, missing values, frequencies, distinct counts, key tests, orphan
keys, text lengths and summary statistics.

Each profile covers all requested columns in one pass: wide tables are turned long with
``unpivot`` and aggregated per ``(column, value)`` with map-side partial aggregation, so
nothing is gathered per column into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablecraft.session import stored


def long_values(df: DataFrame, columns: list[str], as_text: bool = True) -> DataFrame:
    """``(column_name, value)`` for every row and listed column; nulls kept."""
    cast = [F.col(c).cast("string").alias(c) for c in columns] if as_text else [F.col(c).cast("double").alias(c) for c in columns]
    return df.select(*cast).unpivot([], columns, "column_name", "value")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls (empty text is not null), any null and percent null."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    lng = wide.unpivot(["_rows"], df.columns, "column_name", "n_null")
    return lng.select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("_rows").alias("n_rows"), "n_null",
        (F.col("n_null") > 0).alias("any_null"),
        F.try_divide(100.0 * F.col("n_null"), F.col("_rows")).alias("null_pct"))


def frequency_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per non-null value of each listed column; text compared exactly."""
    return (long_values(df, columns).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def count_distinct(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct values per column; a null, if present, counts as one value."""
    columns = columns or df.columns
    pairs = long_values(df, columns).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def key_profile(df: DataFrame, key: list[str], candidate: str) -> DataFrame:
    """Rows, distinct keys, surplus rows, repeated keys and uniqueness of a candidate key.

    Nulls group together, so a null key part counts as a value.
    """
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("_n") > 1).alias("repeated_keys"))
    return agg.select(
        F.lit(candidate).alias("candidate"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_keys",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_keys")).cast("bigint").alias("surplus_rows"),
        "repeated_keys", (F.coalesce("n_rows", F.lit(0)) == F.col("n_keys")).alias("is_unique"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, name, Spark type name, whether numeric, and the
    table's row and column counts. Schemas are metadata; only the counts run jobs."""
    spark = next(iter(tables.values())).sparkSession
    schema_rows = []
    counts = None
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields, start=1):
            schema_rows.append((name, i, f.name, f.dataType.simpleString(), isinstance(f.dataType, NumericType), len(df.columns)))
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    shape = spark.createDataFrame(schema_rows, "table_name string, position int, column_name string, data_type string, is_numeric boolean, n_columns int")
    return shape.join(counts, "table_name").select(
        "table_name", "position", "column_name", "data_type", "is_numeric", "n_rows", "n_columns")


def text_lengths(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Distribution of text lengths (in code points) per named expression."""
    wide = df.select(*[F.length(expr).alias(name) for name, expr in columns.items()])
    lng = wide.unpivot([], list(columns), "field_name", "length")
    return lng.where(F.col("length").isNotNull()).groupBy("field_name", "length").agg(F.count(F.lit(1)).alias("n"))


def ranked_values(df: DataFrame, group: list[str], order: list[str], carry: list[str] | None = None) -> DataFrame:
    """Adds ``rank0``, the 0-based position of each row within its group in ascending
    ``order``, without gathering a group into one task.

    One distributed sort on ``(group, order)``, stored once as the ranks need it twice; each partition's per-group counts and
    first ids form a table of at most partitions × groups rows, whose running sums give
    every partition's offset within each group. Meant for few groups (columns, classes):
    that table is broadcast. A hot group simply spans several sorted partitions.
    """
    carry = [c for c in (carry or []) if c not in group and c not in order]
    v = df.select(*group, *order, *carry)
    ordered = v.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order).withColumn("_id", F.monotonically_increasing_id())
    ordered = stored(ordered, "ranks").withColumn("_part", F.shiftright("_id", 33))
    parts = ordered.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_id").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    ranked = ordered.join(F.broadcast(parts.select("_part", *group, "_first", "_offset")), ["_part", *group])
    return ranked.select(*group, *order, *carry, (F.col("_offset") + F.col("_id") - F.col("_first")).alias("rank0"))


def exact_quantiles(long_df: DataFrame, group: list[str], probs: dict[str, float], value: str = "value") -> DataFrame:
    """Quantiles with linear interpolation between order statistics (position
    ``(n - 1) p`` from 0), exact, per group. Only the two values around each position
    are kept after ranking."""
    ranked = ranked_values(long_df.where(F.col(value).isNotNull()), group, [value])
    n = long_df.where(F.col(value).isNotNull()).groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    wants = []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(p)
        wants.append(F.struct(F.lit(name).alias("q"), F.floor(h).cast("bigint").alias("lo"), (h - F.floor(h)).alias("frac")))
    need = n.select(*group, "_n", F.explode(F.array(*wants)).alias("_w")).select(*group, "_w.q", "_w.lo", "_w.frac", "_n")
    # The needed positions per group are few (two per quantile), so they join by broadcast.
    pts = need.select(*group, "q", F.col("lo").alias("rank0")).unionByName(
        need.select(*group, "q", F.least(F.col("lo") + 1, F.col("_n") - 1).alias("rank0")))
    vals = ranked.join(F.broadcast(pts.distinct()), [*group, "rank0"])
    lo_v = vals.select(*group, "q", "rank0", F.col(value).alias("_v"))
    j = need.join(lo_v.withColumnRenamed("rank0", "lo").withColumnRenamed("_v", "v_lo"), [*group, "q", "lo"])
    j = j.withColumn("hi", F.least(F.col("lo") + 1, F.col("_n") - 1))
    j = j.join(lo_v.withColumnRenamed("rank0", "hi").withColumnRenamed("_v", "v_hi"), [*group, "q", "hi"])
    qv = F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))
    return j.groupBy(*group).pivot("q", list(probs)).agg(F.first(qv))


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = ["column_name", "n", "n_null", "min", "q1", "median", "mean", "q3", "max"]


def _moments(lng: DataFrame) -> DataFrame:
    return lng.groupBy("column_name").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"))


def summary_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Min, interpolated quartiles, mean and max per numeric column, exact."""
    lng = long_values(df, columns, as_text=False)
    q = exact_quantiles(lng, ["column_name"], QUARTILES)
    return _moments(lng).join(q, "column_name", "left").select(*SUMMARY_COLUMNS)


def summary_stats_approx(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Like :func:`summary_stats`, with quartiles from a mergeable sketch: each is a value
    of the column whose rank is within ``n / accuracy`` of the exact rank."""
    lng = long_values(df, columns, as_text=False)
    pq = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    mom = lng.groupBy("column_name").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"), pq.alias("_q"))
    return mom.select("column_name", "n", "n_null", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      "mean", F.col("_q")[2].alias("q3"), "max")


def head_rows(df: DataFrame, order: str, n: int = 6) -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank (a top-k, not a sort)."""
    top = df.orderBy(order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(order)).cast("int").alias("rank"), *df.columns)


def filter_loss(df: DataFrame, keep: Column) -> DataFrame:
    """Rows before and after a filter, and the percentage removed, in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(keep).alias("rows_after"))
    return agg.select("rows_before", "rows_after",
                      F.try_divide(100.0 * (F.col("rows_before") - F.col("rows_after")), F.col("rows_before")).alias("removed_pct"))


def orphans(children: DataFrame, parents: DataFrame, key: list[str]) -> DataFrame:
    """Distinct child keys without a parent, with the number of child rows of each."""
    counts = children.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(parents.select(*key).distinct(), key, "left_anti")


def keys_contained(children: DataFrame, parents: DataFrame, key: list[str]) -> DataFrame:
    """Child and parent key-set sizes, child keys missing from the parents, and whether
    none are: one outer join of the two distinct key sets and one aggregate."""
    ck = children.select(*key).distinct().withColumn("_c", F.lit(True))
    pk = parents.select(*key).distinct().withColumn("_p", F.lit(True))
    both = ck.join(pk, key, "full_outer")
    agg = both.agg(
        F.count_if(F.col("_c").isNotNull()).alias("child_keys"),
        F.count_if(F.col("_p").isNotNull()).alias("parent_keys"),
        F.count_if(F.col("_c").isNotNull() & F.col("_p").isNull()).alias("missing_keys"))
    return agg.withColumn("contained", F.col("missing_keys") == 0)
