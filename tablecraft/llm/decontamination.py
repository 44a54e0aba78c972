"""Finds benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.tables import broadcast_if_few, staged
from tablecraft.llm.words import plain_words, word_runs
from tablecraft.session import read_table

#: Words in a shingle, and the share of an item's shingles that a leaking document holds.
SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def benchmark_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, shingle_words: int = SHINGLE_WORDS,
                    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of documents and items whose shingles the document holds to at least ``containment``.

    Items are partitioned by size into classes of doubling shingle counts. Each keeps its
    smallest shingle hashes as a MinHash sketch, as many as its class needs: a document that
    holds the wanted share of an item misses too few shingles to miss them all, so the search
    loses nothing, however long the document is. Documents that hold a sketch hash are
    candidates, and these are verified by counting the item's shingles in them exactly.

    Returns ``<key>, <item_key>, containment``, one row per pair. Null texts and items with
    fewer words than a shingle leak nowhere; rows that share a key are judged as one document
    or item; rows with null keys are left out.
    """
    item = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).alias("item"), plain_words(F.col(item_text)).alias("words"))
    shingles = word_runs(item, "words", shingle_words, ["item"]).select("item", "run").distinct()
    sized = shingles.withColumn("n", F.count("*").over(Window.partitionBy("item")))
    sized = sized.withColumn("largest", F.least(F.lit(2) * F.pow(2, F.floor(F.log2("n"))) - 1, F.lit(2.0 ** 31)))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("run"))
    sketched = staged(sized.withColumn("in_sketch", rank <= F.floor((1 - containment) * F.col("largest") + 1e-9) + 1), "decontamination")

    words = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), plain_words(F.col(text)).alias("words"))
    sketch = broadcast_if_few(sketched.where("in_sketch").select("item", "run"))
    candidates = staged(word_runs(words, "words", shingle_words, ["doc"]).join(sketch, "run").select("doc", "item").distinct(), "decontamination")
    suspects = broadcast_if_few(candidates.select("doc").distinct())
    held = (word_runs(words.join(suspects, "doc", "left_semi"), "words", shingle_words, ["doc"])
            .join(broadcast_if_few(sketched.select("item", "run", "n")), "run").select("doc", "item", "run", "n").distinct())
    pairs = held.groupBy("doc", "item").agg((F.count("*") / F.first("n")).alias("containment")).where(F.col("containment") >= containment)
    return pairs.join(candidates, ["doc", "item"], "left_semi").select(F.col("doc").alias(key), F.col("item").alias(item_key), "containment")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it leaks."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
