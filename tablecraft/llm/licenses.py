"""Finds license notices in texts: fixed phrases and aligned license templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.license_texts import PHRASES, TEMPLATES
from tablecraft.llm.tables import staged
from tablecraft.llm.words import plain_words, stands_at, word_runs
from tablecraft.session import read_table

#: Words in a rolling run, diagonals that insertions and omissions may lie apart, and the
#: share of a template's words that a place must have.
RUN_WORDS = 4
DIAGONAL_GAP = 3
COVERAGE = 0.8


def template_places(docs: DataFrame, templates: list[tuple[str, str]], key: str = "key", words: str = "words") -> DataFrame:
    """Places where a template stands in a text, changed in few words at most.

    Every run of ``RUN_WORDS`` words of every text is joined by its hash to the templates'
    places of that run. A hit votes for the diagonal ``text place - template place``, on which
    all hits of one copy lie. An added or missing word moves the rest of the copy to a
    neighbouring diagonal, so diagonals up to ``DIAGONAL_GAP`` apart are merged. A merged span
    counts if its hits cover at least ``COVERAGE`` of the template's words. Where several
    templates fit the same place, such as two versions of a license, the best one counts.

    Returns ``<key>, label, first_word, coverage``. The templates are a parameter of a few
    hundred words each, so their side is broadcast.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(templates)], "template int, label string, text string")
    sized = table.withColumn("words", plain_words(F.col("text"))).withColumn("size", F.size("words"))
    runs = word_runs(sized, "words", RUN_WORDS, ["template", "label", "size"]).withColumnRenamed("place", "at")
    hits = word_runs(docs, words, RUN_WORDS, [key]).join(F.broadcast(runs), "run")
    votes = hits.groupBy(key, "template", "label", "size", (F.col("place") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("ats"))
    order = Window.partitionBy(key, "template").orderBy("diagonal")
    breaks = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DIAGONAL_GAP, F.lit(True)).cast("int")
    spans = votes.withColumn("break", breaks).withColumn("span", F.sum("break").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy(key, "template", "label", "size", "span").agg(F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"), F.min("diagonal").alias("first_word"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("ats", lambda a: F.sequence(a, a + RUN_WORDS - 1)))))
    places = merged.withColumn("coverage", covered / F.col("size")).where(F.col("coverage") >= COVERAGE)
    beside = Window.partitionBy(key).orderBy("first_word").rangeBetween(-2 * DIAGONAL_GAP, 2 * DIAGONAL_GAP)
    return places.withColumn("best", F.max("coverage").over(beside)).where("coverage = best").select(key, "label", "first_word", "coverage")


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License labels of every document.

    Returns ``<key>, n_words, n_base, first_word, last_word, base_labels, labels, score``:
    the number of places of all phrases, the smallest and largest of them as word numbers
    from 0, their labels, and these together with the templates' labels. The score is 1 with
    a phrase, else the best template coverage, else 0. A null text is an empty one; rows
    that share a key get the template labels of all of them.
    """
    words = F.col("words")
    read = docs.select(F.col(key).alias("key"), plain_words(F.col(text)).alias("words"))
    found = read.select("key", F.size(words).cast("long").alias("n_words"), *[stands_at(words, phrase).alias(f"p{i}") for i, (phrase, _) in enumerate(phrases)])
    places = F.concat(*[F.col(f"p{i}") for i in range(len(phrases))])
    named = F.filter(F.array(*[F.when(F.size(f"p{i}") > 0, label) for i, (_, label) in enumerate(phrases)]), lambda x: x.isNotNull())
    base = found.select("key", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"), named.alias("named"))
    by_template = staged(template_places(read, templates).groupBy("key").agg(F.collect_set("label").alias("more"), F.max("coverage").alias("coverage")), "licenses")
    sorted_labels = lambda a: F.array_join(F.sort_array(F.array_distinct(a)), ",")
    joined = base.join(by_template, "key", "left")
    return joined.select(
        F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word", sorted_labels(F.col("named")).alias("base_labels"),
        sorted_labels(F.concat("named", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("coverage", F.lit(0.0))).alias("score"))


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases, labels and score of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
