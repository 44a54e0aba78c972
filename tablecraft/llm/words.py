"""Plain words and hashed word runs of whole texts, as DataFrame operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII but letters and digits; all other characters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The lower-cased words of a text in order; none for a null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_runs(table: DataFrame, words: str, k: int, kept: list[str]) -> DataFrame:
    """One row ``<kept>, place, run`` for each run of ``k`` consecutive words: its first word's place and a 64-bit hash.

    Rows with fewer than ``k`` words give none.
    """
    w, i = F.col(words), F.col("place")
    placed = table.where(F.size(w) >= k).select(*kept, words, F.explode(F.sequence(F.lit(0), F.size(w) - k)).alias("place"))
    return placed.select(*kept, "place", F.xxhash64(*[w[i + n] for n in range(k)]).alias("run"))


def stands_at(words: Column, phrase: str) -> Column:
    """The places at which the words of ``phrase`` stand consecutively."""
    parts = phrase.split()
    spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    here = lambda i: reduce(Column.__and__, [F.get(words, i + n) == p for n, p in enumerate(parts)])
    return F.when(spaced.contains(f" {phrase} "), F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), here)).otherwise(F.array().cast("array<int>"))
