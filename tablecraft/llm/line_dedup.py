"""Removes lines that repeat, exactly or with small changes, across all documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.tables import broadcast_if_few, staged
from tablecraft.session import read_table

#: Edits that near-equal lines of any length may differ by, and characters a line needs to be compared by edits.
MAX_EDITS = 2
MIN_CHARS = 40
#: Longer lines may differ by one edit for so many characters.
CHARS_PER_EDIT = 10
#: Words in a run, neighbouring runs of which one is kept, and the words from which a line keeps only those.
RUN_WORDS = 3
RUN_WINDOW = 4
MANY_WORDS = 20
#: Share of a line's runs that an earlier line must have for their texts to be compared.
SHARED_RUNS = 0.1
#: What a shorter line must hold to go when it repeats exactly: three words, or six characters in a script without spaces between words.
WORDY = r"(?:[\p{L}\p{N}]\S*\s[^\p{L}\p{N}]*){2}[\p{L}\p{N}]|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{6}"

#: What may stand before and behind a line without making it another one.
WHITE_SPACE = " \t\r\f\v\u00a0"


def _substrings(max_edits: int) -> Column:
    """Which substrings of a line meet: rows of ``part, less, shift``.

    A line of length n is cut into ``max_edits + 1`` equal segments. A line within
    ``max_edits`` edits keeps one segment unchanged, shifted by no more edits than stand
    before or behind it. So for each partner that is ``less`` characters shorter, or as long,
    a line probes each of the partner's segments only at those shifts. Its own segments, with
    neither, are what others find.
    """
    out = []
    for part in range(max_edits + 1):
        for less in range(max_edits + 1):
            for shift in range(-part, part + 1):
                behind = less - shift  # net characters that the line has more behind the segment
                if abs(shift) + abs(behind) <= max_edits and abs(behind) <= max_edits - part:
                    out.append(F.struct(F.lit(part).alias("part"), F.lit(less).alias("less"), F.lit(shift).alias("shift")))
    return F.array(*out)


def _substring_hashes(lines: DataFrame, max_edits: int) -> DataFrame:
    """``id, h, indexed`` for every substring of every line that takes part in the join.

    The text is cut as binary with four bytes a character, which needs no search for
    character borders.
    """
    wide = lines.select("id", F.encode("line", "UTF-32").alias("wide")).withColumn("n", (F.length("wide") / 4).cast("int"))
    cut = wide.select("id", "wide", "n", F.explode(_substrings(max_edits)).alias("s"))
    n, parts = F.col("n") - F.col("s.less"), max_edits + 1
    start, end = F.floor(n * F.col("s.part") / parts).cast("int"), F.floor(n * (F.col("s.part") + 1) / parts).cast("int")
    h = F.xxhash64("s.part", n, F.substring("wide", 4 * (start + F.col("s.shift")) + 1, 4 * (end - start)))
    return cut.select("id", h.alias("h"), ((F.col("s.less") == 0) & (F.col("s.shift") == 0)).alias("indexed"))


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs ``a, b`` of the 64-bit ids of different ``lines`` (``id, line``) within ``max_edits`` edits.

    Lines are joined where a probing substring equals an index segment. Counting first leaves
    only substrings that two different lines share; just the lines that hold one of those are
    joined, with their text, and the edit distance is checked inside the join. The distance
    is banded: it only looks ``max_edits`` off the diagonal.
    """
    slim = _substring_hashes(lines, max_edits)
    shared = slim.groupBy("h").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.bool_or("indexed").alias("any")).where("any and low < high").select("h")
    live = broadcast_if_few(staged(shared, "line_dedup"), 4_000_000)
    held = staged(slim.join(live, "h", "left_semi").distinct(), "line_dedup")
    texts = lines.join(broadcast_if_few(held.select("id").distinct()), "id", "left_semi").groupBy("id").agg(F.first("line").alias("line"))
    rows = staged(held.join(texts, "id"), "line_dedup")
    left = rows.select("h", F.col("id").alias("a"), F.col("line").alias("a_line"))
    right = rows.where("indexed").select("h", F.col("id").alias("b"), F.col("line").alias("b_line"))
    near = (F.col("a") != F.col("b")) & (F.levenshtein("a_line", "b_line", max_edits) >= 0)
    return left.join(right, (left["h"] == right["h"]) & near).select("a", "b").distinct()


def _word_runs(lines: DataFrame) -> DataFrame:
    """``lines`` with the hashes ``runs`` of their word runs.

    Of every ``RUN_WINDOW`` neighbouring runs in a long line the one with the smallest hash is
    kept, so lines that have ``RUN_WORDS + RUN_WINDOW - 1`` words in a row in common share one.
    """
    w, h = F.col("_w"), F.col("_h")
    split = lines.withColumn("_w", F.split("line", r"\s+")).where(F.size("_w") >= RUN_WORDS)
    hashed = split.withColumn("_h", F.transform(F.sequence(F.lit(0), F.size("_w") - RUN_WORDS), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(RUN_WORDS)])))
    least = F.transform(F.sequence(F.lit(1), F.size("_h") - RUN_WINDOW + 1), lambda i: F.array_min(F.slice(h, i, RUN_WINDOW)))
    return hashed.withColumn("runs", F.array_distinct(F.when(F.size("_w") < MANY_WORDS, h).otherwise(least))).drop("_w", "_h")


def _met_leaders(held: DataFrame, leaders: DataFrame, chars_per_edit: int) -> DataFrame:
    """The rows of ``held`` with each earlier ``leader`` of their run whose length is near theirs.

    Rows meet by run alone and classes are compared in the join, so each row is sent once
    and not once for every class it may meet.
    """
    line, other = held.alias("line"), leaders.alias("other")
    classes = F.abs(F.col("line.class") - F.col("other.class")) <= 1
    lengths = F.abs(F.col("leader.n") - F.col("line.n")) * chars_per_edit <= F.greatest("leader.n", "line.n")
    return line.join(other, (F.col("line.run") == F.col("other.run")) & classes & lengths & (F.col("leader.first") < F.col("line.first"))).select("line.*", "leader")


def reworded_lines(lines: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """``id`` of the different ``lines`` (``id, first, line``) that nearly equal one with a smaller ``first``.

    Lines nearly equal each other if they differ by at most one edit for every
    ``chars_per_edit`` characters of the longer one. Lengths fall into classes so wide that
    such lines are in the same or neighbouring ones. For each word run and class, the line
    that stands first is the one others are compared with, so the work grows with the lines
    and not with the pairs in a group.
    """
    n, step = F.length("line"), math.log(chars_per_edit / (chars_per_edit - 1)) * 1.01
    # explode_outer: for explode, Spark would add a filter that computes all runs anew for each word
    runs = _word_runs(lines).select("id", "first", n.alias("n"), F.floor(F.log(n) / step).cast("int").alias("class"), F.size("runs").alias("n_runs"), F.explode_outer("runs").alias("run"))
    shared = broadcast_if_few(staged(runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"), "line_dedup"), 4_000_000)
    held = staged(runs.join(shared, "run", "left_semi"), "line_dedup")
    leaders = held.groupBy("run", "class").agg(F.min(F.struct("first", "id", "n")).alias("leader"))
    met = _met_leaders(held, broadcast_if_few(staged(leaders, "line_dedup")), chars_per_edit)
    pairs = met.groupBy(F.col("id").alias("a"), F.col("leader.id").alias("b"), "n_runs").agg(F.count("*").alias("n")).where(F.col("n") >= SHARED_RUNS * F.col("n_runs"))
    pairs = staged(pairs.select("a", "b"), "line_dedup")
    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "line_dedup")
    texts = staged(lines.join(broadcast_if_few(ids), "id", "left_semi").groupBy("id").agg(F.first("line").alias("line")), "line_dedup")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("a_line")), "a").join(texts.select(F.col("id").alias("b"), F.col("line").alias("b_line")), "b")
    # few bytes, but milliseconds a pair: dealt to all cores
    both = staged(both.repartition(4 * lines.sparkSession.sparkContext.defaultParallelism), "line_dedup")
    near = F.expr(f"levenshtein(a_line, b_line, cast(floor(greatest(length(a_line), length(b_line)) / {chars_per_edit}) as int)) >= 0")
    return both.where(near).select(F.col("a").alias("id")).distinct()


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``key, text_hash, places``: for each document the sorted numbers of the lines to drop.

    Lines are compared lower-cased and without outer white space. Of equal lines the first
    stays, in order of key and line number. A line goes too if it is within ``max_edits``
    edits of one that first stands earlier, or within a tenth of its length. Lines under
    ``min_chars`` characters go only as exact repeats, and stay if they have fewer than three
    words, like a lone bracket or heading.
    """
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))  # keys may repeat
    lines = (docs.where(F.col(key).isNotNull()).select(row.alias("key"), F.posexplode(F.split(text, "\n")).alias("at", "raw"))
             .select("key", "at", F.lower(F.btrim("raw", F.lit(WHITE_SPACE))).alias("line")).where((F.length("line") >= min_chars) | F.col("line").rlike(WORDY)))
    lines = staged(lines.withColumn("id", F.xxhash64("line")), "line_dedup")
    place, places = F.struct("key", "at"), lines.select("key", "at", "id")
    repeats = staged(places.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("id", "first"), "line_dedup")
    once = lines.where(F.length("line") >= min_chars).join(broadcast_if_few(repeats), "id", "left").where(F.col("first").isNull() | (place == F.col("first"))).select("id", place.alias("first"), "line")
    links = staged(near_lines(once.select("id", "line"), max_edits), "line_dedup")
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    firsts = staged(once.select("id", "first").join(broadcast_if_few(staged(both.select(F.col("a").alias("id")).distinct(), "line_dedup")), "id", "left_semi"), "line_dedup")
    ordered = both.join(firsts.select(F.col("id").alias("a"), F.col("first").alias("a_first")), "a").join(firsts.select(F.col("id").alias("b"), F.col("first").alias("b_first")), "b")
    near = ordered.where("b_first < a_first").select(F.col("a").alias("id")).union(reworded_lines(once)).distinct()
    known = staged(repeats.unionByName(near, allowMissingColumns=True), "line_dedup")
    gone = places.join(broadcast_if_few(known), "id").where(F.col("first").isNull() | (place != F.col("first")))
    return gone.groupBy("key").agg(F.sort_array(F.collect_set("at")).alias("places")).select("key.*", "places")


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and ``n_dropped_lines`` added.

    No document is dropped; one whose lines all stand elsewhere keeps an empty text. A null
    text or key leaves the row as it is. Rows that share a key are told apart by their texts;
    those equal in both count as one document and keep the same lines.
    """
    gone = repeated_lines(docs, key, text, max_edits, min_chars).withColumnsRenamed({"key": "_key", "text_hash": "_hash", "places": "_places"})
    joined = docs.drop("n_dropped_lines").join(gone, (F.col(key) == F.col("_key")) & (F.xxhash64(text) == F.col("_hash")), "left").withColumn("_lines", F.split(text, "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_places"))
    joined = joined.withColumn("_stay", stay)
    rebuilt = F.when(F.col("_places").isNull(), F.col(text)).otherwise(F.array_join(F.transform("_stay", lambda i: F.get("_lines", i)), "\n"))
    return joined.withColumn(text, rebuilt).withColumn("n_dropped_lines", F.coalesce(F.size("_places"), F.lit(0))).drop("_key", "_hash", "_places", "_lines", "_stay")


def dedup_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines it lost."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_dropped_lines", "text")
