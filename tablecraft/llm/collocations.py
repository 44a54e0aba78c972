"""Finds fixed phrases: words that stand together far more often than apart."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.tables import broadcast_if_few, rows_sent_to_python, staged
from tablecraft.session import read_table

#: Words of the longest phrase, occurrences a phrase needs, the share of them inside one longer phrase that makes it redundant, and phrases listed per language.
LONGEST = 4
MIN_COUNT = 30
SUBSUMED_PERCENT = 80
LISTED = 2000
#: A score is ``a / (l + r)`` in whole parts of one over this number.
SCORE_UNITS = 2_000_000
#: Bits of the map that tells tasks which phrases are frequent, whatever the size of the corpus.
MAP_BITS = 1 << 27
#: Words of whole texts that a task counts at once.
WORDS_AT_ONCE = 1 << 19

#: Marks that end a piece of text, across which no phrase goes, and white space within a piece.
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b".......... ")
_COUNTED = "lang string, words array<string>, codes array<long>, times array<long>, places array<int>"


def _count_words(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """The distinct words of some texts, their codes and counts, and the place of every word in that list.

    Pieces end with the lone word ``.``, whose code is zero.
    """
    from xxhash import xxh64_intdigest

    every = b" . ".join([*texts, b""]).lower().translate(_MARKS).replace(b".", b" . ").split()
    coded = pa.array(every, pa.binary()).dictionary_encode()
    places, start = coded.indices.to_numpy(), lang.encode() + b"\0"
    codes = np.array([0 if w == b"." else xxh64_intdigest(start + w) for w in coded.dictionary.to_pylist()], np.uint64)
    columns = [coded.dictionary.cast(pa.string()), pa.array(codes.view(np.int64)), pa.array(np.bincount(places, minlength=len(codes))), coded.indices]
    return pa.RecordBatch.from_arrays([pa.array([lang]), *[pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]], names=["lang", "words", "codes", "times", "places"])


def count_words(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """The lower-cased words of all texts in order, written once per few hundred thousand words as numbers into a list of distinct ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for of, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                kept.setdefault(of, []).append(body)
                size[of] = size.get(of, 0) + len(body) // 6
                if size[of] >= WORDS_AT_ONCE:
                    yield _count_words(of, kept.pop(of))
                    del size[of]
        for of, texts in kept.items():
            yield _count_words(of, texts)

    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")).where("text is not null")
    return rows.mapInArrow(count, _COUNTED)


def _appended(phrase: Column, word: Column) -> Column:
    """The 64-bit key of a phrase's words followed by one more word."""
    return F.shiftleft(phrase, 21).bitwiseOR(F.shiftrightunsigned(phrase, 43)).bitwiseXOR(word)


def _keys(codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of the ``n`` words from every place on, and whether all of them are codes of words."""
    size = max(len(codes) - n + 1, 0)
    key, whole = codes[:size].copy(), codes[:size] != 0
    for k in range(1, n):
        key = (key << np.uint64(21) | key >> np.uint64(43)) ^ codes[k:size + k]
        whole &= codes[k:size + k] != 0
    return key, whole


def _frequency_map(keys: DataFrame) -> np.ndarray:
    """A bit for each ``key`` modulo the map's size: a fixed few megabytes, built in Spark."""
    bit = F.col("key").bitwiseAND(MAP_BITS - 1) + 1
    blocks = keys.select(F.bitmap_bucket_number(bit).alias("block"), F.bitmap_bit_position(bit).alias("bit")).groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    out = np.zeros((MAP_BITS // 32768, 4096), np.uint8)
    for block, bits in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist()):
        out[block - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _held(frequent: np.ndarray, key: np.ndarray) -> np.ndarray:
    bit = key & np.uint64(MAP_BITS - 1)
    return (frequent[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _stripes(codes: np.ndarray, n: int, frequent: np.ndarray) -> pa.RecordBatch:
    """For every frequent phrase of ``n`` words, how often each word follows it.

    A follower that forms no frequent phrase with the last ``n - 1`` words cannot make a
    frequent longer phrase; these and the ends of pieces share the entry 0, so the entries of
    a stripe always add up to the phrase's own count.
    """
    key, whole = _keys(codes, n)
    whole &= _held(frequent, key)
    at = np.flatnonzero(whole)
    follows = np.append(whole, False)[at + 1]
    prefix, word = key[at], np.where(follows, np.append(codes, np.uint64(0))[at + n], np.uint64(0))
    order = np.lexsort((word, prefix))
    prefix, word = prefix[order], word[order]
    new_prefix = np.diff(prefix, prepend=~prefix[:1]) != 0
    entry = np.flatnonzero(new_prefix | (np.diff(word, prepend=~word[:1]) != 0))
    times = np.diff(entry, append=len(prefix))
    offsets = pa.array(np.append(np.flatnonzero(new_prefix[entry]), len(entry)).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array(prefix[new_prefix].view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(word[entry].view(np.int64))), pa.ListArray.from_arrays(offsets, pa.array(times)),
    ], names=["key", "next", "n"])


def count_stripes(words: DataFrame, n: int, common: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Merged stripes ``key, f, more``: a phrase of ``n`` words, its count, and the frequent longer ones.

    ``words`` comes from ``count_words``; ``common`` maps the frequent words and ``frequent``
    the frequent phrases of ``n``. Tasks send stripes that are already summed; their entries are merged by prefix and follower, so the stripe of
    a very common word is spread over many tasks until only frequent entries are left.
    """
    shipped = words.sparkSession.sparkContext.broadcast((common, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, places = (batch.column(c)[row].values.to_numpy() for c in (0, 1))
                codes = codes.view(np.uint64)
                yield _stripes(np.where(_held(shipped.value[0], codes), codes, np.uint64(0))[places], n, shipped.value[1])

    sent = words.select("codes", "places").mapInArrow(count, "key long, next array<long>, n array<long>")
    entries = sent.select("key", F.inline(F.arrays_zip("next", "n"))).groupBy("key", "next").agg(F.sum("n").alias("n"))
    extension = F.when((F.col("next") != 0) & (F.col("n") >= MIN_COUNT), F.struct("next", "n"))
    return entries.groupBy("key").agg(F.sum("n").alias("f"), F.collect_list(extension).alias("more"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", listed: int = LISTED) -> DataFrame:
    """The ``listed`` best phrases of two to four words in each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's count, those of its two
    parts at the cut that explains it best, all words of the language, and the score
    ``a / (l + r)`` in whole units. Phrases count wherever their words stand in a row within
    one piece of text, overlaps included. A phrase is left out if at least
    ``SUBSUMED_PERCENT`` of its occurrences lie within one longer phrase.

    Stripes give everything: for each prefix, one table of the words that follow it. Its sum
    is the prefix's count, its entries are the longer phrases, and the largest entry tells
    whether a longer phrase swallows the prefix. Phrases grow by a word a pass, and only
    frequent ones are looked at again, as a longer phrase is never more frequent than its
    parts. Phrases are told apart by 64-bit keys of their words and language.

    Null texts hold no words; a null language counts as ``und``. Every row counts, repeated
    ones and those with equal keys too.
    """
    # A row holds megabytes of words. Each is a row group of its own, so that readers hold one at a time.
    words = staged(count_words(docs, text, lang), "collocations", **{"parquet.block.row.count.limit": 1})
    singles = words.select("lang", F.inline(F.arrays_zip("words", "codes", "times"))).where("codes != 0").groupBy("lang", F.col("words").alias("phrase"), F.col("codes").alias("key")).agg(F.sum("times").alias("f"))
    totals = staged(words.select("lang", F.inline(F.arrays_zip("codes", "times"))).where("codes != 0").groupBy("lang").agg(F.sum("times").alias("n")), "collocations")
    found = staged(singles.where(F.col("f") >= MIN_COUNT).select("lang", "key", "phrase", "f", F.array("key").alias("codes")), "collocations")
    vocabulary = broadcast_if_few(found.select(F.col("key").alias("next"), F.col("phrase").alias("word")))
    common = _frequency_map(found)

    levels = [found]
    for n in range(1, LONGEST):
        frequent = common if n == 1 else _frequency_map(found)
        with rows_sent_to_python(docs.sparkSession, 1):
            stripes = count_stripes(words, n, common, frequent)
            longer = stripes.select("key", F.inline("more")).join(vocabulary, "next").join(found.select("key", "lang", "phrase", "codes"), "key")
            found = staged(longer.select("lang", _appended(F.col("key"), F.col("next")).alias("key"), F.concat_ws(" ", "phrase", "word").alias("phrase"), F.col("n").alias("f"), F.concat("codes", F.array("next")).alias("codes")), "collocations")
        levels.append(found)
    return _rank(levels, totals, listed)


def _phrase_key(codes: Column) -> Column:
    return F.aggregate(codes, F.lit(0).cast("long"), _appended)


def _rank(levels: list[DataFrame], totals: DataFrame, listed: int) -> DataFrame:
    """Scores all phrases of ``levels`` (one word, two words, ...) and lists the best."""
    counts = levels[0].select("key", "f")
    for level in levels[1:]:
        counts = counts.unionAll(level.select("key", "f"))
    phrases = levels[1]
    for level in levels[2:]:
        phrases = phrases.unionAll(level)
    # A phrase inside one two words longer is at least as often inside the one between them.
    codes = F.col("codes")
    inner = phrases.where(F.size(codes) > 2).select("f", F.explode(F.array(_phrase_key(F.slice(codes, 1, F.size(codes) - 1)), _phrase_key(F.slice(codes, 2, F.size(codes) - 1)))).alias("key"))
    swallowed = inner.groupBy("key").agg(F.max("f").alias("within"))
    cuts = phrases.select("key", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size(codes) - 1)).alias("k"), "codes")
    cuts = cuts.select("key", "a", "k", _phrase_key(F.slice(codes, 1, F.col("k"))).alias("left"), _phrase_key(F.slice(codes, F.col("k") + 1, F.size(codes))).alias("right"))
    known = broadcast_if_few(staged(counts, "collocations"))
    parts = cuts.join(known.select(F.col("key").alias("left"), F.col("f").alias("l")), "left").join(known.select(F.col("key").alias("right"), F.col("f").alias("r")), "right")
    score = F.expr(f"cast(cast({SCORE_UNITS} as decimal(8,0)) * cast(a as decimal(20,0)) div (l + r) as long)")
    best = parts.select("key", F.struct(score.alias("score"), "k", "l", "r").alias("cut")).groupBy("key").agg(F.min("cut").alias("cut"))
    left = phrases.join(swallowed, "key", "left").where(F.col("within").isNull() | (100 * F.col("within") < SUBSUMED_PERCENT * F.col("f")))
    rows = left.join(best, "key").join(F.broadcast(totals), "lang").select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
