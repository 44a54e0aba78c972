"""Near-duplicate documents by compressed MinHash sketches, verified on whole shingle sets."""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.components import connected_components
from tablecraft.llm.tables import broadcast_if_few, staged
from tablecraft.session import read_table

#: Words in a shingle, and the share of all their shingles, in percent, that linked documents have in common.
SHINGLE_WORDS = 3
SHARED_PERCENT = 85
#: Buckets of a sketch and registers in a band. Linked documents agree in no band less than once in ten billion times.
BUCKETS = 128
BAND = 4
#: Bits of the smallest hash that a register keeps behind its leading zeros.
MANTISSA = 10
#: Chance, for sets of one size and per value of the mantissa, that registers agree although the smallest hashes differ.
COLLISION = 0.169919
#: Shingles hashed at once, and shingles of which sets are compared at once.
SHINGLES_AT_ONCE = 4096
COLUMNS_AT_ONCE = 2048
#: Shingles in a block of documents that one task compares with another block, and the fewest that a document counts for.
BLOCK_SHINGLES = 1 << 20
LEAST_SHINGLES = 512

_MULTIPLIERS = np.random.default_rng(20_170).integers(0, 2**63, BUCKETS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with fewer words
    than a shingle is one shingle; one without words has none.
    """
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    runs = zip(*[words[k:] for k in range(shingle_words)]) if len(words) >= shingle_words else [words]
    return np.unique(np.frombuffer(b"".join([xxh64_digest(b" ".join(run)) for run in runs]), ">u8").astype(np.uint64))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set: for each bucket the leading zeros and the next bits of its smallest hash.

    Every shingle enters every bucket, each bucket with a multiplier of its own, so short
    texts leave no bucket empty.
    """
    least = np.full(BUCKETS, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        np.minimum(least, (hashes[start:start + SHINGLES_AT_ONCE, None] * _MULTIPLIERS).min(axis=0), out=least)
    # A floating-point number is just that: an exponent and the bits behind the first one.
    fraction, exponent = np.frexp((least >> np.uint64(11)).astype(np.float64))
    return ((53 - exponent) << MANTISSA | ((2 * fraction - 1).clip(0) * (1 << MANTISSA)).astype(np.int64)).astype("<u2")


def sketches(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``id, key, size, content, bands`` of every row: a number for the row, its key, the size of its shingle set, a 128-bit digest of the set, and its registers, one long per band."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch.column(1).to_pylist()]
            bands = np.concatenate([registers(s) for s in sets] or [np.zeros(0, "<u2")]).view("<i8")
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * (BUCKETS // BAND)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(bands))],
                                             names=["key", "size", "content", "bands"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(sketch, "key long, size long, content binary, bands array<long>").withColumn("id", F.monotonically_increasing_id())


def estimated_share(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """The shares of common shingles as rows of registers tell them, less the agreements that chance alone would give."""
    equal = (a == b).mean(axis=1)
    chance = COLLISION * 4 * a_size * b_size / (a_size + b_size) ** 2 / (1 << MANTISSA)
    return (equal - chance) / (1 - chance)


def shingle_sets(suspects: DataFrame, docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``id, shingles`` of the staged ``suspects`` (``id, key, content``), made again from the texts."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            made = [shingle_set(t, shingle_words) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([xxh3_128_digest(s.tobytes()) for s in made], pa.binary()), pa.array([s.view(np.int64) for s in made], pa.list_(pa.int64()))], names=["content", "shingles"])

    texts = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).cast("string").alias("text")).join(broadcast_if_few(suspects.select("key").distinct()), F.col("_key").eqNullSafe(F.col("key")), "left_semi")
    made = texts.select("text").mapInArrow(sets, "content binary, shingles array<long>").join(broadcast_if_few(suspects.select("id", "content")), "content")
    return staged(made.groupBy("id").agg(F.first("shingles").alias("shingles")), "minhash")


def verified_links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, key: str, text: str, percent: int, shingle_words: int) -> DataFrame:
    """Those of the distinct ``pairs`` (``a, b``) of ``nodes`` that share ``percent`` of all their shingles.

    The estimate comes first: a pair six standard errors below the wanted share is left out.
    Whole shingle sets are then made again for the documents that remain, and compared.
    """
    wanted = percent / 100

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series, a_size: pd.Series, b_size: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype="float64")
        return pd.Series(estimated_share(np.stack(a.to_numpy()).view("<u2"), np.stack(b.to_numpy()).view("<u2"), a_size.to_numpy(np.float64), b_size.to_numpy(np.float64)))

    of = lambda side: nodes.select(F.col("id").alias(side), F.col("size").alias(f"{side}_size"), F.col("bands").alias(f"{side}_bands"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").where(100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
    likely = staged(both.where(estimate("a_bands", "b_bands", "a_size", "b_size") >= wanted - 6 * sqrt(wanted * (1 - wanted) / BUCKETS)).select("a", "b"), "minhash")
    ids = likely.select("a").union(likely.select("b")).withColumnRenamed("a", "id").distinct()
    made = shingle_sets(staged(nodes.join(ids, "id", "left_semi").select("id", "key", "content"), "minhash"), docs, key, text, shingle_words)
    both = likely.join(made.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(made.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def led_groups(members: DataFrame) -> DataFrame:
    """``leader, id, size``: the documents that share a band with each other, under the most central one.

    The most central document is the one whose bands hold the most documents in all: among
    copies that were changed each in its own way, that is the text closest to all of them. All
    bands of such copies have one leader, so they form one group instead of one per band.
    """
    weight = members.groupBy("id").agg(F.sum("n").alias("weight"))
    central = F.max(F.struct("weight", (-F.col("id")).alias("k"))).alias("m")
    leaders = members.join(weight, "id").groupBy("band", "value").agg(central).select("band", "value", (-F.col("m.k")).alias("leader"))
    return members.join(broadcast_if_few(staged(leaders, "minhash")), ["band", "value"]).select("leader", "id", "size").distinct()


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each left set has in common with each right one."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), COLUMNS_AT_ONCE):
        some, sides = shared[start:start + COLUMNS_AT_ONCE], []
        for sets in (left, right):
            every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            at = np.searchsorted(some, every).clip(max=len(some) - 1)
            held = some[at] == every
            sides.append(np.zeros((len(sets), len(some)), np.float32))
            sides[-1][owner[held], at[held]] = 1
        out += sides[0] @ sides[1].T
    return out


def remaining_links(groups: DataFrame, labels: DataFrame, nodes: DataFrame, docs: DataFrame, key: str, text: str, percent: int, shingle_words: int) -> DataFrame:
    """Links ``a, b`` between the components of ``groups`` (``leader, id, size``) that ``labels`` leave apart.

    In each group the largest component is set aside; every other document, a stray, is
    compared with all members. Whole shingle sets are compared block by block, and a pair of
    blocks gives one link for each two components, so no pair of documents becomes a row.
    Groups of one component are done and cost nothing.
    """
    placed = staged(groups.join(labels, F.col("id") == F.col("node"), "left").select("leader", "id", F.greatest("size", F.lit(LEAST_SHINGLES)).alias("size"), F.coalesce("component", "id").alias("component")), "minhash")
    parts = placed.groupBy("leader", "component").agg(F.sum("size").alias("size"))
    blocks = lambda size: (1 + F.floor(size / BLOCK_SHINGLES)).cast("int")
    open_groups = (parts.groupBy("leader").agg(F.max(F.struct("size", "component")).alias("m"), F.sum("size").alias("all"), F.count("*").alias("n")).where("n > 1")
                   .select("leader", F.col("m.component").alias("main"), blocks(F.col("all") - F.col("m.size")).alias("stray_blocks"), blocks(F.col("all")).alias("blocks")))
    held = placed.join(broadcast_if_few(staged(open_groups, "minhash")), "leader")
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    strays = held.where("component != main").select("leader", own(F.col("stray_blocks")).alias("i"), every("blocks").alias("j"), F.lit(True).alias("stray"), "id", "component")
    dealt = staged(strays.unionAll(held.select("leader", every("stray_blocks").alias("i"), own(F.col("blocks")).alias("j"), F.lit(False), "id", "component")), "minhash")
    made = shingle_sets(staged(nodes.join(dealt.select("id").distinct(), "id", "left_semi").select("id", "key", "content"), "minhash"), docs, key, text, shingle_words)

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        left, right = table[table["stray"]], table[~table["stray"]]
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        common = common_counts(left["shingles"].tolist(), right["shingles"].tolist()).astype(np.int64)
        total = left["shingles"].map(len).to_numpy()[:, None] + right["shingles"].map(len).to_numpy()[None]
        of_left, of_right = left["component"].to_numpy(), right["component"].to_numpy()
        x, y = np.nonzero((100 * common >= percent * (total - common)) & (of_left[:, None] != of_right[None]))
        return pd.DataFrame({"a": of_left[x], "b": of_right[y]}).drop_duplicates()

    return dealt.join(made, "id").groupBy("leader", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = SHARED_PERCENT, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents that share ``percent`` of all their distinct shingles, directly or through others.

    Returns ``<key>, n_shingles, component_id, kept``: the size of the shingle set, the
    smallest key the document reaches, and whether that is its own.

    Equal sets are one node, however many documents have them. Nodes whose sketches agree in
    a whole band form a group. Its members are first compared with the most central one, which
    takes as many comparisons as there are members and ties most copies together; then only
    documents that are not connected yet are compared with the rest of their groups.

    Texts without words are linked with nothing. Rows that share a key are documents of their
    own. One without a key links like any other but lends its group no key; a group without
    any has no component and is kept.
    """
    sketched = staged(sketches(docs, key, text, shingle_words), "minhash")
    filled = sketched.where("size > 0")
    classes = staged(filled.groupBy("content").agg(F.min("id").alias("node"), F.count("*").alias("n")), "minhash")
    nodes = staged(filled.join(classes.select(F.col("node").alias("id")), "id", "left_semi"), "minhash")

    # A set may differ from a linked one only if it is large enough for one more shingle.
    smallest = ceil(percent / (100 - percent)) if percent < 100 else 1 << 62
    banded = nodes.where(F.col("size") >= smallest).select("id", "size", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(banded.join(broadcast_if_few(staged(shared, "minhash")), ["band", "value"]), "minhash")
    groups = staged(led_groups(members), "minhash")
    pairs = groups.where("id != leader").select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()
    known = (nodes, docs, key, text, percent, shingle_words)
    links = staged(verified_links(pairs, *known), "minhash")
    more = staged(remaining_links(groups, connected_components(links), *known), "minhash")

    labels = connected_components(links.unionAll(more))
    copied = broadcast_if_few(classes.where("n > 1").select("content", F.col("node").alias("copy_of")))
    rows = sketched.drop("bands").join(copied, "content", "left").withColumn("node", F.coalesce("copy_of", "id"))
    rows = staged(rows.join(broadcast_if_few(staged(labels, "minhash")), "node", "left").select("key", "size", F.coalesce("component", "node").alias("component")), "minhash")
    smallest_key = rows.groupBy("component").agg(F.min("key").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    grouped = rows.join(broadcast_if_few(staged(smallest_key, "minhash")), "component", "left").withColumn("component_id", F.coalesce("component_id", "key"))
    return grouped.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id", F.coalesce(F.col("component_id") == F.col("key"), F.col("component_id").isNull()).alias("kept"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it stays."""
    return near_duplicates(read_table(spark, folder, "documents"))
