"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.components import connected_components
from tablecraft.llm.tables import staged
from tablecraft.session import read_table

#: Words in a shingle and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Node pairs that a task descends at once; bounds its memory.
PAIRS_AT_ONCE = 1 << 18
#: The eight bits of every byte value, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is set if it is
    set in more than half of the shingles' XXH64 values (seed 42), repeats counted. A text
    with fewer words than a shingle is one shingle; a text without words, or a null, gives 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    n = max(1, len(words) - shingle_words + 1)
    ends = (starts + lengths)[-n:]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends.tolist())]), np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(hashes[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, fingerprint`` (a signed long) of every document, one row per row."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(key, simhash(text).alias("fingerprint"))


def trie_links(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Joins sorted fingerprints with themselves as leaves of binary tries, one trie per group.

    Starts with the pair (root, root) of every group and walks both sides of a node pair
    down together. A step to unlike children adds a differing bit; pairs above ``max_bits``
    are pruned. A pair is also pruned once all leaves below both its nodes are known to be
    connected, since another link would change no component.

    ``prints`` are unsigned and sorted within ``groups``, which are sorted too, without
    repeats. Returns two index arrays: each leaf that is not the first of its component, and
    that first leaf.
    """
    n = len(prints)
    firsts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else np.zeros(0, np.int64)
    lasts = np.r_[firsts[1:], n]
    label = np.arange(n)
    wide = lasts - firsts > 1
    roots = np.stack([firsts[wide], lasts[wide], firsts[wide], lasts[wide], np.full(wide.sum(), 63), np.zeros(wide.sum(), np.int64)])
    zeros_before = {}
    stack = [roots]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack += [pairs[:, PAIRS_AT_ONCE:], pairs[:, :PAIRS_AT_ONCE]]
            continue
        # Whole nodes of one known component need no more links among them.
        run_end = np.r_[np.flatnonzero(label[1:] != label[:-1]) + 1, n] if n else label
        ends = run_end[np.searchsorted(run_end, np.arange(n), side="right")] if n else label
        a0, a1, b0, b1, bit, diff = pairs
        done = (label[a0] == label[b0]) & (ends[a0] >= a1) & (ends[b0] >= b1)
        pairs = pairs[:, ~done]
        a0, a1, b0, b1, bit, diff = pairs
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            x, y = a0[leaf], b0[leaf]
            near = (x != y) & (np.bitwise_count(prints[x] ^ prints[y]) <= max_bits)
            x, y = x[near], y[near]
            label = _join(label, x, y)
        pairs = pairs[:, ~leaf]
        if not pairs.shape[1]:
            continue
        a0, a1, b0, b1, bit, diff = pairs
        split_a, split_b = np.empty_like(a0), np.empty_like(b0)
        for k in np.unique(bit).tolist():
            if k not in zeros_before:
                zeros_before[k] = np.r_[0, np.cumsum((prints >> np.uint64(k)) & np.uint64(1) == 0)]
            z, at = zeros_before[k], bit == k
            split_a[at] = a0[at] + z[a1[at]] - z[a0[at]]
            split_b[at] = b0[at] + z[b1[at]] - z[b0[at]]
        same = (a0 == b0) & (a1 == b1)
        down = np.concatenate([
            np.stack([a0, split_a, b0, split_b, bit - 1, diff]), np.stack([split_a, a1, split_b, b1, bit - 1, diff]),
            np.stack([a0, split_a, split_b, b1, bit - 1, diff + 1]), np.stack([split_a, a1, b0, split_b, bit - 1, diff + 1])[:, ~same],
        ], axis=1)
        down = down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[5] <= max_bits)]
        lone = (down[0] == down[2]) & (down[1] - down[0] == 1) & (down[3] - down[2] == 1)
        stack.append(down[:, ~lone])
    later = np.flatnonzero(label != np.arange(n))
    return later, label[later]


def _join(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Component labels (each one's first leaf) after linking the leaves ``x`` to ``y``."""
    while True:
        low, high = np.minimum(label[x], label[y]), np.maximum(label[x], label[y])
        apart = low < high
        if not apart.any():
            return label
        label = label.copy()
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


def near_fingerprints(distinct_prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints with at most ``max_bits`` differing bits.

    The 64 bits are cut into ``max_bits + 2`` blocks. Near fingerprints agree in two blocks
    at least, so for each pair of blocks the fingerprints are put into a trie that starts
    with those blocks. Its subtrees below the two blocks are the groups that Spark deals to
    tasks, and only node pairs inside them are walked. Other pairs in that trie differ in a
    leading block and are found in the trie of another pair of blocks.

    Tasks read whole subtrees from sorted rows in batches; one subtree's fingerprints, eight
    bytes each, are held together.
    """
    n_blocks = max_bits + 2
    cuts = [64 * i // n_blocks for i in range(n_blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    keys = F.array(*[F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(signed(m)).cast("long")).alias("root")) for i, m in enumerate(a | b for a, b in combinations(masks, 2))])
    leaves = distinct_prints.select("fingerprint", F.explode(keys).alias("k")).select("k.trie", "k.root", "fingerprint")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []

        def links() -> pd.DataFrame:
            rows = pd.concat(kept)
            group = np.cumsum(((rows["trie"].diff() != 0) | (rows["root"].diff() != 0)).to_numpy())
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            order = np.lexsort((prints, group))
            a, b = trie_links(prints[order], group[order], max_bits)
            prints = prints[order].view(np.int64)
            return pd.DataFrame({"a": prints[a], "b": prints[b]})

        for batch in batches:
            last = batch.iloc[-1] if len(batch) else None
            if last is None:
                continue
            open_rows = (batch["trie"] == last["trie"]) & (batch["root"] == last["root"])
            if open_rows.all() and (not kept or (kept[-1].iloc[-1][["trie", "root"]] == last[["trie", "root"]]).all()):
                kept.append(batch)
                continue
            kept.append(batch[~open_rows])
            yield links()
            kept = [batch[open_rows]]
        if kept:
            yield links()

    return leaves.repartition("trie", "root").sortWithinPartitions("trie", "root").mapInPandas(walk, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents whose fingerprints link, directly or through others.

    Returns ``<key>, fingerprint, component_id``: the fingerprint as 16 hexadecimal digits
    and the smallest key that the document reaches, its own included. Equal fingerprints are
    one node, however many documents carry them, so a large group of copies is a single leaf.
    Texts without words have fingerprint zero and link like any other. Rows with equal keys
    keep one row each; a null key is never the smallest if its group has another.
    """
    prints = staged(fingerprints(docs, shingle_words, key, text), "simhash")
    firsts = staged(prints.groupBy("fingerprint").agg(F.min(key).alias("first_key")), "simhash")
    labels = connected_components(near_fingerprints(firsts.select("fingerprint"), max_bits))
    classes = firsts.join(labels, firsts["fingerprint"] == labels["node"], "left").select("fingerprint", "first_key", F.coalesce("component", "fingerprint").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_key").alias("component_id"))
    of_print = classes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
