"""Sketch groups against comparing every two shingle sets."""

import random

import numpy as np
import pytest

from tablecraft.llm import minhash
from tablecraft.llm.minhash import BAND, BUCKETS, common_counts, estimated_share, near_duplicates, registers
from tests.llm.conftest import ODD_TEXTS, prose


def plain_set(text, k=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for part in words.split("\n") for tab in part.split("\t") for run in tab.split("\r") for w in run.split(" ") if w]
    return {" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_registers_estimate_shares_and_never_miss_all_bands():
    rng = np.random.default_rng(4)
    for size in (7, 30, 400, 9000):
        common = round(size * 0.85 / (1 - 0.075))  # of two sets with so many elements, 86 % of all are common
        for _ in range(25):
            both = rng.integers(0, 2**63, 2 * size, np.uint64)
            a, b = registers(both[:size]), registers(both[size - common:2 * size - common])
            share = common / (2 * size - common)
            assert abs(estimated_share(a[None], b[None], np.array([size]), np.array([size]))[0] - share) < 0.2
            assert share < 0.84 or (a.reshape(BUCKETS // BAND, BAND) == b.reshape(BUCKETS // BAND, BAND)).all(axis=1).any()


def test_common_counts():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 9000, n, np.uint64)) for n in (1, 5, 3000, 8000, 40, 2500)]
    assert common_counts(sets[:4], sets[2:]).tolist() == [[len(set(a.tolist()) & set(b.tolist())) for b in sets[2:]] for a in sets[:4]]


@pytest.mark.parametrize("block", [1 << 20, 2000])
def test_documents_group_like_all_pairs(spark, no_docs, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "One TWO", "one  two", "two one", None]
    for base, size in enumerate([8, 9, 20, 60, 150, 400] * 2):
        words = prose(base + 50, size).split()
        texts += [changed(rng, words, rng.randrange(1 + size // 15)) for _ in range(9)] + [" ".join(words[: size - 1])]
    words = [f"w{i}" for i in range(300)]  # copies that are linked through the original only
    texts += [" ".join(words), *[changed(rng, words, 7) for _ in range(40)]]
    far = [changed(rng, words, 9).split() for _ in range(4)]  # too far from the original, but with near copies of their own
    texts += [changed(rng, f, k) for f in far for k in (0, 1, 2, 3)]
    keys = list(range(len(texts)))
    rng.shuffle(keys)
    sets = [plain_set(t) for t in texts]
    label = list(range(len(texts)))
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(len(texts)):
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    smallest = {c: min(k for k, x in zip(keys, label) if x == c) for c in set(label)}
    expected = {k: (len(s), smallest[c], smallest[c] == k) for k, s, c in zip(keys, sets, label)}
    docs = spark.createDataFrame([(k, t, "mine", 0) for k, t in zip(keys, texts)], "doc_id long, text string, key string, size int")
    assert {r[0]: tuple(r)[1:] for r in near_duplicates(docs).collect()} == expected
    assert near_duplicates(no_docs).count() == 0


def test_rows_without_keys_and_with_equal_keys(spark):
    text, other = prose(1, 30), prose(2, 30)
    docs = spark.createDataFrame([(5, text), (None, text), (5, other), (7, other), (None, "lone words")], "doc_id long, text string")
    assert sorted(map(str, near_duplicates(docs).collect())) == sorted(map(str, [
        *spark.createDataFrame([(5, 28, 5, True), (None, 28, 5, False), (5, 28, 5, True), (7, 28, 5, False), (None, 1, None, True)], "doc_id long, n_shingles long, component_id long, kept boolean").collect()]))
