"""Fingerprints from their definition; the trie join against comparing every pair."""

import random

import numpy as np
import xxhash

from tablecraft.llm.simhash import near_duplicates, trie_links
from tests.llm.conftest import ODD_TEXTS, prose


def components(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ").split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_trie_join_connects_what_all_pairs_connect():
    for seed in range(60):
        rng = np.random.RandomState(seed)
        prints = rng.randint(0, 2**63 - 1, 6).astype(np.uint64)[rng.randint(0, 6, 70)]
        for _ in range(rng.randint(1, 7)):
            prints = prints ^ (np.uint64(1) << rng.randint(0, 64, 70).astype(np.uint64))
        groups, prints = np.unique(np.stack([rng.randint(0, 3, 70).astype(np.uint64), prints]), axis=1)
        near = (np.bitwise_count(prints[:, None] ^ prints[None]) <= 4) & (groups[:, None] == groups[None])
        assert components(len(prints), list(zip(*trie_links(prints, groups, 4)))) == components(len(prints), list(zip(*np.nonzero(near))))


def test_documents_group_like_all_pairs(spark, odd_docs, no_docs):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for base in range(12):
        for _ in range(6):
            words = prose(base + 50, 300).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [plain_fingerprint(t) for t in texts]
    label = components(len(texts), [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4])
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()} == {i: (f"{p:016x}", label[i]) for i, p in enumerate(prints)}
    assert near_duplicates(no_docs).count() == 0
