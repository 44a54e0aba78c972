"""Token alignments against comparing the byte ranges of every two tokens."""

import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablecraft.llm.alignment import align_texts, aligner_of, byte_level_entry, rate_links
from tests.llm.conftest import ODD_TEXTS, prose

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
BYTE_LEVEL, PIECES = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
BYTE_LEVEL.encode_special_tokens = True


def plainly(text):
    """Token counts, groups and links of one text: tokens overlap if they share a byte."""
    if not text:
        return 0, 0, "", Counter()
    a, b = BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids, PIECES.encode(text)
    bytes_a = [byte_level_entry(BYTE_LEVEL.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(PIECES.id_to_piece(i)[3:5], 16)]) if PIECES.is_byte(i) else PIECES.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return 0, 0, "", Counter()
    owner_a, owner_b = ([i for i, token in enumerate(tokens) for _ in token] for tokens in (bytes_a, bytes_b))
    shared = sorted(set(zip(owner_a, owner_b)))
    groups, now = [], ([], [])
    for at, (i, j) in enumerate(zip(owner_a, owner_b), 1):
        for ids, token, table in ((now[0], i, a), (now[1], j, b)):
            if not ids or ids[-1][0] != token:
                ids.append((token, str(table[token])))
        if at == len(owner_a) or (owner_a[at] != i and owner_b[at] != j):
            groups.append("|".join(",".join(i for _, i in ids) for ids in now))
            now = ([], [])
    return len(a), len(b), ";".join(groups), Counter((a[i], b[j]) for i, j in shared)


def test_entries_use_the_byte_level_alphabet():
    assert {byte_level_entry(c)[0] for c in ByteLevel.alphabet()} == set(range(256)) and byte_level_entry("Ġthe") == b" the"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"aeinrst  \n.é漢▁1𝒳", "<|endoftext|>", "<s>", " the "]), max_size=40).map("".join), max_size=3))
def test_windows_align_like_whole_texts(texts):
    got = aligner_of(*FILES)(texts)
    for k, text in enumerate(texts):
        links = {(p >> 32, p & 0xFFFFFFFF): t for p, t in zip(map(int, got["pairs"][k]), got["times"][k])}
        assert (got["n_a"][k], got["n_b"][k], got["groups"][k], links) == plainly(text)
        assert got["n_links"][k] == sum(links.values()) and got["n_groups"][k] == (got["groups"][k].count(";") + 1 if got["groups"][k] else 0)


def test_links_are_rated_by_the_texts_that_hold_them(spark, no_docs):
    texts = [*ODD_TEXTS, "the end <|endoftext|> of", "a mark ▁ is no space", *[prose(i, 40) for i in range(9)]]
    docs = spark.createDataFrame([*enumerate(texts), (6, texts[6])], "doc_id long, text string").withColumn("n_best", F.lit("mine"))
    plain = [(i, plainly(t)) for i, t in [*enumerate(texts), (6, texts[6])]]
    held = Counter(pair for _, p in plain for pair in p[3])
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = sorted((i, p[0], sum(t for (a, b), t in p[3].items() if held[a, b] == highest[a]), sum(held[x] * t for x, t in p[3].items())) for i, p in plain)
    assert sorted((r["doc_id"], r["n_a"], r["n_best"], r["count_sum"]) for r in rate_links(align_texts(docs, *FILES)).collect()) == expected
    assert rate_links(align_texts(no_docs, *FILES)).count() == 0
