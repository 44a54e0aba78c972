"""Packed blocks and token files as exact round trips."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablecraft.llm.token_files import WordEncoder, pack, read_token_digests, unpack, write_token_files
from tests.llm.conftest import ODD_TEXTS

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700))
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (unpack(len(ids), **pack(ids)) == ids).all()


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from(list("ab' .,\n\té漢1 ")), max_size=40))
def test_words_encode_like_whole_texts(text):
    coder = WordEncoder(VOCABULARY)
    assert list(coder([text])) == coder._encode([text])


def test_names_of_special_tokens():
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y  z"]
    coder = Tokenizer.from_file(VOCABULARY)
    for plain in (False, True):
        coder.encode_special_tokens = plain
        expected = [coder.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(b, "<u4").tolist() for b in WordEncoder(VOCABULARY, plain_specials=plain)(texts)] == expected


def test_files_give_back_every_document(spark, odd_docs, no_docs, scratch):
    coder = Tokenizer.from_file(VOCABULARY)
    at, expected = 0, {}
    for i, text in enumerate(ODD_TEXTS):
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    write_token_files(odd_docs.repartition(3), f"{scratch}/odd", VOCABULARY, 2)
    assert {r[0]: tuple(r)[1:] for r in read_token_digests(spark, f"{scratch}/odd").collect()} == expected
    write_token_files(no_docs, f"{scratch}/none", VOCABULARY, 2)
    assert read_token_digests(spark, f"{scratch}/none").count() == 0
