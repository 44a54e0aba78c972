"""Piece ids against the vocabulary's own library, and decoding as a round trip."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tablecraft.llm import pieces
from tablecraft.llm.pieces import decode_pieces, encode_pieces, encoder_of
from tests.llm.conftest import ODD_TEXTS, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=MODEL)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list("aeinrsthe  \n.é漢▁1")), max_size=60))
def test_ids_equal_the_library(text):
    assert np.frombuffer(encoder_of(MODEL)([text])[0], "<i4").tolist() == LIBRARY.encode(text)


def test_forgotten_words_encode_alike(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 5)
    monkeypatch.setattr(pieces, "REMEMBERED_PAIRS", 5)
    coder = pieces.TrieEncoder(MODEL)
    for seed in range(30):
        text = prose(seed % 20, 9)
        assert np.frombuffer(coder([text])[0], "<i4").tolist() == LIBRARY.encode(text) and len(coder.known) < 30


def test_documents_round_trip(odd_docs, no_docs):
    rows = decode_pieces(encode_pieces(odd_docs, MODEL), MODEL).collect()
    for r in rows:
        assert r["piece_ids"] == LIBRARY.encode(ODD_TEXTS[r["doc_id"]] or "") and r["decoded"] == (ODD_TEXTS[r["doc_id"]] or "")
    at_once = encode_pieces(odd_docs.drop("score"), MODEL, out="words", decoded="source").select("doc_id", "words", "source").collect()
    assert {tuple(map(str, r)) for r in at_once} == {(str(r["doc_id"]), str(r["piece_ids"]), r["decoded"]) for r in rows}
    assert len(rows) == len(ODD_TEXTS) and encode_pieces(no_docs, MODEL).count() == 0
