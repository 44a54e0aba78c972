"""Word-piece encoding and decoding with a public SentencePiece vocabulary."""

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import read_table

#: The vocabulary writes a space as this mark.
MARK = "▁"
#: Words (a few hundred bytes each) after which a task keeps only those it has met again, and neighbouring pieces after which it starts afresh.
REMEMBERED_WORDS = 250_000
REMEMBERED_PAIRS = 250_000
#: Texts encoded at once.
TEXTS_AT_ONCE = 256
_WORD = re.compile(f"{MARK}+[^{MARK}]*")


class PieceVocabulary:
    """Pieces, ranks and byte pieces of a merge-ordered (BPE) SentencePiece model."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self.bytes_of = [b""] * len(every)
        for piece, i in self.ids.items():
            self.bytes_of[i] = piece.replace(MARK, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        self._edges: dict[tuple[str, bool], list[tuple[str, float]]] = {}
        self.joint: dict[tuple[str, str], bool] = {}

    def merge(self, word: str) -> tuple[list[str], tuple[str, str] | None]:
        """Merges a word's characters, best rank first and leftmost among equals.

        Returns the final pieces and the two halves of the last merge.
        """
        part: list[str | None] = list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue = [(self.rank[p], i, p) for i in range(len(word) - 1) if (p := word[i:i + 2]) in self.rank]
        heapq.heapify(queue)
        last = None
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = after[i]
            if part[i] is None or j >= len(word) or part[i] + part[j] != joined:
                continue
            last, part[i], part[j], after[i] = (part[i], part[j]), joined, None, after[j]
            if after[i] < len(word):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(word) and (p := part[left] + part[after[left]]) in self.rank:
                    heapq.heappush(queue, (self.rank[p], left, p))
        return [p for p in part if p is not None], last

    def _edge(self, piece: str, right: bool) -> list[tuple[str, float]]:
        """The pieces that stand at one edge of ``piece`` while it forms, the last first, each with the rank of the merge that ends it."""
        if (found := self._edges.get((piece, right))) is None:
            found, ends, now = [], float("inf"), piece
            while True:
                found.append((now, ends))
                if len(now) == 1:
                    break
                ends, now = self.rank[now], self.merge(now)[1][right]
            self._edges[piece, right] = found
        return found

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces form as they are, with no merge across their border.

        A merge across would need two edge pieces that stand side by side and whose joined
        rank comes before either of them is merged inwards. Between equal ranks the left
        merge comes first.
        """
        if (found := self.joint.get((left, right))) is None:
            found = True
            for a, a_ends in self._edge(left, True):
                for b, b_ends in self._edge(right, False):
                    rank = self.rank.get(a + b)
                    if rank is not None and rank < a_ends and rank <= b_ends and rank >= max(self.rank.get(a, 0) if len(a) > 1 else 0, self.rank.get(b, 0) if len(b) > 1 else 0):
                        found = False
            self.joint[left, right] = found
        return found

    def reachable(self, piece: str) -> bool:
        """Whether merging the piece's own characters gives the piece itself."""
        return len(piece) == 1 or self.merge(piece)[0] == [piece]


class TrieEncoder:
    """Viterbi over the trie of sorted distinct words.

    Every prefix of a word has one best segmentation, and it ends in one piece: the path
    score of a piece is finite only if it stays apart from the piece before it. These forward
    states depend on the prefix alone, so depth-first order computes them once for all words
    that share it. The ids equal those of the model's own merge procedure.
    """

    def __init__(self, model_file: str):
        self.vocabulary = v = PieceVocabulary(model_file)
        self.usable = {p: i.to_bytes(4, "little") for p, i in v.ids.items() if v.reachable(p)}
        #: How long the pieces are that end with three given characters, the longest first.
        self.lengths: dict[str, list[int]] = {}
        for length, end in sorted({(-len(p), p[-3:]) for p in self.usable if len(p) > 2}):
            self.lengths.setdefault(end, []).append(-length)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> bytes:
        v, out = self.vocabulary, []
        for p in pieces:
            out.extend([v.ids[p]] if p in v.ids else [v.byte_ids[b] for b in p.encode("utf-8", "replace")])
        return np.asarray(out, "<i4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Encodes new marked words and remembers them."""
        v, usable, lengths, apart = self.vocabulary, self.usable, self.lengths, self.vocabulary.joint
        ends, paths = [""], [b""]  # for each prefix of the current word, its last piece and all its ids
        before = ""
        for word in sorted(words):
            if word.startswith(MARK * 2):  # runs of marks share one rank: only the merge order itself settles them
                self.known[word] = self._ids(v.merge(word)[0])
                continue
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del ends[shared + 1:], paths[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for length in (*lengths.get(word[end - 3:end], ()), 2, 1) if end > 2 else range(end, 0, -1):
                    start = end - length
                    if start < 0:
                        continue
                    piece = word[start:end]
                    ids = usable.get(piece) or (self._ids([piece]) if length == 1 else None)
                    if ids and (not start or ((fits := apart.get((ends[start], piece))) is None and v.stays_apart(ends[start], piece)) or fits):
                        ends.append(piece)
                        paths.append(paths[start] + ids)
                        break
            before = word
            self.known[word] = paths[-1]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.vocabulary.joint) > REMEMBERED_PAIRS:
            self.vocabulary.joint.clear()
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = {w for words in split for w in words if w not in known}
        known.update({w: older[w] for w in new if w in older})
        self.learn([w for w in new if w not in known])
        return [b"".join([known[w] for w in words]) for words in split]


@lru_cache(maxsize=1)
def encoder_of(model_file: str) -> TrieEncoder:
    """One encoder for all tasks of a worker, so that each word is encoded once."""
    return TrieEncoder(model_file)


def decoded_text(ids: list[int], bytes_of: list[bytes]) -> str:
    """The text that piece ids stand for, without the space that encoding puts before every text."""
    return b"".join([bytes_of[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", out: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """Adds the piece ids of ``text`` as an array column ``out``, replacing any of that name.

    Ids equal those of the vocabulary's own library, without start or end marks. A null text
    gives an empty array, like an empty one. With ``decoded``, the ids are decoded again in
    the same pass, as ``decode_pieces`` would, into a column of that name. Rows are
    independent: no shuffle.
    """
    kept = [c for c in docs.columns if c not in (out, decoded)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema.fields)
    at = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                bodies = encoder([t or "" for t in some.column(at).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(b) // 4 for b in bodies])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(bodies), "<i4")))
                again = [pa.array([decoded_text(np.frombuffer(b, "<i4").tolist(), encoder.vocabulary.bytes_of) for b in bodies], pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([*some.columns, ids, *again], names=[*kept, out, *([decoded] if decoded else [])])

    return docs.select(*kept).mapInArrow(run, f"{schema}, `{out}` array<int>" + (f", `{decoded}` string" if decoded else ""))


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """Adds the text that the ids stand for as column ``out``; null ids stay null.

    The first space, which encoding puts before every text, is taken off. Bytes that are no
    valid UTF-8 become the replacement character.
    """
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bytes_of = PieceVocabulary(model_file).bytes_of
        for column in batches:
            yield column.map(lambda row: None if row is None else decoded_text(row.tolist(), bytes_of))

    return encoded.withColumn(out, decode(F.col(ids)))


def encode_documents_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, with a flag that decoding them gives the text back."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return encode_pieces(docs, model, decoded="decoded").select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", (F.col("decoded") == F.col("text")).alias("round_trip"))
