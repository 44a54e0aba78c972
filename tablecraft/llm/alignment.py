"""Aligns the tokens that a byte-level and a word-piece vocabulary make of the same texts."""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.tables import broadcast_if_few, staged
from tablecraft.llm.token_files import WordEncoder
from tablecraft.session import read_table

#: Words after which a task starts afresh, windows after which it keeps only those it has met again, texts that it aligns at once, and pairs of ids that are shipped to every task.
REMEMBERED_WORDS = 300_000
REMEMBERED_WINDOWS = 120_000
TEXTS_AT_ONCE = 128
COUNTED_PAIRS = 4_000_000


def byte_level_entry(entry: str) -> bytes:
    """The bytes of a byte-level vocabulary entry.

    Such entries write printable Latin-1 bytes as themselves and the others, in order, as the
    characters from code point 256 on.
    """
    return bytes([ord(c) if ord(c) < 256 else _UNPRINTABLE[ord(c) - 256] for c in entry])


_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]


class TokenAligner:
    """Both encoders, the bytes of their tokens, and the alignments of windows met so far."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.encode_bytes = WordEncoder(byte_file, plain_specials=True, remembered=REMEMBERED_WORDS)
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        vocabulary = self.encode_bytes.tokenizer
        specials = vocabulary.get_added_tokens_decoder()
        self.bytes_a = [b"" if i in specials else byte_level_entry(vocabulary.id_to_token(i)) for i in range(vocabulary.get_vocab_size())]
        p = self.pieces
        self.bytes_b = [bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i) else b"" if p.is_control(i) else p.id_to_piece(i).replace("▁", " ").encode() for i in range(p.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(b) for b in table]) for table in (self.bytes_a, self.bytes_b))
        self.spaced_a, self.spaced_b = (np.array([b[:1] == b" " for b in table]) for table in (self.bytes_a, self.bytes_b))
        self.names = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.windows: dict[tuple[bytes, bytes], tuple[str, int, np.ndarray, bytes | None]] = {}
        self.older: dict[tuple[bytes, bytes], tuple[str, int, np.ndarray, bytes | None]] = {}

    def align_window(self, a: list[int], b: list[int]) -> tuple[str, int, np.ndarray, bytes | None]:
        """Aligns the ids of one window, whose tokens cover equally many bytes.

        Returns its groups as text, their number, its links as ``a * 2**32 + b``, one per
        overlapping pair, and its bytes, or none if the tokens of both kinds differ in them.
        """
        names, bytes_a, bytes_b = self.names, [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        body = b"".join(bytes_a)
        same = body if body == b"".join(bytes_b) else None
        groups, links = [], []
        i = j = first_a = first_b = 0
        end_a, end_b = len(bytes_a[0]), len(bytes_b[0])
        while True:
            links.append((a[i] << 32) + b[j])
            if end_a == end_b:
                i, j = i + 1, j + 1
                groups.append(",".join([names[k] for k in a[first_a:i]]) + "|" + ",".join([names[k] for k in b[first_b:j]]))
                if i == len(a):
                    return ";".join(groups), len(groups), np.array(links), same
                first_a, first_b = i, j
                end_a, end_b = end_a + len(bytes_a[i]), end_b + len(bytes_b[j])
            elif end_a < end_b:
                i += 1
                end_a += len(bytes_a[i])
            else:
                j += 1
                end_b += len(bytes_b[j])

    def __call__(self, texts: list[str | None]) -> dict[str, list]:
        """Columns ``n_a, n_b, n_groups, n_links, groups, pairs, times`` with one entry per text.

        The tokens of all texts are laid end to end. A place where tokens of both kinds start
        with a space, the tokens before them ending there too, is an anchor; anchors cut the
        ids into windows, which repeat from text to text, so most are only looked up.
        """
        n = len(texts)
        bodies = [np.frombuffer(ids, "<u4") for ids in self.encode_bytes([" " + t if t else "" for t in texts])]
        pieces = [np.array(ids, "<u4") for ids in self.pieces.encode([t or "" for t in texts], num_threads=1)]
        wanted = [b" " + t.encode("utf-8", "replace") if t else b"" for t in texts]
        whole = [k for k, body in enumerate(wanted) if body and self.sizes_a[bodies[k]].sum() == len(body) == self.sizes_b[pieces[k]].sum()]
        out = {"n_a": [0] * n, "n_b": [0] * n, "n_groups": [0] * n, "n_links": [0] * n, "groups": [""] * n, "pairs": [[]] * n, "times": [[]] * n}
        if not whole:
            return out
        a, b = np.concatenate([bodies[k] for k in whole]), np.concatenate([pieces[k] for k in whole])
        body_a, body_b = a.tobytes(), b.tobytes()
        start_a, start_b = (np.cumsum(s) - s for s in (self.sizes_a[a], self.sizes_b[b]))
        at_a, at_b = np.flatnonzero(self.spaced_a[a]), np.flatnonzero(self.spaced_b[b])
        _, in_a, in_b = np.intersect1d(start_a[at_a], start_b[at_b], assume_unique=True, return_indices=True)
        anchors_a, anchors_b = at_a[in_a], at_b[in_b]
        cuts_a, cuts_b = [*(4 * anchors_a).tolist(), len(body_a)], [*(4 * anchors_b).tolist(), len(body_b)]
        if len(self.windows) > REMEMBERED_WINDOWS:
            self.windows, self.older = {}, self.windows
        windows, older, found = self.windows, self.older, []
        for a0, a1, b0, b1 in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:]):
            key = (body_a[a0:a1], body_b[b0:b1])
            window = windows.get(key)
            if window is None:
                window = windows[key] = older.get(key) or self.align_window(*(np.frombuffer(ids, "<u4").tolist() for ids in key))
            found.append(window)
        first_token = np.cumsum([0, *(len(bodies[k]) for k in whole)])
        first_window = np.searchsorted(anchors_a, first_token).tolist()
        for k, lo, hi in zip(whole, first_window, first_window[1:]):
            groups, counts, links, spelled = zip(*found[lo:hi])
            if None in spelled or b"".join(spelled) != wanted[k]:
                continue
            pairs, times = np.unique(np.concatenate(links), return_counts=True)
            out["n_a"][k], out["n_b"][k], out["n_groups"][k], out["n_links"][k] = len(bodies[k]), len(pieces[k]), sum(counts), int(times.sum())
            out["groups"][k], out["pairs"][k], out["times"][k] = ";".join(groups), pairs, times
        return out


@lru_cache(maxsize=1)
def aligner_of(byte_file: str, piece_file: str) -> TokenAligner:
    """One aligner for all tasks of a worker."""
    return TokenAligner(byte_file, piece_file)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Aligns the tokens of every text; one row per row, no shuffle.

    The byte-level vocabulary encodes a space and the text, the word-piece one the text,
    before which it puts the space itself. Returns ``<key>`` with

    * ``n_a, n_b``: the numbers of byte-level and word-piece tokens,
    * ``groups``: the shortest runs of tokens that cover the same bytes, as ``1,2|7;3|8,9``,
      and their number ``n_groups``,
    * ``pairs, times``: the distinct ids whose tokens overlap, as ``a * 2**32 + b``, and how
      often each does; ``n_links`` is the sum of ``times``.

    Null and empty texts, and texts that a vocabulary cannot give back byte for byte, have no
    tokens: zeros and empty values.
    """
    schema = pa.schema([("key", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(byte_file, piece_file)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                columns = aligner(some.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([some.column(0), *[pa.array(columns[f.name], f.type) for f in schema if f.name != "key"]], schema=schema)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(align, "key long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>").withColumnRenamed("key", key)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replaces ``pairs, times`` of aligned texts by how usual their links are in the whole corpus.

    A pair's count is the number of texts that link it. Adds ``n_best``, the links whose count
    is the highest of their byte-level id (ties included), and ``count_sum``, the counts summed
    over all links. Rows with equal keys are rated each for itself. Pairs are counted with
    partial sums in every task, so a frequent one costs a row per task; their table is no
    larger than the product of the vocabularies and is broadcast only if it is short.
    """
    rows = staged(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignment")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = staged(counts.select("pair", "n", (F.col("n") == F.max("n").over(of_a)).alias("best")), "alignment")
    links = rows.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair").join(broadcast_if_few(counts, COUNTED_PAIRS), "pair")
    sums = links.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    rated = rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row")
    return rated.fillna(0, ["n_best", "count_sum"])


def align_tokenizers_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, groups and links between two public vocabularies, its groups as a digest."""
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_texts(read_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
