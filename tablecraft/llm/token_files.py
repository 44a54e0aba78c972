"""Token ids in patched frame-of-reference blocks: writing, reading and per-document digests."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.session import new_run_dir, read_table

#: Tokens in one block, and the share of a block's values that its bit width must hold.
BLOCK = 128
PACKED_SHARE = 0.9
#: A block of width w fills this many 64-bit lanes times w.
_LANES = BLOCK // 64
#: A row of the file holds whole documents, up to about this many tokens.
SEGMENT_TOKENS = 1 << 20
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_500_000

_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("n_tokens", pa.int64()), ("bases", pa.binary()), ("widths", pa.binary()), ("block_starts", pa.binary()), ("packed", pa.binary()),
    ("patch_counts", pa.binary()), ("patch_places", pa.binary()), ("patch_values", pa.binary()),
])
_SEGMENT_SQL = ("part int, segment long, doc_ids array<long>, doc_tokens array<long>, n_tokens long, bases binary, widths binary, "
                "block_starts binary, packed binary, patch_counts binary, patch_places binary, patch_values binary")


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Packs unsigned 32-bit ids into blocks of ``BLOCK`` values.

    Each block subtracts its minimum and keeps the low bits of every value at the width that
    holds ``PACKED_SHARE`` of them. The high bits of the rest go to a patch list. The byte
    offset of every block is kept, so one block can be read alone.
    """
    n_blocks = -(-len(ids) // BLOCK)
    values = np.zeros(n_blocks * BLOCK, np.uint32)
    values[: len(ids)] = ids
    if len(ids):
        values[len(ids):] = ids[-1]
    values = values.reshape(n_blocks, BLOCK)
    bases = values.min(axis=1) if n_blocks else np.zeros(0, np.uint32)
    rest = values - bases[:, None]
    at = int(np.ceil(PACKED_SHARE * BLOCK)) - 1
    typical = np.partition(rest, at, axis=1)[:, at] if n_blocks else bases
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    high = rest >> widths[:, None].astype(np.uint64) if n_blocks else rest
    blocks, places = np.nonzero(high)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * _LANES)])
    packed = np.zeros(starts[-1], "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        low = (rest[rows] & np.uint32((1 << width) - 1)).T.astype(np.uint64)
        lanes = np.zeros((width * _LANES, len(rows)), np.uint64)
        for k in range(BLOCK):
            lane, shift = divmod(k * width, 64)
            lanes[lane] |= low[k] << np.uint64(shift)
            if shift + width > 64:
                lanes[lane + 1] |= low[k] >> np.uint64(64 - shift)
        packed[starts[rows][:, None] + np.arange(width * _LANES)] = lanes.T
    return {
        "bases": bases.astype("<u4").tobytes(), "widths": widths.tobytes(), "block_starts": (starts[:-1] * 8).astype("<u8").tobytes(), "packed": packed.tobytes(),
        "patch_counts": np.bincount(blocks, minlength=n_blocks).astype(np.uint8).tobytes(), "patch_places": places.astype(np.uint8).tobytes(),
        "patch_values": high[blocks, places].astype("<u4").tobytes(),
    }


def unpack(n: int, bases: bytes, widths: bytes, block_starts: bytes, packed: bytes, patch_counts: bytes, patch_places: bytes, patch_values: bytes) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    base, width = np.frombuffer(bases, "<u4"), np.frombuffer(widths, np.uint8)
    starts, body = np.frombuffer(block_starts, "<u8").astype(np.int64) // 8, np.frombuffer(packed, "<u8")
    out = np.zeros((len(base), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        lanes = np.ascontiguousarray(body[starts[rows][:, None] + np.arange(w * _LANES)].T)
        low = np.zeros((BLOCK, len(rows)), np.uint64)
        for k in range(BLOCK):
            lane, shift = divmod(k * w, 64)
            low[k] = lanes[lane] >> np.uint64(shift)
            if shift + w > 64:
                low[k] |= lanes[lane + 1] << np.uint64(64 - shift)
        out[rows] = (low & np.uint64((1 << w) - 1)).T
    blocks = np.repeat(np.arange(len(base)), np.frombuffer(patch_counts, np.uint8))
    out[blocks, np.frombuffer(patch_places, np.uint8)] |= np.frombuffer(patch_values, "<u4") << width[blocks].astype(np.uint32)
    return (out + base[:, None]).reshape(-1)[:n]


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    The vocabulary's split pattern never joins a visible character to a following space, so
    a text may be cut before every space that a visible character follows. Texts with other
    spacing are encoded whole. With ``plain_specials``, the names of special tokens are
    encoded like any other text; otherwise they become those tokens, as in the library.
    """

    def __init__(self, tokenizer_file: str, plain_specials: bool = False, remembered: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain_specials
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.odd_spacing = re.compile(r" (?=\s|$)")

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            if self.odd_spacing.search(text):
                yield self._encode([text])[0]
                continue
            first, *rest = text.split(" ")
            known = self.known
            new = [w for w in set(rest) if w not in known]
            if new:
                if len(known) > self.remembered:
                    known.clear()
                    new = list(set(rest))
                known.update(zip(new, self._encode([" " + w for w in new])))
            yield self._encode([first])[0] + b"".join([known[w] for w in rest])


@lru_cache(maxsize=1)
def encoder_of(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker, so that each word is encoded once."""
    return WordEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every document, in order of ``key``, and writes the ids below ``path``.

    The files are Parquet containers: each row is a segment of whole documents, with their
    keys, token counts and packed blocks. Parts follow each other in key order, as do the
    segments of a part. Each document's ids end with ``end_id``. A null text is encoded as an
    empty one; rows with equal keys are all kept, ordered by text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, segment, keys, bodies, size = None, 0, [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(bodies), "<u4")
            row = {"part": part, "segment": segment, "doc_ids": keys, "doc_tokens": [len(b) // 4 for b in bodies], "n_tokens": len(ids)} | pack(ids)
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

        for batch in batches:
            part = batch.column(2)[0].as_py() if batch.num_rows else part
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for k, ids in zip(some.column(0).to_pylist(), encoder([t or "" for t in some.column(1).to_pylist()])):
                    keys.append(k)
                    bodies.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield row()
                        segment, keys, bodies, size = segment + 1, [], [], 0
        if keys:
            yield row()

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, _SEGMENT_SQL).write.parquet(path)


def read_token_digests(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Unpacks the files below ``path`` and returns one row per document.

    ``<key>, start, n_tokens, ids_crc32``: the number of ids of all documents before it, its
    own number and the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["n_tokens"], *(row[c] for c in ("bases", "widths", "block_starts", "packed", "patch_counts", "patch_places", "patch_values"))).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array([row["segment"]] * len(ends), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts, pa.int64()), pa.array(row["doc_tokens"], pa.int64()), pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64()),
                ], names=["part", "segment", key, "offset", "n_tokens", "ids_crc32"])

    # One row per segment of about a million tokens: parts are summed first, then segments within a part.
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    segments = files.select("part", "segment", "n_tokens")
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    starts = (segments.withColumn("in_part", F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("segment"))), F.lit(0)))
              .join(F.broadcast(parts), "part").select("part", "segment", (F.col("part_start") + F.col("in_part")).alias("segment_start")))
    rows = files.mapInArrow(digest, f"part int, segment long, `{key}` long, offset long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "segment"]).select(key, (F.col("segment_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token ids, reads the files back and digests each document."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary, end_id=2)
    return read_token_digests(spark, path)
