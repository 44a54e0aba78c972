"""Shards are contiguous, complete and nearly equal."""

from zlib import crc32

from tablecraft.llm.sharding import assign_shards, write_shards
from tests.llm.conftest import prose


def test_shards(spark, odd_docs, no_docs, scratch):
    rows = [(i * 3, prose(i, i % 50)) for i in range(900)] + [(5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = sorted(assign_shards(docs, 7).collect())
    assert [(r["doc_id"], r["size"], r["text_crc32"]) for r in out] == [(i, len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t in rows]
    shards = [r["shard"] for r in out]
    assert shards == sorted(shards) and set(shards) == set(range(7))
    assert all(r["slot"] == n - shards.index(r["shard"]) for n, r in enumerate(out))
    sizes = [sum(r["size"] for r in out if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in out)
    write_shards(docs, assign_shards(docs, 7), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards/shard=3").count() == shards.count(3)
    assert assign_shards(odd_docs, 40).count() == odd_docs.count() and assign_shards(no_docs, 4).count() == 0
