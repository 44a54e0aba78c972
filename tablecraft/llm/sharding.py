"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.tables import staged
from tablecraft.session import read_table

#: Bytes that a stored document takes besides its text.
ROW_OVERHEAD = 16


def assign_shards(docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text", overhead: int = ROW_OVERHEAD) -> DataFrame:
    """Cuts the documents, in order of ``key``, into ``n_shards`` runs of nearly equal bytes.

    Documents are range-partitioned by key. The partitions' byte totals give each partition
    its start on one global byte axis, and a running sum inside the partition places every
    document on it. A document belongs to the shard whose equal share of the axis holds its
    middle, so a shard misses its target by at most about one document.

    Returns ``<key>, size, text_crc32, shard, slot``: size is the text's UTF-8 bytes plus
    ``overhead``, slot counts from 0 within the shard in key order. A null text has no bytes;
    a null key sorts first; rows with equal keys are kept, ordered by checksum and size.
    Shards stay empty if there are fewer documents than shards.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    order = ["key", "text_crc32", "size"]
    slim = docs.select(F.col(key).alias("key"), (F.octet_length(body) + overhead).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    placed = staged(slim.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shards")

    # One row per partition: small whatever the number of documents.
    every_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(every_part), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(every_part), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order)
    running = (placed.join(F.broadcast(starts), "part")
               .withColumn("byte_end", F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("row", F.col("rows_before") + F.row_number().over(within) - 1))
    middle = F.col("byte_end") - F.col("size") / 2
    cut = staged(running.select("key", "size", "text_crc32", "row", F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / F.col("all_bytes"))).cast("int").alias("shard")), "shards")
    first_rows = cut.groupBy("shard").agg(F.min("row").alias("first_row"))
    return cut.join(F.broadcast(first_rows), "shard").select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str, key: str = "doc_id") -> None:
    """Writes the documents below ``path``, one folder ``shard=<n>`` per shard, in slot order."""
    (docs.join(shards.select(key, "shard", "slot"), key)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with each one's place in its shard."""
    shards = assign_shards(read_table(spark, folder, "documents"), 40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
