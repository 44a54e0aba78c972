"""Text files as numbered lines, and web addresses as numbered lines.

Spark's text source has no row index, so line numbers come from the scan itself: every
line gets a monotonically increasing id in the scan's own stage (before any filter or
shuffle), which is consecutive within a file split. Per split, the count and the first
id form a small table (one row per split); running sums of the counts within each file
give each split's offset, and ``line_no = offset + id - first_id + 1``. The file reader
drops a leading UTF-8 byte-order mark, so each file's first three bytes are checked in a
distributed pass over the file list and the mark is put back on line 1.
"""

from __future__ import annotations

import io
import json
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

BOM = "﻿"
LINES_SCHEMA = "source string, line_no bigint, line string"


def _open_binary(path: str):
    """Opens a file URI or path for reading bytes, locally or through Arrow's file systems."""
    parsed = urllib.parse.urlparse(path)
    if parsed.scheme in ("", "file"):
        return open(urllib.parse.unquote(parsed.path), "rb")
    import pyarrow.fs as pafs
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_stream(inner)


def _bom_flags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        flags = []
        for p in b["file_path"]:
            with _open_binary(p) as f:
                flags.append(f.read(3) == BOM.encode("utf-8"))
        yield pd.DataFrame({"file_path": b["file_path"], "has_bom": flags})


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(source, line_no, line)`` for every line of the files, numbered from 1 in file
    order with the header and empty lines counted, whatever the number of splits."""
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths))
    scanned = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("source"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = scanned.groupBy("file_path", "block_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    files = splits.select("file_path").distinct().mapInPandas(_bom_flags, "file_path string, has_bom boolean")
    splits = splits.join(files, "file_path")
    # One row per file split: its size is bounded by input size over split size.
    j = scanned.join(F.broadcast(splits.select("file_path", "block_start", "_first", "_offset", "has_bom")), ["file_path", "block_start"])
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    line = F.when((line_no == 1) & F.col("has_bom") & ~F.col("line").startswith(BOM), F.concat(F.lit(BOM), "line")).otherwise(F.col("line"))
    return j.select("source", line_no.alias("line_no"), line.alias("line"))


def address_name(url: str) -> str:
    """The last path segment of a web address."""
    return urllib.parse.unquote(urllib.parse.urlparse(url).path.rstrip("/").rsplit("/", 1)[-1])


def check_addresses(urls: Sequence[str], timeout: float = 30.0) -> None:
    """Fails, naming the address, unless every address answers with success."""
    for url in urls:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None)
                if status not in (None, 200) or (status is None and urllib.parse.urlparse(url).scheme not in ("file",)):
                    raise OSError(f"status {status}")
        except Exception as exc:
            raise RuntimeError(f"address did not answer with success: {url} ({exc})") from exc


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class UrlLinesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition):
        with urllib.request.urlopen(partition.url, timeout=self.timeout) as resp:
            status = getattr(resp, "status", None)
            if status not in (None, 200):
                raise RuntimeError(f"address did not answer with success: {partition.url} (status {status})")
            # Universal newlines: \n, \r\n and \r all end a line, as in the file reader.
            text = io.TextIOWrapper(resp, encoding="utf-8", newline=None)
            name = address_name(partition.url)
            for n, line in enumerate(text, start=1):
                yield (name, n, line[:-1] if line.endswith("\n") else line)


class UrlLines(DataSource):
    """Numbered lines of web addresses, one input partition (task) per address; each task
    streams its body line by line."""

    @classmethod
    def name(cls) -> str:
        return "tablecraft_url_lines"

    def schema(self) -> str:
        return LINES_SCHEMA

    def reader(self, schema):
        return UrlLinesReader(self.options)


def read_url_lines(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """``(source, line_no, line)`` of every address, after checking that each answers."""
    check_addresses(urls)
    spark.dataSource.register(UrlLines)
    return spark.read.format(UrlLines.name()).option("urls", json.dumps(list(urls))).load()


def _is_web(path: str) -> bool:
    return urllib.parse.urlparse(path).scheme in ("http", "https", "ftp")


def check_text_inputs(spark: SparkSession, paths: Sequence[str]) -> None:
    """Fails, naming the first input that cannot be opened: a web address or a file in any store that Spark reads."""
    check_addresses([p for p in paths if _is_web(p)])
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        if not _is_web(p):
            path = jvm.org.apache.hadoop.fs.Path(p)
            try:
                path.getFileSystem(conf).open(path).close()
            except Exception as exc:
                raise RuntimeError(f"input cannot be read: {p}") from exc


def read_text_inputs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(source, line_no, line)`` of files and web addresses together."""
    web, files = [p for p in paths if _is_web(p)], [p for p in paths if not _is_web(p)]
    tables = ([read_numbered_lines(spark, files)] if files else []) + ([read_url_lines(spark, web)] if web else [])
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])
