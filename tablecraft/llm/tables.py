"""Helpers shared by the corpus operators: staged tables and joins of checked size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import new_run_dir

#: Rows of at most a few dozen bytes each that are shipped to every task.
BROADCAST_ROWS = 500_000


def staged(df: DataFrame, job: str, **options: int) -> DataFrame:
    """Writes ``df`` below the shared folder and reads it back.

    This cuts the lineage and survives lost executors; several later steps read the table
    without computing it again. ``options`` go to the Parquet writer.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_sent_to_python(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this, Python tasks that start get at most ``rows`` rows at once: for rows of megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def broadcast_if_few(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks an already staged table of narrow rows for a broadcast if it has at most ``max_rows``.

    Beyond that the join stays a shuffled one, whose skewed partitions adaptive execution splits.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table
