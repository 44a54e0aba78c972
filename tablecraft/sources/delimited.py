"""Delimited text with a header: every column as text, or with inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Header-named delimited files, every column text; header names are trimmed.

    Quotes are ``"`` and a quote inside a quoted value is doubled. Empty lines are
    skipped, rows of another width are padded or cut, empty fields are null.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
          .option("mode", "PERMISSIVE").option("inferSchema", False).csv(path))
    return df.toDF(*[c.strip() for c in df.columns])


def read_inferred(spark: SparkSession, path: str, sep: str = ";", null_value: str = "NA",
                  types: dict[str, str] | None = None, sampling_ratio: float = 1.0) -> DataFrame:
    """Header-named delimited text with inferred column types; ``null_value`` and empty
    fields are null. ``types`` widens or fixes chosen columns after inference (an id that
    must be ``bigint`` however small its values). Inference reads the sampled rows once
    before the real scan; a ratio of 1 makes integer-or-not decisions exact."""
    df = (spark.read.option("header", True).option("sep", sep).option("inferSchema", True)
          .option("nullValue", null_value).option("samplingRatio", sampling_ratio).csv(path))
    df = df.toDF(*[c.strip() for c in df.columns])
    for name, t in (types or {}).items():
        df = df.withColumn(name, F.col(name).cast(t))
    return df
