"""Field diagnostics over the three line tables: raw fields and cleaned fields per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.fields import clean_fields, split_fields
from tablecraft.operators.records import SPECS, spread
from tablecraft.session import read_table


def _split_all(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for table, spec in SPECS.items():
        lines = spread(read_table(spark, folder, table))
        df = lines.select(F.lit(table).alias("table_name"), "source", "line_no", split_fields(F.col("line"), spec.sep).alias("fields"))
        out = df if out is None else out.unionByName(df)
    return out


def split_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    df = _split_all(spark, folder)
    return df.select("table_name", "source", "line_no", F.size("fields").alias("field_count"), "fields")


def clean_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    df = _split_all(spark, folder)
    return df.select("table_name", "source", "line_no", clean_fields("fields").alias("cleaned"))
