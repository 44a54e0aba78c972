"""Rendering values as text: CSV lines, messages, times and fixed-precision numbers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def shortest_text(values: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back as the same double; ``None`` when null."""
    return values.map(lambda v: "None" if pd.isna(v) else repr(float(v)))


@pandas_udf(StringType())
def fixed_10_4(values: pd.Series) -> pd.Series:
    """Right-aligned in 10 characters with exactly 4 decimals, rounded half to even on the
    exact binary value; ``None`` when null."""
    return values.map(lambda v: "None" if pd.isna(v) else format(float(v), "10.4f"))


def utc_wall_clock(ts: Column, spark: SparkSession) -> Column:
    """``ts`` as a zone-less timestamp holding its UTC wall-clock time, whatever the
    session time zone, so that formatting and truncation happen in UTC."""
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))


def format_millis(ts: Column, spark: SparkSession) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC; finer digits are truncated."""
    return F.date_format(utc_wall_clock(ts, spark), "yyyy-MM-dd HH:mm:ss.SSS")


def format_day(ts: Column, spark: SparkSession) -> Column:
    """``yyyy-MM-dd`` of the UTC date."""
    return F.date_format(utc_wall_clock(ts, spark), "yyyy-MM-dd")
