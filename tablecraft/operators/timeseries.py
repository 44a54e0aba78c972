"""Queries over station readings: the stored series, latest values, day ranges, time
ranges, reducers, epoch-aligned buckets and colour bands.

Readings arrive with a sampling time ``ts`` and an arrival time ``received_at``. A store
with a unique index on ``(station, ts)`` keeps the first arrival, so the *stored*
series is one row per station and timestamp: the one with the smallest ``received_at``.
Everything is keyed by station, so the aggregates shuffle on the station (with map-side
partial aggregation) and never on time alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRICS = ["temperature", "humidity", "pressure"]
READING = ["station", "ts", *METRICS]


def stored_readings(readings: DataFrame, keep_received: bool = False) -> DataFrame:
    """First arrival per ``(station, ts)``; rows without ``ts`` are refused."""
    first = F.min(F.struct("received_at", *METRICS)).alias("_r")
    out = readings.where(F.col("ts").isNotNull()).groupBy("station", "ts").agg(first)
    cols = [F.col("station"), F.col("ts")] + [F.col(f"_r.{m}").alias(m) for m in METRICS]
    if keep_received:
        cols.append(F.col("_r.received_at").alias("received_at"))
    return out.select(*cols)


def latest_reading(stored: DataFrame) -> DataFrame:
    """The reading with the greatest ``ts`` per station, nulls kept."""
    best = F.max_by(F.struct(*READING[1:]), "ts").alias("_r")
    return stored.groupBy("station").agg(best).select("station", *[F.col(f"_r.{c}").alias(c) for c in READING[1:]])


def latest_day_range(stored: DataFrame) -> DataFrame:
    """Max and min temperature since midnight (UTC) of each station's latest reading.

    One aggregate per station and day, then the latest day per station: a single
    shuffle on the station, with no join back to the readings.
    """
    day = bucket_start(F.col("ts"), 24 * 60)
    per_day = stored.groupBy("station", day.alias("day_start")).agg(
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    best = F.max_by(F.struct("day_start", "max_temperature", "min_temperature", "n_readings"), "day_start").alias("_d")
    return per_day.groupBy("station").agg(best).select(
        "station", *[F.col(f"_d.{c}").alias(c) for c in ("day_start", "max_temperature", "min_temperature", "n_readings")])


def in_range(stored: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Readings with ``lo <= ts <= hi``; the filter reaches the Parquet scan."""
    return stored.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") <= F.lit(hi)))


def default_range(now: dt.datetime, hours: int = 6) -> tuple[dt.datetime, dt.datetime]:
    """The last ``hours`` before ``now``, both ends included."""
    return now - dt.timedelta(hours=hours), now


def long_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and metric: ``(..., metric, value)``."""
    return df.unpivot(keys, METRICS, "metric", "value")


def series_reducers(stored: DataFrame) -> DataFrame:
    """Per station and metric: last non-null value, min, max, range and non-null count."""
    lng = long_metrics(stored, ["station", "ts"])
    last = F.max_by("value", F.when(F.col("value").isNotNull(), F.col("ts")))
    agg = lng.groupBy("station", "metric").agg(
        last.alias("last_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count("value").alias("n_values"))
    return agg.select("station", "metric", "last_value", "min_value", "max_value",
                      (F.col("max_value") - F.col("min_value")).alias("value_range"), "n_values")


def bucket_start(ts: Column, minutes: int) -> Column:
    """Start of the epoch-aligned bucket of ``minutes`` that holds ``ts``."""
    width = minutes * 60 * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("bigint") * F.lit(width))


def time_buckets(stored: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per station and non-empty bucket: count and the earliest reading's values."""
    b = stored.withColumn("bucket_start", bucket_start(F.col("ts"), minutes))
    first = F.min_by(F.struct(*METRICS), "ts").alias("_r")
    agg = b.groupBy("station", "bucket_start").agg(F.count(F.lit(1)).alias("n_readings"), first)
    return agg.select("station", "bucket_start", "n_readings", *[F.col(f"_r.{m}").alias(m) for m in METRICS])


# Dashboard colour steps, lowest first; each step's lower bound is included.
TEMPERATURE_BANDS = [(None, "semi-dark-blue"), (20, "semi-dark-yellow"), (30, "semi-dark-orange"), (40, "semi-dark-red")]
HUMIDITY_BANDS = [(None, "green"), (50, "#EAB839"), (75, "red")]


def threshold_bands(stored: DataFrame) -> DataFrame:
    from tablecraft.functions.outcomes import threshold_band
    return stored.select(
        "station", "ts",
        "temperature", threshold_band(F.col("temperature"), TEMPERATURE_BANDS).alias("temperature_band"),
        "humidity", threshold_band(F.col("humidity"), HUMIDITY_BANDS).alias("humidity_band"),
    )


def rollup(stored: DataFrame) -> DataFrame:
    """Hourly and daily figures per station and metric.

    Readings are aggregated once, by hour; hours then count in their own bucket and in their
    day's, so the raw series is shuffled a single time.
    """
    def figures(metric: str):
        value = F.col(metric)
        at = F.when(value.isNotNull(), F.col("ts"))
        return F.struct(F.lit(metric).alias("metric"), F.count(value).alias("n"), F.sum(value).alias("total"), F.min(value).alias("low"),
                        F.max(value).alias("high"), F.min_by(value, at).alias("first"), F.max_by(value, at).alias("last"))

    hours = stored.groupBy("station", bucket_start(F.col("ts"), 60).alias("hour")).agg(F.array(*[figures(m) for m in METRICS]).alias("f"))
    buckets = F.array(F.struct(F.lit("hour").alias("resolution"), F.col("hour").alias("bucket_start")),
                      F.struct(F.lit("day").alias("resolution"), bucket_start(F.col("hour"), 24 * 60).alias("bucket_start")))
    rows = hours.select("station", "hour", "f", F.inline(buckets)).select("station", "hour", "resolution", "bucket_start", F.inline("f"))
    filled = F.when(F.col("n") > 0, F.col("hour"))
    return rows.groupBy("station", "metric", "resolution", "bucket_start").agg(
        F.sum("n").alias("n_values"), F.min_by("first", filled).alias("first_value"), F.max_by("last", filled).alias("last_value"),
        F.min("low").alias("min_value"), F.max("high").alias("max_value"), F.try_divide(F.sum("total"), F.sum("n")).alias("mean_value"))
