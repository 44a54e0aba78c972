"""Station-reading jobs over a folder holding ``readings``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.formatting import fixed_10_4, format_day, format_millis, shortest_text
from tablecraft.operators import alerts, timeseries
from tablecraft.session import read_table

# The report's "now": the end of the readings, and the default range is the 6 hours before it.
REPORT_NOW = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.stored_readings(read_table(spark, folder, "readings"))


def latest_reading_job(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.latest_reading(_stored(spark, folder))


def latest_day_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.latest_day_range(_stored(spark, folder))


def readings_in_range_job(spark: SparkSession, folder: str, now: dt.datetime = REPORT_NOW, hours: int = 6) -> DataFrame:
    lo, hi = timeseries.default_range(now, hours)
    return timeseries.in_range(_stored(spark, folder), lo, hi)


def series_reducers_job(spark: SparkSession, folder: str, now: dt.datetime = REPORT_NOW, hours: int = 6) -> DataFrame:
    lo, hi = timeseries.default_range(now, hours)
    return timeseries.series_reducers(timeseries.in_range(_stored(spark, folder), lo, hi))


def time_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.time_buckets(_stored(spark, folder), 30)


def threshold_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.threshold_bands(_stored(spark, folder))


def threshold_rule_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.breaching_windows(_stored(spark, folder))


def alert_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_transitions(_stored(spark, folder))


def alert_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The alert history as episodes with their start, end and peak value."""
    return alerts.alert_episodes(_stored(spark, folder))


def current_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    stored = _stored(spark, folder)
    return alerts.current_alerts(alerts.current_states(alerts.alert_transitions(stored), stored))


def conditions_report(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """The current-conditions figures of each station as formatted text."""
    latest = timeseries.latest_reading(stored)
    day = timeseries.latest_day_range(stored)
    j = latest.join(day, "station")
    return j.select(
        "station",
        format_millis(F.col("ts"), spark).alias("time_text"),
        shortest_text("temperature").alias("temperature_text"),
        shortest_text("humidity").alias("humidity_text"),
        shortest_text("pressure").alias("pressure_text"),
        fixed_10_4("max_temperature").alias("max_text"),
        fixed_10_4("min_temperature").alias("min_text"),
        format_day(F.col("day_start"), spark).alias("day_text"),
    )


def conditions_report_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return conditions_report(spark, _stored(spark, folder))


def readings_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.rollup(_stored(spark, folder))
