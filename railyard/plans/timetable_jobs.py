"""Jobs that run the timetable questions over a folder of raw timetable tables.

Each job takes a session and the folder holding ``<table>.parquet`` files and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.operators import timetable as q
from railyard.sources.gtfs import cleaned


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return q.peak_hours(cleaned(spark, root, "stop_times"))


def busiest_platforms(spark: SparkSession, root: str) -> DataFrame:
    return q.busiest_platforms(
        cleaned(spark, root, "stop_times"), cleaned(spark, root, "stops"), q.HUB_NAMES
    )


def morning_destinations(spark: SparkSession, root: str) -> DataFrame:
    return q.morning_destinations(cleaned(spark, root, "trips"), cleaned(spark, root, "stop_times"))


def service_frequency(spark: SparkSession, root: str) -> DataFrame:
    return q.service_frequency(cleaned(spark, root, "calendar_dates"))


def frequency_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return q.frequency_breakdown(q.service_frequency(cleaned(spark, root, "calendar_dates")))


def accessibility_audit(spark: SparkSession, root: str) -> DataFrame:
    return q.accessibility_audit(cleaned(spark, root, "trips"), cleaned(spark, root, "routes"))
