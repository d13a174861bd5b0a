"""Data-quality jobs over a folder of raw timetable tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.operators import quality as qa
from railyard.sources.gtfs import cleaned, read_table

PROFILED = ("agency", "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates",
            "transfers", "translations")


def _tables(spark: SparkSession, root: str, names, distinct: bool = False) -> dict[str, DataFrame]:
    return {n: cleaned(spark, root, n, distinct=distinct) for n in names}


def clean_cells(spark: SparkSession, root: str) -> DataFrame:
    return qa.clean_cells(read_table(spark, root, "stop_times"))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    return qa.conform_types(_tables(spark, root, (
        "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates", "transfers")))


def required_field_violations(spark: SparkSession, root: str) -> DataFrame:
    return qa.required_field_violations(_tables(spark, root, (
        "agency", "calendar", "calendar_dates", "routes", "trips", "stop_times", "translations")))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return qa.key_violations(_tables(spark, root, (
        "agency", "calendar", "calendar_dates", "routes", "stops", "trips", "stop_times")))


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    return qa.foreign_key_orphans(_tables(spark, root, (
        "calendar", "calendar_dates", "routes", "agency", "stops", "trips", "stop_times",
        "transfers")))


def column_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    return qa.column_fill_rate(_tables(spark, root, PROFILED))


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    return qa.constant_columns(_tables(spark, root, PROFILED))


def stop_hierarchy_audit(spark: SparkSession, root: str) -> DataFrame:
    return qa.stop_hierarchy_audit(cleaned(spark, root, "stops"))


def service_calendar_audit(spark: SparkSession, root: str) -> DataFrame:
    return qa.service_calendar_audit(
        cleaned(spark, root, "calendar"), cleaned(spark, root, "calendar_dates")
    )
