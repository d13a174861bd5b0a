"""Timetable analytics jobs over a folder of raw timetable tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from railyard.operators import calendars
from railyard.operators import schedule as sc
from railyard.session import checkpoint_root
from railyard.sources.gtfs import cleaned, read_table


def _running(spark: SparkSession, root: str) -> DataFrame:
    return sc.service_dates(cleaned(spark, root, "calendar"), cleaned(spark, root, "calendar_dates"))


def service_dates(spark: SparkSession, root: str) -> DataFrame:
    return _running(spark, root)


def dated_departures_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return sc.dated_departures_per_hour(
        cleaned(spark, root, "stop_times", columns=("trip_id", "departure_time")),
        cleaned(spark, root, "trips", columns=("trip_id", "service_id")), _running(spark, root)
    )


def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return sc.daily_trip_counts(
        cleaned(spark, root, "stop_times", columns=("trip_id",)),
        cleaned(spark, root, "trips", columns=("trip_id", "service_id")), _running(spark, root)
    )


def station_rollup_calls(spark: SparkSession, root: str) -> DataFrame:
    return sc.station_rollup_calls(
        cleaned(spark, root, "stop_times", columns=("trip_id", "stop_id")), cleaned(spark, root, "stops"))


def station_hourly_departures(spark: SparkSession, root: str) -> DataFrame:
    return sc.station_hourly_departures(
        cleaned(spark, root, "stop_times", columns=("trip_id", "stop_id", "departure_time")), cleaned(spark, root, "stops")
    )


def translated_stop_names(spark: SparkSession, root: str) -> DataFrame:
    return sc.translated_stop_names(cleaned(spark, root, "stops"), cleaned(spark, root, "translations"))


def route_stop_patterns(spark: SparkSession, root: str) -> DataFrame:
    return sc.route_stop_patterns(cleaned(spark, root, "trips"), cleaned(spark, root, "stop_times"))


def trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return sc.trip_summary(cleaned(spark, root, "stop_times"))


def segment_run_times(spark: SparkSession, root: str) -> DataFrame:
    return sc.segment_run_times(cleaned(spark, root, "stop_times"))


def platform_dwell(spark: SparkSession, root: str) -> DataFrame:
    return sc.platform_dwell(cleaned(spark, root, "stop_times"))


def route_headways(spark: SparkSession, root: str) -> DataFrame:
    return sc.route_headways(cleaned(spark, root, "stop_times"), cleaned(spark, root, "trips"))


def stop_activity(spark: SparkSession, root: str) -> DataFrame:
    return sc.stop_activity(cleaned(spark, root, "stop_times"), cleaned(spark, root, "trips"))


def calendar_pattern_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Write ``calendar`` and ``calendar_dates`` anew with weekday patterns; returns the patterns.

    The new tables go to a new folder under the shared checkpoint folder.  They must give
    the same running dates as the old ones, or an error is raised.
    """
    out = f"{checkpoint_root(spark)}/calendar-{uuid.uuid4().hex}"
    running = _running(spark, root).checkpoint()
    patterns = calendars.weekday_patterns(running)
    calendars.declared_calendar(patterns).write.parquet(f"{out}/calendar.parquet")
    calendars.declared_exceptions(patterns, running).write.parquet(f"{out}/calendar_dates.parquet")
    rebuilt = sc.service_dates(read_table(spark, out, "calendar"), read_table(spark, out, "calendar_dates"))
    if not rebuilt.exceptAll(running).unionByName(running.exceptAll(rebuilt)).isEmpty():
        raise RuntimeError(f"the calendar rebuilt in {out} gives other running dates than {root}")
    return patterns
