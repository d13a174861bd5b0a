"""Quality and schedule reports against their DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from builders import data_dir
from oracle import assert_same
from railyard.operators import quality, schedule
from railyard.plans import quality_jobs, schedule_jobs

QUALITY = ["clean_cells", "conform_types", "required_field_violations", "key_violations",
           "foreign_key_orphans", "column_fill_rate", "constant_columns", "stop_hierarchy_audit",
           "service_calendar_audit"]
SCHEDULE = ["service_dates", "dated_departures_per_hour", "daily_trip_counts",
            "station_rollup_calls", "station_hourly_departures", "translated_stop_names",
            "route_stop_patterns", "trip_summary", "segment_run_times", "platform_dwell",
            "route_headways", "stop_activity"]


def _folder(sf):
    folder = data_dir(sf)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} tables")
    return folder


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUALITY)
def test_quality_report(spark, name, sf):
    folder = _folder(sf)
    assert_same(getattr(quality_jobs, name)(spark, folder), getattr(quality, name.upper() + "_SQL"),
                folder)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SCHEDULE)
def test_schedule_report(spark, name, sf):
    folder = _folder(sf)
    assert_same(getattr(schedule_jobs, name)(spark, folder),
                getattr(schedule, name.upper() + "_SQL"), folder)
