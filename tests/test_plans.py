"""Plan shape, round trips and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import data_dir
from oracle import normalise
from railyard.operators import realtime as rt
from railyard.operators import timetable as q
from railyard.plans import quality_jobs, realtime_jobs, schedule_jobs, timetable_jobs
from railyard.sources.gtfs import cleaned

LAZY_JOBS = [
    (timetable_jobs, ["peak_hours", "busiest_platforms", "morning_destinations", "service_frequency",
                      "frequency_breakdown", "accessibility_audit"]),
    (quality_jobs, ["conform_types", "key_violations", "foreign_key_orphans", "column_fill_rate",
                    "stop_hierarchy_audit", "service_calendar_audit"]),
    (schedule_jobs, ["service_dates", "dated_departures_per_hour", "daily_trip_counts",
                     "station_rollup_calls", "translated_stop_names", "route_stop_patterns",
                     "trip_summary", "segment_run_times", "route_headways", "stop_activity"]),
    (realtime_jobs, ["trip_snapshot_headers", "alert_texts", "latest_stop_update",
                     "realtime_match_rate", "route_delay_summary", "delay_outliers",
                     "alert_lifecycle", "snapshot_row_counts"]),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(m, n) for m, names in LAZY_JOBS for n in names])
def test_no_python_or_cartesian_nodes(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_filters_and_columns_reach_the_scan(spark):
    trips = cleaned(spark, data_dir("sf0.001"), "trips", distinct=False)
    df = trips.where(F.col("route_id").isNotNull()).select("route_id")
    plan = _plan(df)
    assert "PushedFilters" in plan and "ReadSchema: struct<route_id:string>" in plan


def test_stop_updates_json_round_trip(spark):
    root = data_dir("sf0.001")
    updates = rt.stop_updates_wide(realtime_jobs.trip_polls(spark, root))
    # Rebuild one document per stored poll from the flat rows and parse it again.
    per_entity = updates.groupBy("snapshot_id", "entity_pos", "trip_id", "trip_start_time",
                                 "trip_start_date").agg(
        F.sort_array(F.collect_list(F.struct(
            "update_pos",
            F.struct(F.col("stop_id").alias("stopId"), F.col("stop_sequence").alias("stopSequence"),
                     F.col("schedule_relationship").alias("scheduleRelationship"),
                     F.struct(F.col("arrival_time").alias("time"),
                              F.col("arrival_delay").alias("delay")).alias("arrival"),
                     F.struct(F.col("departure_time").alias("time"),
                              F.col("departure_delay").alias("delay")).alias("departure"),
                     ).alias("u")))).alias("ups"))
    docs = per_entity.groupBy("snapshot_id").agg(F.sort_array(F.collect_list(F.struct(
        "entity_pos",
        F.struct(F.struct(F.col("trip_id").alias("tripId"), F.col("trip_start_time").alias("startTime"),
                          F.col("trip_start_date").alias("startDate")).alias("trip"),
                 F.transform("ups", lambda x: x["u"]).alias("stopTimeUpdate")).alias("tripUpdate"),
    ))).alias("ents")).select(
        F.col("snapshot_id").alias("poll_id"), F.lit("x").alias("file_name"),
        F.current_timestamp().alias("fetched_at"), F.current_timestamp().alias("landed_at"),
        F.to_json(F.struct(F.transform("ents", lambda e: e.dropFields("entity_pos")).alias("entity")))
        .alias("body"),
    )
    again = rt.stop_updates(rt.valid(rt.parse_trip_polls(docs)))
    assert normalise([tuple(r) for r in again.collect()]) == normalise(
        [tuple(r) for r in rt.stop_updates(realtime_jobs.trip_polls(spark, root)).collect()])


def test_frequency_classes_partition_services(spark):
    cd = cleaned(spark, data_dir("sf0.01"), "calendar_dates")
    classified = q.service_frequency(cd)
    services = cd.where("exception_type = '1'").select("service_id").distinct().count()
    assert classified.count() == services
    assert q.frequency_breakdown(classified).agg(F.sum("nb_services")).first()[0] == services


def test_repartitioning_changes_no_result(spark):
    root = data_dir("sf0.01")
    st = cleaned(spark, root, "stop_times")
    base = normalise([tuple(r) for r in q.peak_hours(st, k=24).collect()])
    shuffled = normalise([tuple(r) for r in q.peak_hours(st.repartition(13, "stop_id"), k=24).collect()])
    assert base == shuffled
