"""The stored database: tables by name, rows set aside, reruns, and reports without a shuffle."""

from __future__ import annotations

import os
import uuid

from builders import frame
from railyard.operators.schedule import trip_summary
from railyard.plans.database import build_database

POLL = "poll_id bigint, file_name string, fetched_at timestamp, landed_at timestamp, body string"


def polls(spark, bodies):
    rows = spark.createDataFrame([(i, b) for i, b in bodies], "poll_id bigint, body string")
    return rows.selectExpr("poll_id", "'x' AS file_name", "timestamp_seconds(1741000000 + poll_id) AS fetched_at",
                           "timestamp_seconds(1741000900) AS landed_at", "body")


def test_database_keeps_faulty_rows_aside_and_stores_nothing_twice(spark, scratch_dir):
    # Made-up feed: a repeated stop, a trip without a route, a call at an unknown stop, and one bad poll of each feed.
    stops = [{"stop_id": "A", "stop_name": "one"}, {"stop_id": "A", "stop_name": "two"}, {"stop_id": "B"}, {"stop_id": "B"}]
    feed = {
        "stops": frame(spark, "stops", stops, distinct=False),
        "trips": frame(spark, "trips", [{"trip_id": "T", "route_id": "R", "service_id": "S"},
                                        {"trip_id": "T", "service_id": "S"}, {"trip_id": "U", "service_id": "S"}]),
        "stop_times": frame(spark, "stop_times", [
            {"trip_id": t, "stop_id": s, "stop_sequence": q, "departure_time": "08:00:00"}
            for t in ("T", "U") for s, q in (("A", "1"), ("B", "02"), ("B", "2"), ("Z", "3"))]),
    }
    trip = '{"entity": [{"tripUpdate": {"trip": {"tripId": "T"}, "stopTimeUpdate": [{"stopId": "B"}, {"stopId": "Z"}]}}]}'
    alert = '{"entity": [{"id": "a", "alert": {"cause": 1, "activePeriod": [{"start": 5}]}}]}'
    trip_polls = polls(spark, [(1, trip), (2, "{}"), (3, "{"), (3, "{"), (1, trip)])
    alert_polls = polls(spark, [(7, alert), (8, '{"entity": [{}]}')])
    name, root = f"test_{uuid.uuid4().hex}", os.path.join(scratch_dir, "database")

    def build(trips):
        return {r.table_name: (r.n_rows, r.n_rejected)
                for r in build_database(spark, feed, trips, alert_polls, name, root, buckets=3).collect()}

    first = build(trip_polls)
    assert len(first) == 17
    assert first["stops"] == (1, 2) and first["trips"] == (0, 3) and first["stop_times"] == (6, 0)
    assert first["realtime_snapshots"] == (2, 1) and first["realtime_stop_updates"] == (2, 0)
    assert first["realtime_alert_snapshots"] == (1, 1) and first["realtime_alerts"] == (1, 0)
    assert first["realtime_alert_periods"] == (1, 0) and first["agency"] == (0, 0)
    assert build(trip_polls) == first
    later = build(trip_polls.unionByName(polls(spark, [(4, trip)])))
    assert later["realtime_snapshots"] == (3, 1) and later["realtime_stop_updates"] == (4, 0)

    reasons = {(r.table_name, r.reason) for r in spark.table(f"{name}.rejected_rows").collect()}
    assert reasons == {("stops", "repeated key"), ("trips", "missing value"), ("trips", "repeated key")}
    missing = {(r.child_table, r.child_key) for r in spark.table(f"{name}.missing_parents").collect()}
    assert {("stop_times", "stop_id"), ("stop_times", "trip_id"), ("realtime_stop_updates", "stop_id")} <= missing
    assert spark.table(f"{name}.stop_times").schema["stop_sequence"].dataType.simpleString() == "int"

    calls = spark.table(f"{name}.stop_times")
    summary = {r.trip_id: r.n_calls for r in trip_summary(calls).collect()}
    assert summary == {"T": 3, "U": 3}
    plan = trip_summary(calls)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan or "Aggregate" in plan
    assert "Exchange hashpartitioning" not in plan
