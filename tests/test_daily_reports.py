"""Daily route performance, delay gains, alert coverage and the key audit on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from railyard.operators import  quality

WIDE = ("snapshot_id bigint, fetched_at timestamp, trip_id string, trip_start_date string, stop_id string, "
        "stop_sequence int, arrival_delay int, departure_delay int, entity_pos int, update_pos int")


def at(hour, day=10):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_reference_audit_counts_rows_and_keeps_seven_keys(spark):
    tables = {
        "stop_updates": spark.createDataFrame(
            [(1, "t", "a"), (1, "t", "a"), (1, "x", None), (2, "x", "b")],
            "snapshot_id bigint, trip_id string, stop_id string"),
        "trip_headers": spark.createDataFrame([(1,)], "snapshot_id bigint"),
        "trips": spark.createDataFrame([("t",), ("t",)], "trip_id string"),
        "stops": spark.createDataFrame([("A",)], "stop_id string"),
    }
    found = {(r.child_table, r.child_key): tuple(r)[3:] for r in quality.realtime_reference_audit(tables).collect()}
    assert len(found) == 7
    assert found["realtime_stop_updates", "snapshot_id"] == (4, 1, 1)
    assert found["realtime_stop_updates", "trip_id"] == (4, 2, 1)
    assert found["realtime_stop_updates", "stop_id"] == (3, 3, 2)
    assert found["realtime_alert_texts", "snapshot_id,alert_id"] == (0, 0, 0)
