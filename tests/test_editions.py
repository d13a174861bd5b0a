"""Timetable editions, rebuilt calendars and transfers within one trip, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from builders import data_dir, frame
from railyard.plans import editions, schedule_jobs
from railyard.schemas import WEEKDAYS


def call(trip, seq, **more):
    return {"trip_id": trip, "stop_sequence": seq, "stop_id": "s", **more}


def test_edition_changes_compare_sets_of_typed_rows(spark, scratch_dir):
    old = {
        "trips": [{"trip_id": "same", "direction_id": "1"}, {"trip_id": "gone"}, {"trip_id": "sign", "trip_headsign": "A"},
                  {"trip_id": None, "route_id": "x"}],
        "stop_times": [call("same", "1"), call("same", "2"), call("calls", "1"), call("calls", "2"),
                       call("calls", None, stop_headsign="a"), call("twice", "1"), call("twice", "1", stop_headsign="b")],
    }
    new = {
        "trips": [{"trip_id": "same", "direction_id": "01"}, {"trip_id": "same", "direction_id": "1"},
                  {"trip_id": "sign", "trip_headsign": "a"}],
        "stop_times": [call("same", "02"), call("same", " 1"), call("calls", "1"), call("calls", "3"), call("calls", "4"),
                       call("calls", None), call("twice", "1"), call("fresh", "1")],
    }
    stored = []
    for name, tables in (("old", old), ("new", new)):
        editions.store_edition({n: frame(spark, n, r, distinct=False) for n, r in tables.items()}, scratch_dir, name)
        stored.append(editions.read_edition(spark, scratch_dir, name))
    assert {tuple(r) for r in editions.edition_changes(*stored).collect()} == {
        ("gone", "withdrawn", True, 0, 0, 0), ("sign", "changed", True, 0, 0, 0), ("calls", "changed", False, 2, 1, 1),
        ("twice", "changed", False, 0, 0, 1), ("fresh", "added", False, 1, 0, 0)}
    with pytest.raises(Exception, match="(?i)exists"):
        editions.store_edition({n: frame(spark, n, []) for n in old}, scratch_dir, "old")
    assert editions.edition_changes(stored[0], stored[0]).collect() == []


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rebuilt_calendar_needs_the_fewest_exceptions(spark, sf):
    folder = data_dir(sf)
    running = defaultdict(set)
    for service, day in schedule_jobs.service_dates(spark, folder).collect():
        running[service].add(day.toordinal())
    got = schedule_jobs.calendar_pattern_rebuild(spark, folder).collect()
    assert {r.service_id for r in got} == set(running)
    for r in got:
        days = running[r.service_id]
        assert (r.start_date.toordinal(), r.end_date.toordinal(), r.n_dates) == (min(days), max(days), len(days))
        added = removed = 0
        for i, name in enumerate(WEEKDAYS):
            span = {d for d in range(min(days), max(days) + 1) if (d - 1) % 7 == i}
            assert r[name] == int(2 * len(span & days) > len(span))
            added += 0 if r[name] else len(span & days)
            removed += len(span - days) if r[name] else 0
        assert (r.n_added, r.n_removed) == (added, removed)
