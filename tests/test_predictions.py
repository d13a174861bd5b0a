"""Prediction runs, their accuracy, missed connections and delay summaries against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from builders import data_dir
from oracle import normalise
from railyard.operators import predictions
from railyard.operators import realtime as rt
from railyard.plans import realtime_jobs as jobs
from railyard.sources import delay_rollups
from railyard.sources.gtfs import cleaned
from railyard.sources.polls import TRIP_POLLS, read_polls


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def runs_by_hand(updates, polls):
    """The longest runs of successive polls for each update, from one pass over the polls in order."""
    held = defaultdict(Counter)
    for snapshot, *update in updates:
        held[snapshot][tuple(update)] += 1
    found, before = [], {}
    for poll in sorted(polls):
        now = {}
        for update, n in held[poll].items():
            run = before.get(update)
            if run is None or run[3] != n:
                run = [poll, poll, 0, n]
                found.append((update, run))
            run[1], run[2] = poll, run[2] + 1
            now[update] = run
        before = now
    return [(*update, *run) for update, run in found]


def test_intervals_hold_every_stored_update(spark, folder):
    polls = jobs.trip_polls(spark, folder)
    stored = rt.stop_updates(polls)
    intervals = jobs.prediction_intervals(spark, folder)
    ids = [r.snapshot_id for r in rt.trip_headers(polls).collect()]
    assert rows(intervals) == normalise(runs_by_hand([tuple(r) for r in stored.collect()], ids))
    numbered = predictions.numbered_polls(rt.trip_headers(polls))
    assert rows(predictions.expand_intervals(intervals, numbered)) == rows(stored)


def test_intervals_break_at_empty_polls_and_other_counts(spark):
    same = ("t", None, None, "a", 1, None, 5, 0, 5, 0)
    # Polls 1 and 2 agree, 3 is empty, 4 holds the update twice, 5 and 6 once, 6 another one besides.
    held = [(1, *same), (2, *same), (4, *same), (4, *same), (5, *same), (6, *same), (6, "u", *same[1:])]
    updates = spark.createDataFrame(held, (
        "snapshot_id bigint, trip_id string, trip_start_time string, trip_start_date string, stop_id string, "
        "stop_sequence int, schedule_relationship int, arrival_time bigint, arrival_delay int, "
        "departure_time bigint, departure_delay int"))
    polls = predictions.numbered_polls(spark.range(1, 7).withColumnRenamed("id", "snapshot_id"))
    got = {(r[0], *r[-4:]) for r in predictions.prediction_intervals(updates, polls).collect()}
    assert got == {("t", 1, 2, 2, 1), ("t", 4, 4, 1, 2), ("t", 5, 6, 2, 1), ("u", 6, 6, 1, 1)}


def test_accuracy_by_lead(spark, folder):
    finals = {(r.trip_id, r.trip_start_date, r.stop_id): r for r in jobs.latest_stop_update(spark, folder).collect()}
    errors = defaultdict(list)
    for u in jobs.stop_updates_wide(spark, folder).withColumn("micros", F.unix_micros("fetched_at")).collect():
        final = finals[u.trip_id, u.trip_start_date, u.stop_id]
        if None in (final.arrival_time, u.arrival_time) or u.snapshot_id >= final.snapshot_id:
            continue
        errors[(final.arrival_time * 10**6 - u.micros) // (300 * 10**6) * 5].append(u.arrival_time - final.arrival_time)
    want = [(k, len(e), sum(e) / len(e), sum(map(abs, e)) / len(e)) for k, e in errors.items()]
    assert rows(jobs.prediction_accuracy(spark, folder)) == normalise(want)


def test_broken_connections(spark, folder):
    finals = jobs.latest_stop_update(spark, folder).collect()
    coming, going = defaultdict(list), defaultdict(list)
    for r in finals:
        for table, time, delay in ((coming, r.arrival_time, r.arrival_delay), (going, r.departure_time, r.departure_delay)):
            if time is not None and delay is not None:
                table[r.stop_id].append((r.trip_id, time - delay, time))
    want = []
    rules = predictions.transfer_rules(cleaned(spark, folder, "transfers")).collect()
    for a, b, least in rules:
        missed = []
        for trip, planned, real in coming.get(a, []):
            onward = [(p, -t) for other, p, t in going.get(b, []) if other != trip and least <= p - planned <= 3600]
            if onward:
                missed.append(-min(onward)[1] - real < least)
        if missed and None not in (a, b):
            want.append((a, b, least, len(missed), sum(missed), sum(missed) / len(missed)))
    assert rows(jobs.broken_connections(spark, folder)) == normalise(want)


def test_next_departure_is_found_without_sorting_joined_rows(spark):
    finals = spark.createDataFrame([
        ("t", "d", "a", 5000, 200, None, None),  # planned at 4800
        ("x", "d", "b", None, None, 5060, -40),  # planned at 5100
        ("y", "d", "b", None, None, 5130, 30),  # at that second too, predicted later
        ("z", "d", "b", None, None, 9000, 3899),  # planned at 5101
        ("t", "d", "b", None, None, 4990, 0),
    ], "trip_id string, trip_start_date string, stop_id string, arrival_time bigint, arrival_delay int, "
       "departure_time bigint, departure_delay int")
    rules = spark.createDataFrame([("a", "b", "120"), ("a", "b", "140"), ("a", "b", "301")],
                                  "from_stop_id string, to_stop_id string, min_transfer_time string")
    found = predictions.broken_connections(finals, rules)
    assert rows(found) == normalise([("a", "b", 120, 1, 0, 0.0), ("a", "b", 140, 1, 1, 1.0), ("a", "b", 301, 1, 0, 0.0)])
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_summaries_merge_late_polls_once_in_any_order(spark, scratch_dir):
    # Made-up polls with 3000 delays on one day and a few on the day before.
    def poll(i, day, values):
        stops = ",".join('{"stopId":"s","arrival":{"delay":%d}}' % v for v in values)
        body = '{"entity":[{"tripUpdate":{"trip":{"tripId":"t"},"stopTimeUpdate":[%s]}}]}' % stops
        at = dt.datetime(2025, 3, day, 23, 59, tzinfo=dt.timezone.utc)
        return i, "x", at, at, body

    landed = [poll(1, 10, range(0, 3000, 2)), poll(2, 9, [7, 8, 9]), poll(3, 10, range(1, 3000, 2))]
    schema = "poll_id bigint, file_name string, fetched_at timestamp, landed_at timestamp, body string"
    routes = spark.createDataFrame([("t", "r")], "trip_id string, route_id string")
    for name, loads in (("a", [landed[:1], landed[:2], landed, landed]), ("b", [landed[2:], landed[1:], landed[:1]])):
        store = os.path.join(scratch_dir, name)
        for load in loads:
            delay_rollups.add_polls(spark.createDataFrame(load, schema), routes, store)
        summaries = delay_rollups.read_summaries(spark, store)
        assert {(r.day.day, r.n_obs) for r in summaries.collect()} == {(9, 3), (10, 3000)}
        found = {(r.period, r.period_start.day): r for r in delay_rollups.period_quantiles(summaries).collect()}
        assert found["month", 1].n_obs == 3003 and found["week", 10].n_obs == 3000
        assert abs(found["day", 10].p50_delay_s - 1499) <= 30 and abs(found["day", 10].p90_delay_s - 2699) <= 30


def test_polls_without_summaries(spark, scratch_dir):
    routes = spark.createDataFrame([], "trip_id string, route_id string")
    empty = read_polls(spark, data_dir("sf0.001"), TRIP_POLLS).limit(0)
    delay_rollups.add_polls(empty, routes, scratch_dir)
    assert delay_rollups.period_quantiles(delay_rollups.read_summaries(spark, scratch_dir)).collect() == []
