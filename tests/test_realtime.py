"""Realtime projections and audits against a brute-force json.loads reference."""

from __future__ import annotations

import json
import os
import statistics

import pytest
from pyspark.sql import functions as F

import realtime_reference as ref
from builders import data_dir
from oracle import normalise
from railyard.operators import realtime as rt
from railyard.plans import realtime_jobs as jobs
from railyard.schemas import POLL_SCHEMA


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_stop_updates_match_reference(spark, folder):
    got = rows(rt.stop_updates(jobs.trip_polls(spark, folder)))
    assert got == normalise([r[:11] for r in ref.stop_updates(folder)])


def test_headers_match_reference(spark, folder):
    assert rows(jobs.trip_snapshot_headers(spark, folder)) == normalise(ref.trip_headers(folder))
    headers, alerts, texts, entities, periods = ref.alert_rows(folder)
    assert rows(jobs.alert_snapshot_headers(spark, folder)) == normalise(headers)
    assert rows(rt.alerts(jobs.alert_polls(spark, folder))) == normalise(alerts)
    assert rows(jobs.alert_texts(spark, folder)) == normalise(texts)
    assert rows(jobs.alert_entities(spark, folder)) == normalise(entities)
    assert rows(jobs.alert_periods(spark, folder)) == normalise(periods)


def test_latest_stop_update_matches_reference(spark, folder):
    want = [(k[0], k[1], k[2], r[0], r[5], r[6], r[7], r[8], r[9], r[10], n)
            for k, (r, n) in ref.latest(folder).items()]
    assert rows(jobs.latest_stop_update(spark, folder)) == normalise(want)


def test_quarantine_matches_reference(spark, folder):
    want = []
    for feed, table, rule in (("trip_updates", "trip_update_polls", ref.trip_reason),
                              ("alerts", "alert_polls", ref.alert_reason)):
        for p in ref.read_polls(folder, table):
            reason = rule(p["body"])
            if reason:
                want.append((feed, p["poll_id"], p["fetched_at"], reason))
    assert rows(jobs.poll_quarantine(spark, folder)) == normalise(want)


def _polls(spark, bodies):
    # Made-up polls for the test: ids, fetch times and bodies are invented.
    base = 1_741_000_000
    data = [(i + 1, f"p{i}.json", base + 60 * i, base + 60 * i + 5, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(data, "poll_id long, file_name string, f long, l long, body string")
    return df.select("poll_id", "file_name", F.timestamp_seconds("f").alias("fetched_at"),
                     F.timestamp_seconds("l").alias("landed_at"), "body")


def test_trip_validity_rules_and_time_forms(spark):
    bodies = [
        json.dumps({"entity": [{"tripUpdate": {"timestamp": {"low": 17, "high": 0},
                                               "trip": {"tripId": "T1"},
                                               "stopTimeUpdate": [
                                                   {"stopId": "A", "stopSequence": 1,
                                                    "arrival": {"time": {"low": 100}, "delay": -5}},
                                                   {"stopId": "B", "scheduleRelationship": 1}]}}]}),
        json.dumps({"entities": [{"tripUpdate": {"timestamp": "18", "trip": {"tripId": "T2"},
                                                 "stopTimeUpdate": [{"departure": {"time": "200"}}]}}]}),
        json.dumps({"entity": None, "entities": [{"tripUpdate": {"trip": {"tripId": "T3"}}}]}),
        "{}",
        '{"entity": [',
        "[]",
        json.dumps({"entity": [{"tripUpdate": {"trip": {}, "stopTimeUpdate": [{"stopId": "A"}]}}]}),
        json.dumps({"entity": [{"tripUpdate": {"trip": {}}}]}),
    ]
    parsed = rt.parse_trip_polls(_polls(spark, bodies))
    reasons = {r.poll_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: "unparseable", 6: "unparseable",
                       7: "missing_trip_id", 8: None}
    good = rt.valid(parsed)
    headers = {r.snapshot_id: (r.feed_timestamp, r.n_entities) for r in rt.trip_headers(good).collect()}
    assert headers == {1: (17, 1), 2: (18, 1), 3: (None, 1), 4: (None, 0), 8: (None, 1)}
    ups = sorted((r.snapshot_id, r.stop_id, r.arrival_time, r.arrival_delay, r.departure_time,
                  r.schedule_relationship) for r in rt.stop_updates(good).collect())
    assert ups == [(1, "A", 100, -5, None, None), (1, "B", None, None, None, 1),
                   (2, None, None, None, 200, None)]


def test_alert_validity_rules(spark):
    bodies = [
        json.dumps({"header": {"timestamp": "1700"}, "entity": [{"id": "A1"}, {"id": "A2"}]}),
        json.dumps({"header": {"timestamp": 1701}, "entity": [{"id": "A1"}, {"id": "A1"}]}),
        json.dumps({"entity": [{"alert": {"cause": 1}}]}),
        json.dumps({"header": {}, "entity": [{"id": None}]}),
        "{}",
    ]
    parsed = rt.parse_alert_polls(_polls(spark, bodies))
    reasons = {r.poll_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: "repeated_alert_id", 3: "missing_alert_id",
                       4: "missing_alert_id", 5: None}
    headers = {r.snapshot_id: (r.feed_timestamp, r.n_alerts)
               for r in rt.alert_headers(rt.valid(parsed)).collect()}
    assert headers == {1: (1700, 2), 5: (None, 0)}


def test_sequences_and_gaps_follow_fetch_time(spark, folder):
    stamped = jobs.poll_stamping(spark, folder).collect()
    for feed in ("trip_updates", "alerts"):
        mine = sorted((r.fetched_at, r.snapshot_id, r.snapshot_seq) for r in stamped if r.feed == feed)
        assert [s for _, _, s in mine] == list(range(1, len(mine) + 1))
    gaps = jobs.poll_gaps(spark, folder).collect()
    by_id = {(r.feed, r.snapshot_id): r for r in stamped}
    for g in gaps:
        cur, prev = by_id[(g.feed, g.poll_id)], by_id[(g.feed, g.previous_poll_id)]
        assert cur.snapshot_seq == prev.snapshot_seq + 1
        assert g.gap_seconds > 3600


def test_row_counts_equal_projection_sizes(spark, folder):
    counts = {(r.feed, r.snapshot_id, r.table_name): r.row_count
              for r in jobs.snapshot_row_counts(spark, folder).collect()}
    per_poll = {}
    for r in rt.stop_updates(jobs.trip_polls(spark, folder)).collect():
        per_poll[r.snapshot_id] = per_poll.get(r.snapshot_id, 0) + 1
    for (feed, sid, table), n in counts.items():
        if table == "stop_updates":
            assert per_poll.get(sid, 0) == n


def test_delay_outliers_match_brute_force(spark, folder):
    by_stop = {}
    for k, (r, _) in ref.latest(folder).items():
        if r[8] is not None:
            by_stop.setdefault(k[2], []).append((k, r[8]))
    want = []
    for vals in by_stop.values():
        ds = [v for _, v in vals]
        m = statistics.median(ds)
        mad = statistics.median([abs(d - m) for d in ds])
        want += [(k[0], k[1], k[2], v, float(m), float(mad)) for k, v in vals
                 if mad > 0 and abs(v - m) > 5 * mad]
    assert rows(jobs.delay_outliers(spark, folder)) == normalise(want)


def test_empty_poll_table(spark):
    empty = spark.createDataFrame([], POLL_SCHEMA)
    assert rt.stop_updates(rt.valid(rt.parse_trip_polls(empty))).count() == 0


def test_local_hour_ignores_session_time_zone(spark, folder):
    before = rows(jobs.station_hour_punctuality(spark, folder))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = rows(jobs.station_hour_punctuality(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_schedule_deviation_matches_brute_force(spark, folder):
    import datetime as dt
    import re
    import zoneinfo

    import pyarrow.parquet as pq

    zone = zoneinfo.ZoneInfo("Europe/Brussels")
    ws = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

    def clean(v):
        v = v.strip(ws) if v is not None else None
        return v or None

    rows_ = {tuple(clean(v) for v in r.values())
             for r in pq.read_table(os.path.join(folder, "stop_times.parquet")).to_pylist()}
    deps = {}
    for trip, _, dep, _, seq, *_ in rows_:
        if seq is not None and re.fullmatch(r"[+-]?[0-9]+", seq) and abs(int(seq)) < 2**31:
            deps.setdefault((trip, int(seq)), set()).add(dep)

    def secs(t):
        m = re.fullmatch(r"([0-9]+):([0-9]{2}):([0-9]{2})", t or "")
        return int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3]) if m else None

    want = []
    for u in ref.stop_updates(folder):
        values = deps.get((u[1], u[5]), set())
        sched = next(iter(values)) if len(values) == 1 else None
        epoch = None
        if sched is not None and u[3] and re.fullmatch(r"[0-9]{8}", u[3]) and secs(sched) is not None:
            day = dt.datetime.strptime(u[3], "%Y%m%d")
            noon = dt.datetime(day.year, day.month, day.day, 12, tzinfo=zone)
            epoch = int(noon.timestamp()) - 43200 + secs(sched)
        dev = u[9] - epoch if u[9] is not None and epoch is not None else None
        want.append((u[0], u[1], u[3], u[5], sched, epoch, u[9], dev))
    assert rows(jobs.realtime_vs_schedule(spark, folder)) == normalise(want)
