"""Delay, alert and audit reports against plain-Python versions over the same polls."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import realtime_reference as ref
from builders import data_dir
from oracle import normalise
from railyard.plans import realtime_jobs as jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def column(folder, table, *names):
    """Cleaned cells of a timetable table."""
    cells = pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=list(names)).to_pylist()
    return [tuple((r[n] or "").strip() or None for n in names) for r in cells]


def routes_of_trips(folder):
    found = defaultdict(set)
    for trip, route in column(folder, "trips", "trip_id", "route_id"):
        found[trip].add(route)
    return {t: min(r) for t, r in found.items() if t and len(r) == 1 and None not in r}


def test_delay_reports(spark, folder):
    updates = ref.stop_updates(folder)
    buckets = Counter(u[8] // 60 for u in updates if u[8] is not None)
    assert rows(jobs.delay_histogram(spark, folder)) == normalise(buckets.items())

    finals = [r for r, _ in ref.latest(folder).values()]
    routes = routes_of_trips(folder)
    total, skipped = Counter(), Counter()
    for r in finals:
        total[routes.get(r[1])] += 1
        skipped[routes.get(r[1])] += r[6] == 1
    want = [(k, n, skipped[k], skipped[k] / n) for k, n in total.items()]
    assert rows(jobs.stop_skip_rate(spark, folder)) == normalise(want)

    trips = defaultdict(list)
    for r in finals:
        if r[8] is not None and r[5] is not None:
            trips[r[1], r[3]].append((r[5], r[8]))
    want = []
    for key, seen in trips.items():
        first, last = min(s for s, _ in seen), max(s for s, _ in seen)
        want.append((*key, len(seen), max(d for s, d in seen if s == first),
                     max(d for s, d in seen if s == last), max(d for _, d in seen)))
    assert rows(jobs.trip_delay_progression(spark, folder)) == normalise(want)


def test_approximate_quantiles_stay_within_their_rank(spark, folder):
    routes, seen = routes_of_trips(folder), defaultdict(list)
    for u in ref.stop_updates(folder):
        if u[8] is not None and u[1] in routes:
            seen[routes[u[1]]].append(u[8])
    found = jobs.approx_delay_quantiles(spark, folder).collect()
    assert {r.route_id: r.n_obs for r in found} == {k: len(v) for k, v in seen.items()}
    for r in found:
        delays = seen[r.route_id]
        for value, share in ((r.p50_delay_s, 0.5), (r.p90_delay_s, 0.9)):
            below, upto = sum(d < value for d in delays), sum(d <= value for d in delays)
            assert below - 1 <= share * len(delays) <= upto + 1


def test_match_rate(spark, folder):
    trips = {t for t, in column(folder, "trips", "trip_id")} - {None}
    calls = {(t, ref._int(s)) for t, s in column(folder, "stop_times", "trip_id", "stop_sequence")}
    seen = {h[0]: [0, 0, 0] for h in ref.trip_headers(folder)}
    for u in ref.stop_updates(folder):
        counts = seen[u[0]]
        counts[0] += 1
        counts[1] += u[1] in trips
        counts[2] += u[5] is not None and u[1] is not None and (u[1], u[5]) in calls
    want = [(k, *c, c[1] / c[0] if c[0] else None) for k, c in seen.items()]
    assert rows(jobs.realtime_match_rate(spark, folder)) == normalise(want)


def test_repeated_bodies_and_staleness(spark, folder):
    repeated, stale = [], []
    for feed, table in (("trip_updates", "trip_update_polls"), ("alerts", "alert_polls")):
        polls = sorted(ref.read_polls(folder, table), key=lambda p: (p["fetched_at"], p["poll_id"]))
        repeated += [(feed, b["poll_id"], a["poll_id"], b["fetched_at"]) for a, b in zip(polls, polls[1:])
                     if a["body"] is not None and a["body"] == b["body"]]
    for feed, headers in (("trip_updates", ref.trip_headers(folder)), ("alerts", ref.alert_rows(folder)[0])):
        stale += [(feed, p, t, stamp, None if stamp is None else int(t.timestamp() // 1) - stamp)
                  for p, t, stamp, _ in headers]
    assert rows(jobs.duplicate_poll_bodies(spark, folder)) == normalise(repeated)
    assert rows(jobs.feed_staleness(spark, folder)) == normalise(stale)


def test_unknown_trips_and_stops_are_reported(spark, folder):
    want = Counter()
    for name, at, table in (("trip_id", 1, "trips"), ("stop_id", 4, "stops")):
        known = {v for v, in column(folder, table, name)}
        want.update(("stop_updates", name, u[at]) for u in ref.stop_updates(folder)
                    if u[at] is not None and u[at] not in known)
    assert rows(jobs.history_key_orphans(spark, folder)) == normalise((*k, n) for k, n in want.items())
