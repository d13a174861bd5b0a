"""Station components and earliest arrival against plain-Python versions on the test tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from builders import data_dir
from railyard.operators.schedule import service_dates
from railyard.plans import network_jobs as jobs
from railyard.sources.gtfs import cleaned

INT = re.compile(r"[+-]?[0-9]+")
TIME = re.compile(r"([0-9]+):([0-9]{2}):([0-9]{2})")


def _secs(t):
    m = TIME.fullmatch(t or "")
    return int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3]) if m else None


@pytest.fixture(scope="module")
def feed(spark):
    root = data_dir("sf0.01")
    stops = {r.stop_id: r for r in cleaned(spark, root, "stops").collect()}
    calls = {}
    for r in cleaned(spark, root, "stop_times").collect():
        calls.setdefault(r.trip_id, []).append(r)
    ordered = {}
    for trip, rows in calls.items():
        seqs = [int(r.stop_sequence) if r.stop_sequence and INT.fullmatch(r.stop_sequence) else None
                for r in rows]
        if None in seqs or len(set(seqs)) < len(seqs):
            continue
        ordered[trip] = [r for _, r in sorted(zip(seqs, rows), key=lambda x: x[0])]
    transfers = [(r.from_stop_id, r.to_stop_id) for r in cleaned(spark, root, "transfers").collect()]
    return root, stops, calls, ordered, transfers


def _station(stops, stop_id, known_only=True):
    if stop_id in stops:
        return stops[stop_id].parent_station or stop_id
    return None if known_only else stop_id


def test_components_match_union_find(spark, feed):
    root, stops, calls, ordered, transfers = feed
    parent = {}

    def find(v):
        while parent.setdefault(v, v) != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    nodes = set()
    for rows in calls.values():
        for r in rows:
            s = _station(stops, r.stop_id)
            if s is not None:
                nodes.add(s)
    for rows in ordered.values():
        for a, b in zip(rows, rows[1:]):
            sa, sb = _station(stops, a.stop_id), _station(stops, b.stop_id)
            if sa is not None and sb is not None:
                union(sa, sb)
    for f, t in transfers:
        sa, sb = _station(stops, f), _station(stops, t)
        for s in (sa, sb):
            if s is not None:
                nodes.add(s)
        if sa is not None and sb is not None:
            union(sa, sb)
    want = {}
    for v in nodes:
        want.setdefault(find(v), []).append(v)
    want = {v: (min(group), len(group)) for group in want.values() for v in group}
    got = {r.station_id: (r.component_id, r.component_size)
           for r in jobs.station_components(spark, root).collect()}
    assert got == want


def test_earliest_arrival_matches_fixed_point(spark, feed):
    root, stops, calls, ordered, _ = feed
    running = service_dates(cleaned(spark, root, "calendar"), cleaned(spark, root, "calendar_dates"))
    services = {r.service_id for r in running.where(
        F.col("service_date") == F.lit(jobs.JOURNEY_DATE)).collect()}
    trips = {r.trip_id for r in cleaned(spark, root, "trips").collect() if r.service_id in services}
    chains = []
    for trip in trips & ordered.keys():
        rows, chain = ordered[trip], []
        for a, b in zip(rows, rows[1:]):
            dep, arr = _secs(a.departure_time), _secs(b.arrival_time)
            if dep is None or arr is None or a.stop_id is None or b.stop_id is None:
                if chain:
                    chains.append(chain)
                chain = []
                continue
            chain.append((_station(stops, a.stop_id, False), dep, _station(stops, b.stop_id, False), arr))
        if chain:
            chains.append(chain)
    hub = next(s for s, r in stops.items() if r.stop_name == jobs.HUB_NAME and r.location_type == "1")
    best = {hub: _secs(jobs.JOURNEY_START)}
    changed = True
    while changed:
        changed = False
        for chain in chains:
            board = next((i for i, c in enumerate(chain) if c[0] in best and c[1] >= best[c[0]]), None)
            if board is None:
                continue
            for _, _, to, arr in chain[board:]:
                if arr < best.get(to, 1 << 40):
                    best[to] = arr
                    changed = True
    got = {r.station_id: r.arrival_s for r in jobs.earliest_arrival(spark, root).collect()}
    assert got == best
