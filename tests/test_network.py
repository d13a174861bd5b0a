"""Graph jobs against brute-force Python versions on the run edges."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest

from builders import data_dir, frame
from railyard.operators import network as nw
from railyard.operators.schedule import ordered_calls
from railyard.plans import network_jobs as jobs
from railyard.sources.gtfs import cleaned


@pytest.fixture(scope="module")
def edges(spark):
    root = data_dir("sf0.01")
    return [tuple(r) for r in jobs._run_edges(spark, root).collect()]


def test_min_hops_match_bfs(spark, edges):
    root = data_dir("sf0.01")
    hub = nw.hub_station(cleaned(spark, root, "stops"), jobs.HUB_NAME).first().station_id
    adj = {}
    for s, d, _ in edges:
        adj.setdefault(s, set()).add(d)
    dist, todo = {hub: 0}, deque([hub])
    while todo:
        v = todo.popleft()
        for u in adj.get(v, ()):
            if u not in dist:
                dist[u] = dist[v] + 1
                todo.append(u)
    got = {r.station_id: r.hops for r in jobs.min_hops_from_hub(spark, root).collect()}
    assert got == dist


def test_pagerank_matches_dense_solve(spark, edges):
    got = {r.station_id: r.score for r in nw.pagerank(
        spark.createDataFrame(edges, "src string, dst string, runs long")).collect()}
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    g = 0.85 * p + 0.85 * np.outer(np.ones(n), dangling) / n + 0.15 / n
    vals, vecs = np.linalg.eig(g)
    x = np.real(vecs[:, np.argmax(np.real(vals))])
    x = x / x.sum()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, i in idx.items():
        assert got[v] == pytest.approx(x[i], rel=1e-6, abs=1e-12)


def test_components_match_union_find(spark):
    # A made-up network: two chains joined by a transfer, one isolated pair.
    stops = frame(spark, "stops", [{"stop_id": s} for s in "ABCDEFG"]
                  + [{"stop_id": "A1", "parent_station": "A"}])
    st = frame(spark, "stop_times", [
        {"trip_id": t, "stop_id": s, "stop_sequence": q}
        for t, s, q in [("T1", "A1", "1"), ("T1", "B", "2"), ("T2", "C", "1"), ("T2", "D", "2"),
                        ("T3", "F", "1"), ("T3", "G", "2"), ("T4", "E", "1")]
    ])
    transfers = frame(spark, "transfers", [{"from_stop_id": "B", "to_stop_id": "C"}])
    got = {r.station_id: (r.component_id, r.component_size)
           for r in nw.station_components(st, stops, transfers).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4),
                   "E": ("E", 1), "F": ("F", 2), "G": ("F", 2)}


def test_earliest_arrival_changes_trains(spark):
    # A made-up day: T1 runs A->B->C, T2 leaves B after T1 arrives, T3 leaves too early.
    stops = frame(spark, "stops", [{"stop_id": s} for s in "ABCD"])
    calls = frame(spark, "stop_times", [
        {"trip_id": t, "stop_id": s, "stop_sequence": q, "arrival_time": a, "departure_time": d}
        for t, s, q, a, d in [
            ("T1", "A", "1", "08:00:00", "08:05:00"), ("T1", "B", "2", "08:20:00", "08:21:00"),
            ("T1", "C", "3", "08:40:00", "08:40:00"), ("T2", "B", "1", "08:25:00", "08:30:00"),
            ("T2", "D", "2", "08:50:00", "08:50:00"), ("T3", "B", "1", "08:10:00", "08:10:00"),
            ("T3", "D", "2", "08:30:00", "08:30:00")]
    ])
    conns = nw.connections(ordered_calls(calls), stops)
    source = spark.createDataFrame([("A",)], "station_id string")
    got = {r.station_id: r.arrival_s for r in nw.earliest_arrival(conns, source, 8 * 3600).collect()}
    assert got == {"A": 28800, "B": 30000, "C": 31200, "D": 31800}
