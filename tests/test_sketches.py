"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import data_dir
from railyard.plans import network_jobs as jobs
from railyard.sources.gtfs import cleaned


def test_distinct_trips_within_error(spark):
    root = data_dir("sf0.01")
    st = cleaned(spark, root, "stop_times", distinct=False).where(F.col("stop_id").isNotNull())
    exact = {r.stop_id: r.n for r in st.groupBy("stop_id").agg(
        F.count_distinct("trip_id").alias("n")).collect()}
    got = {r.stop_id: r.approx_trips for r in jobs.approx_distinct_trips_per_stop(spark, root).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - v) / v if v else 0 for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_stops_bounds(spark):
    root = data_dir("sf0.01")
    st = cleaned(spark, root, "stop_times", distinct=False).where(F.col("stop_id").isNotNull())
    n = st.count()
    exact = {r.stop_id: r.c for r in st.groupBy("stop_id").agg(F.count("*").alias("c")).collect()}
    got = {r.stop_id: r.approx_calls for r in jobs.approx_top_stops(spark, root).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)
