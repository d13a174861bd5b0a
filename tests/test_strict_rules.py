"""Odd inputs whose results are fixed by rule: JSON bodies, times, keys and late polls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railyard.functions.cleaning import list_size, service_seconds
from railyard.operators import network, quality
from railyard.operators import realtime as rt
from builders import frame

T0 = dt.datetime(2025, 3, 3, 12, 0)


def _polls(spark, bodies):
    rows = [(i, f"{i}.json", T0, T0, body) for i, body in enumerate(bodies)]
    schema = "poll_id bigint, file_name string, fetched_at timestamp, landed_at timestamp, body string"
    return spark.createDataFrame(rows, schema)


def test_only_a_single_json_object_is_readable(spark):
    # Bodies made up for this test.
    bodies = ['{"entity":[]} trailing', "{}{}", "{},{}", "{'entity':[]}", "null", "5", "[{}]", "",
              '{"header":5}', "{}", '{"entity":[{"id":"a","alert":{"headerText":"plain"}}]}']
    for parse in (rt.parse_trip_polls, rt.parse_alert_polls):
        rows = parse(_polls(spark, bodies)).select("poll_id", "reason").collect()
        assert {r.poll_id for r in rows if r.reason == "unparseable"} == set(range(8))
        assert {r.poll_id for r in rows if r.reason is None} == {8, 9, 10}


def test_each_poll_is_parsed_once(spark):
    headers = rt.trip_headers(rt.valid(rt.parse_trip_polls(_polls(spark, ["{}"]))))
    plan = headers._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_times_beyond_an_integer_are_unreadable(spark):
    df = spark.createDataFrame([("9999999:00:00",), ("25:00:01",), ("8:05:00",)], "t string")
    assert [r[0] for r in df.select(service_seconds("t")).collect()] == [None, 90001, 29100]


def test_null_lists_are_empty_in_either_ansi_mode(spark):
    df = spark.createDataFrame([(None,), ([1],)], "x array<int>")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [r[0] for r in df.select(list_size(F.col("x"))).collect()] == [0, 1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_composite_keys_with_bars_stay_apart(spark):
    dates = frame(spark, "calendar_dates", [
        {"service_id": "a|b", "date": "c", "exception_type": "1"},
        {"service_id": "a", "date": "b|c", "exception_type": "1"},
    ])
    assert quality.key_violations({"calendar_dates": dates}).count() == 0


def test_service_known_only_from_a_blank_date_is_listed(spark):
    calendar = frame(spark, "calendar", [{"service_id": "x"}])
    dates = frame(spark, "calendar_dates", [{"service_id": "lone", "exception_type": "1"}])
    found = quality.service_calendar_audit(calendar, dates)
    assert {r.service_id: r.in_calendar for r in found.collect()} == {"x": True, "lone": False}


def test_pagerank_of_a_ring_is_even_and_unsettled_scores_are_an_error(spark):
    ring = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("d", "a", 2)],
                                 "src string, dst string, runs int")
    scores = {r.station_id: r.score for r in network.pagerank(ring).collect()}
    assert abs(sum(scores.values()) - 1) < 1e-9
    assert scores["d"] < scores["c"] < scores["b"] < scores["a"]
    try:
        network.pagerank(ring, max_steps=8)
    except RuntimeError:
        return
    raise AssertionError("an unsettled result was returned")
