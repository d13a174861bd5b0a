"""Timetable questions: hand-computed edge cases and reference SQL on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import data_dir, frame
from oracle import assert_same
from railyard.functions.cleaning import clean_frame
from railyard.operators import timetable as q
from railyard.plans import timetable_jobs
from railyard.sources.gtfs import cleaned


def test_cleaning_strips_unicode_white_space(spark):
    df = spark.createDataFrame(
        [(" \ta ",), ("\u3000",), ("in ner",), (None,), ("\r\nx ",)], "v string"
    )
    got = [r[0] for r in clean_frame(df).collect()]
    assert got == ["a", None, "in ner", None, "x"]


def test_peak_hours_reads_leading_digits(spark):
    times = ["08:05:00", "8:30:00", "24:10:00", "00:20:00", "25:00:00", None, "  ", "x9:00:00"]
    st = frame(spark, "stop_times", [
        {"trip_id": f"T{i}", "stop_sequence": "1", "departure_time": t} for i, t in enumerate(times)
    ])
    got = {r.hour_of_day: r.nb_departures for r in q.peak_hours(st, k=24).collect()}
    assert got == {0: 3, 8: 2, 1: 1}


def test_peak_hours_counts_exact_repeats_once(spark):
    rows = [{"trip_id": "T1", "stop_sequence": "1", "departure_time": "07:00:00"}] * 3
    rows.append({"trip_id": "T1", "stop_sequence": "1", "departure_time": " 07:05:00"})
    got = q.peak_hours(frame(spark, "stop_times", rows)).collect()
    assert [(r.hour_of_day, r.nb_departures) for r in got] == [(7, 2)]


def test_busiest_platforms_ascii_case_only(spark):
    stops = frame(spark, "stops", [
        {"stop_id": "A", "stop_name": "CENTRAL Hall", "platform_code": "1"},
        {"stop_id": "B", "stop_name": "Central", "platform_code": None},
        {"stop_id": "C", "stop_name": "North", "platform_code": "1"},
        {"stop_id": "D", "stop_name": "Écentral", "platform_code": "2"},
        {"stop_id": "E", "stop_name": "ÉCENTRAL", "platform_code": "3"},
    ])
    st = frame(spark, "stop_times", [
        {"trip_id": "T1", "stop_sequence": "1", "stop_id": "A"},
        {"trip_id": "T1", "stop_sequence": "2", "stop_id": "A"},
        {"trip_id": "T1", "stop_sequence": "3", "stop_id": "B"},
        {"trip_id": "T1", "stop_sequence": "4", "stop_id": "C"},
        {"trip_id": "T2", "stop_sequence": "1", "stop_id": "D"},
        {"trip_id": "T2", "stop_sequence": "2", "stop_id": "E"},
    ])
    got = [tuple(r) for r in q.busiest_platforms(st, stops, ["écentral"], k=5).collect()]
    assert got == []
    got = [tuple(r) for r in q.busiest_platforms(st, stops, ["Écentral"], k=5).collect()]
    assert got == [("2", 1), ("3", 1)]
    got = [tuple(r) for r in q.busiest_platforms(st, stops, ["Central"], k=5).collect()]
    assert got == [("1", 2), (None, 1), ("2", 1), ("3", 1)]


def test_morning_destinations_compare_text(spark):
    trips = frame(spark, "trips", [
        {"trip_id": "T1", "trip_headsign": "North"},
        {"trip_id": "T2", "trip_headsign": "North"},
        {"trip_id": "T3", "trip_headsign": "North"},
        {"trip_id": "T4", "trip_headsign": "North"},
        {"trip_id": "T5", "trip_headsign": "South"},
        {"trip_id": "T6", "trip_headsign": None},
    ])
    st = frame(spark, "stop_times", [
        {"trip_id": "T1", "stop_sequence": "1", "departure_time": "11:59:59"},
        {"trip_id": "T2", "stop_sequence": "1", "departure_time": "12:00:00"},
        {"trip_id": "T3", "stop_sequence": "1", "departure_time": "24:30:00"},
        {"trip_id": "T4", "stop_sequence": "1", "departure_time": "8:05:00"},
        {"trip_id": "T5", "stop_sequence": "2", "departure_time": "06:00:00"},
        {"trip_id": "T6", "stop_sequence": "1", "departure_time": "06:00:00"},
    ])
    assert [tuple(r) for r in q.morning_destinations(trips, st).collect()] == [("North", 1)]


def test_service_frequency_classes_and_breakdown(spark):
    def dates(service, days, span):
        picked = [0] + [round(i * (span - 1) / (days - 1)) for i in range(1, days)] if days > 1 else [0]
        return [{"service_id": service, "date": f"202401{d + 1:02d}", "exception_type": "1"}
                for d in picked]

    rows = dates("S1", 1, 1) + dates("S2", 5, 7) + dates("S3", 4, 7) + dates("S4", 2, 7)
    rows += dates("S5", 2, 8)
    rows += [{"service_id": "S6", "date": "20240105", "exception_type": "2"}]
    cd = frame(spark, "calendar_dates", rows)
    classes = {r.service_id: r.frequency_category for r in q.service_frequency(cd).collect()}
    assert classes == {"S1": q.HIGH, "S2": q.HIGH, "S3": q.MEDIUM, "S4": q.MEDIUM, "S5": q.LOW}
    shares = {r.frequency_category: r.pct_of_total
              for r in q.frequency_breakdown(q.service_frequency(cd)).collect()}
    assert shares == {q.HIGH: 40.0, q.MEDIUM: 40.0, q.LOW: 20.0}


def test_accessibility_audit_counts_null_as_not_accessible(spark):
    trips = []
    trips += [{"trip_id": f"A{i}", "route_id": "RA"} for i in range(10)]
    trips += [{"trip_id": f"B{i}", "route_id": "RB"} for i in range(9)]
    trips += [{"trip_id": f"C{i}", "route_id": "RC", "bikes_allowed": "1"} for i in range(3)]
    trips += [{"trip_id": "C3", "route_id": "RC", "bikes_allowed": "1", "wheelchair_accessible": "1"}]
    trips += [{"trip_id": f"C{i}", "route_id": "RC", "bikes_allowed": "2"} for i in range(4, 12)]
    routes = frame(spark, "routes", [{"route_id": r, "route_short_name": r} for r in ("RA", "RB", "RC")])
    got = [(r.route_id, r.total_trips, r.accessible_trips, r.pct_accessible)
           for r in q.accessibility_audit(frame(spark, "trips", trips), routes).collect()]
    assert got == [("RA", 10, 0, 0.0), ("RC", 12, 4, 33.33)]


@pytest.mark.parametrize("name", ["peak_hours", "busiest_platforms", "morning_destinations",
                                  "service_frequency", "frequency_breakdown",
                                  "accessibility_audit"])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_questions_match_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} tables")
    df = getattr(timetable_jobs, name)(spark, folder)
    assert_same(df, getattr(q, name.upper() + "_SQL"), folder)


def test_peak_hours_unlimited_sums_to_departures(spark):
    st = cleaned(spark, data_dir("sf0.001"), "stop_times")
    total = st.where(F.col("departure_time").isNotNull()).count()
    assert q.peak_hours(st, k=24).agg(F.sum("nb_departures")).first()[0] == total
