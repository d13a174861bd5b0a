"""Network jobs over a folder of raw timetable tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.cleaning import service_seconds
from railyard.operators import network as nw
from railyard.operators import sketches as sk
from railyard.operators.schedule import ordered_calls, service_dates
from railyard.sources.gtfs import cleaned

# The hub station the reachability reports start from, by its French name.
HUB_NAME = "Orvane-Centrale"
# Day and start time of the earliest-arrival report.
JOURNEY_DATE = dt.date(2025, 3, 12)
JOURNEY_START = "08:00:00"


def station_components(spark: SparkSession, root: str) -> DataFrame:
    return nw.station_components(
        cleaned(spark, root, "stop_times"), cleaned(spark, root, "stops"),
        cleaned(spark, root, "transfers"),
    )


def _run_edges(spark: SparkSession, root: str) -> DataFrame:
    return nw.run_edges(cleaned(spark, root, "stop_times"), cleaned(spark, root, "stops"))


def min_hops_from_hub(spark: SparkSession, root: str) -> DataFrame:
    stops = cleaned(spark, root, "stops")
    return nw.min_hops(_run_edges(spark, root), nw.hub_station(stops, HUB_NAME))


def earliest_arrival(spark: SparkSession, root: str) -> DataFrame:
    stops = cleaned(spark, root, "stops")
    running = service_dates(cleaned(spark, root, "calendar"), cleaned(spark, root, "calendar_dates"))
    services = running.where(F.col("service_date") == F.lit(JOURNEY_DATE)).select("service_id")
    trips = cleaned(spark, root, "trips").join(services, "service_id", "left_semi").select("trip_id")
    calls = ordered_calls(cleaned(spark, root, "stop_times").join(trips, "trip_id", "left_semi"))
    start_s = spark.range(1).select(service_seconds(F.lit(JOURNEY_START))).first()[0]
    return nw.earliest_arrival(nw.connections(calls, stops), nw.hub_station(stops, HUB_NAME), start_s)


def station_centrality(spark: SparkSession, root: str) -> DataFrame:
    return nw.pagerank(_run_edges(spark, root))


def approx_distinct_trips_per_stop(spark: SparkSession, root: str) -> DataFrame:
    return sk.approx_distinct_trips_per_stop(cleaned(spark, root, "stop_times", distinct=False))


def approx_top_stops(spark: SparkSession, root: str) -> DataFrame:
    return sk.approx_top_stops(cleaned(spark, root, "stop_times", distinct=False))
