"""Timetable analytics: running dates, dated volumes, station roll-ups, stopping
patterns, dwell, headways, segment run times and stop activity.

Inputs are cleaned, de-duplicated timetable tables.  Calls of a trip are
ordered by integer ``stop_sequence`` with one window partitioned by
``trip_id``; a trip whose sequence repeats or is unreadable is left out of
the order-based reports.  A trip's calls are a bounded group (one route's
length), and the ``trip_id`` partitioning is reused by the per-trip
aggregations that follow, so these reports shuffle the call table once.

Joins to ``stops``, ``trips`` and calendar tables pre-aggregate the call
table first (for example to (stop_id, hour) counts), so the hub stop that
holds a large share of all calls reaches the join as a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.cleaning import leading_hour, parse_date, service_seconds, to_int
from railyard.functions.sqltext import cleaned_select, date_sql, hour_sql, int_sql, seconds_sql
from railyard.schemas import WEEKDAYS

LANGUAGES = ("fr", "nl", "de", "en")


# ------------------------------------------------------------ running dates

def service_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Every (service_id, date) a service runs: weekday pattern plus added minus removed dates."""
    flags = [to_int(d) == 1 for d in WEEKDAYS]
    start, end = parse_date("start_date"), parse_date("end_date")
    any_flag = reduce(lambda a, b: a | b, [F.coalesce(f, F.lit(False)) for f in flags])
    patterned = calendar.where(any_flag & start.isNotNull() & end.isNotNull() & (start <= end))
    # dayofweek is 1 for Sunday through 7 for Saturday.
    by_dow = F.array(*[F.coalesce(to_int(d) == 1, F.lit(False))
                       for d in ("sunday",) + WEEKDAYS[:6]])
    weekly = (
        patterned.select(
            "service_id", by_dow.alias("_dow"),
            F.explode(F.sequence(start, end)).alias("service_date"),
        )
        .where(F.element_at("_dow", F.dayofweek("service_date")))
        .select("service_id", "service_date")
    )
    exceptions = calendar_dates.select(
        "service_id", parse_date("date").alias("service_date"), to_int("exception_type").alias("_t")
    ).where(F.col("service_date").isNotNull() & F.col("service_id").isNotNull())
    added = exceptions.where(F.col("_t") == 1).select("service_id", "service_date")
    removed = exceptions.where(F.col("_t") == 2).select("service_id", "service_date")
    return (
        weekly.where(F.col("service_id").isNotNull())
        .unionByName(added)
        .distinct()
        .join(removed, ["service_id", "service_date"], "left_anti")
    )


def dated_departures_per_hour(
    stop_times: DataFrame, trips: DataFrame, running: DataFrame
) -> DataFrame:
    """Departures per hour weighted by the dates each trip runs; all 24 hours listed."""
    per_service = running.groupBy("service_id").agg(F.count(F.lit(1)).alias("_dates"))
    per_trip = (
        trips.select("trip_id", "service_id")
        .join(per_service, "service_id")
        .groupBy("trip_id")
        .agg(F.sum("_dates").alias("_weight"))
    )
    per_trip_hour = (
        stop_times.where(F.col("departure_time").isNotNull())
        .groupBy("trip_id", leading_hour("departure_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("_calls"))
    )
    per_hour = (
        per_trip_hour.join(per_trip, "trip_id")
        .groupBy("hour_of_day")
        .agg(F.sum(F.col("_calls") * F.col("_weight")).alias("nb_dated_departures"))
    )
    hours = stop_times.sparkSession.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    return hours.join(per_hour, "hour_of_day", "left").select(
        "hour_of_day",
        F.coalesce("nb_dated_departures", F.lit(0)).cast("bigint").alias("nb_dated_departures"),
    )


def daily_trip_counts(stop_times: DataFrame, trips: DataFrame, running: DataFrame) -> DataFrame:
    """Trips and calls scheduled on each calendar date."""
    calls = stop_times.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_calls"))
    per_service = (
        trips.select("trip_id", "service_id")
        .join(calls, "trip_id", "left")
        .groupBy("service_id")
        .agg(
            F.count(F.lit(1)).alias("_trips"),
            F.sum(F.coalesce("_calls", F.lit(0))).alias("_calls"),
        )
    )
    return (
        running.join(per_service, "service_id")
        .groupBy("service_date")
        .agg(
            F.sum("_trips").cast("bigint").alias("n_trips"),
            F.sum("_calls").cast("bigint").alias("n_calls"),
        )
    )


# -------------------------------------------------------- station roll-ups

def station_of(stops: DataFrame) -> DataFrame:
    """(stop_id, station_id): a stop's parent station, or the stop itself at the top."""
    return stops.select(
        "stop_id", F.coalesce("parent_station", "stop_id").alias("station_id")
    ).where(F.col("stop_id").isNotNull())


def station_rollup_calls(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Calls, distinct trips and distinct stop ids used per station."""
    stations = station_of(stops)
    per_trip = stop_times.join(stations, "stop_id").groupBy("station_id", "trip_id").agg(F.count(F.lit(1)).alias("_n"))
    # Stops are counted apart: two distinct counts in one aggregate would double the rows of all trips.
    used = stop_times.select("stop_id").distinct().join(stations, "stop_id").groupBy("station_id").agg(
        F.count_distinct("stop_id").alias("n_stop_ids"))
    per_station = per_trip.groupBy("station_id").agg(
        F.sum("_n").cast("bigint").alias("n_calls"), F.count("trip_id").alias("n_trips"),
    ).join(used, "station_id")
    names = stops.select(F.col("stop_id").alias("station_id"), F.col("stop_name").alias("station_name"))
    return per_station.join(names.dropDuplicates(["station_id"]), "station_id", "left").select(
        "station_id", "station_name", "n_calls",
        F.col("n_trips").cast("bigint"), F.col("n_stop_ids").cast("bigint"),
    )


def station_hourly_departures(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Departures per station and hour of day."""
    per_stop_hour = (
        stop_times.where(F.col("departure_time").isNotNull())
        .groupBy("stop_id", leading_hour("departure_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_stop_hour.join(station_of(stops), "stop_id")
        .groupBy("station_id", "hour_of_day")
        .agg(F.sum("_n").cast("bigint").alias("nb_departures"))
    )


def translated_stop_names(stops: DataFrame, translations: DataFrame) -> DataFrame:
    """A name for every stop in each language, falling back to the stop's own name.

    A translation applies by ``record_id`` = stop_id, or, when ``record_id`` is
    NULL, by ``field_value`` = the stop's name.  Both are equi-joins.
    """
    tr = translations.where(
        (F.col("table_name") == "stops")
        & (F.col("field_name") == "stop_name")
        & F.col("language").isin(*LANGUAGES)
    )
    by_id = tr.where(F.col("record_id").isNotNull()).join(
        stops.select(F.col("stop_id").alias("record_id"), "stop_id"), "record_id"
    ).select("stop_id", "language", "translation")
    by_name = tr.where(F.col("record_id").isNull()).join(
        stops.select(F.col("stop_name").alias("field_value"), "stop_id"), "field_value"
    ).select("stop_id", "language", "translation")
    best = by_id.unionByName(by_name).groupBy("stop_id", "language").agg(
        F.min("translation").alias("_t")
    )
    grid = stops.select(
        "stop_id", "stop_name", F.explode(F.array(*[F.lit(x) for x in LANGUAGES])).alias("language")
    )
    return grid.join(best, ["stop_id", "language"], "left").select(
        "stop_id",
        "language",
        F.coalesce("_t", "stop_name").alias("name"),
        F.col("_t").isNotNull().alias("translated"),
    )


# ------------------------------------------------------- ordered trip calls

def ordered_calls(stop_times: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Calls of trips whose integer stop sequences are all readable and distinct.

    Adds ``seq``, ``arr_s`` and ``dep_s`` (service seconds) and, from the next
    call of the same trip, ``next_stop_id`` and ``next_arr_s``.  Trips with a
    repeated or unreadable sequence are found with two partial aggregates and
    removed before the per-trip window, so a trip id carrying junk rows never
    reaches a single sort.  ``keep`` names further columns to carry along.
    """
    calls = stop_times.select(
        "trip_id", "stop_id", "arrival_time", "departure_time", *keep,
        to_int("stop_sequence").alias("seq"),
    )
    per_key = calls.groupBy("trip_id", "seq").agg(F.count(F.lit(1)).alias("_n"))
    bad_trips = (
        per_key.where((F.col("_n") > 1) | F.col("seq").isNull())
        .select("trip_id")
        .distinct()
    )
    kept = calls.join(bad_trips, calls["trip_id"].eqNullSafe(bad_trips["trip_id"]), "left_anti")
    by_seq = Window.partitionBy("trip_id").orderBy("seq")
    return (
        kept.withColumn("arr_s", service_seconds("arrival_time"))
        .withColumn("dep_s", service_seconds("departure_time"))
        .withColumn("next_stop_id", F.lead("stop_id").over(by_seq))
        .withColumn("next_arr_s", F.lead("arr_s").over(by_seq))
    )


def route_stop_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct stopping patterns per route and direction, with the trips using each."""
    patterns = ordered_calls(stop_times).groupBy("trip_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "stop_id"))).alias("_calls")
    ).select("trip_id", F.transform("_calls", lambda c: c["stop_id"]).alias("pattern"))
    return (
        trips.select("trip_id", "route_id", "direction_id")
        .join(patterns, "trip_id")
        .groupBy("route_id", "direction_id", "pattern")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def trip_summary(stop_times: DataFrame) -> DataFrame:
    """Calls, first and last stop, first departure, last arrival and running time per trip."""
    summary = ordered_calls(stop_times).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.min_by(F.struct("stop_id", "departure_time"), "seq").alias("_first"),
        F.max_by(F.struct("stop_id", "arrival_time"), "seq").alias("_last"),
    )
    first_dep = F.col("_first.departure_time")
    last_arr = F.col("_last.arrival_time")
    return summary.select(
        "trip_id",
        "n_calls",
        F.col("_first.stop_id").alias("first_stop_id"),
        first_dep.alias("first_departure"),
        F.col("_last.stop_id").alias("last_stop_id"),
        last_arr.alias("last_arrival"),
        (service_seconds(last_arr) - service_seconds(first_dep)).cast("int").alias(
            "duration_seconds"
        ),
    )


def segment_run_times(stop_times: DataFrame) -> DataFrame:
    """Running times between consecutive stops over all trips that run each segment."""
    runs = ordered_calls(stop_times).where(
        F.col("next_arr_s").isNotNull() & F.col("dep_s").isNotNull()
    ).select(
        F.col("stop_id").alias("from_stop_id"),
        F.col("next_stop_id").alias("to_stop_id"),
        (F.col("next_arr_s") - F.col("dep_s")).alias("run_s"),
    )
    return runs.groupBy("from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min("run_s").cast("int").alias("min_run_s"),
        F.avg("run_s").alias("avg_run_s"),
        F.max("run_s").cast("int").alias("max_run_s"),
    )


def platform_dwell(stop_times: DataFrame) -> DataFrame:
    """Scheduled dwell (departure minus arrival) per stop."""
    dwell = stop_times.select(
        "stop_id",
        (service_seconds("departure_time") - service_seconds("arrival_time")).alias("_dwell"),
    ).where(F.col("_dwell").isNotNull())
    return dwell.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("_dwell").alias("avg_dwell_s"),
        F.max("_dwell").cast("int").alias("max_dwell_s"),
        F.count_if(F.col("_dwell") == 0).alias("zero_dwell_calls"),
    )


def route_headways(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct departure times per route, direction and stop.

    The timetable is treated as one day.  Departures are reduced to distinct
    seconds per group before ordering, so a group holds at most one row per
    second of the service day.
    """
    deps = (
        stop_times.select("trip_id", "stop_id", service_seconds("departure_time").alias("dep_s"))
        .where(F.col("dep_s").isNotNull())
        .join(trips.select("trip_id", "route_id", "direction_id"), "trip_id")
        .select("route_id", "direction_id", "stop_id", "dep_s")
        .distinct()
    )
    w = Window.partitionBy("route_id", "direction_id", "stop_id").orderBy("dep_s")
    gaps = deps.withColumn("_gap", F.col("dep_s") - F.lag("dep_s").over(w))
    return gaps.groupBy("route_id", "direction_id", "stop_id").agg(
        F.count(F.lit(1)).alias("n_departures"),
        F.min("_gap").cast("int").alias("min_headway_s"),
        F.avg("_gap").alias("avg_headway_s"),
        F.max("_gap").cast("int").alias("max_headway_s"),
    )


def stop_activity(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Calls, distinct trips and routes, first and last departure per stop."""
    per_stop_trip = (
        stop_times.where(F.col("stop_id").isNotNull())
        .select("stop_id", "trip_id", service_seconds("departure_time").alias("dep_s"))
        .groupBy("stop_id", "trip_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("dep_s").alias("_lo"), F.max("dep_s").alias("_hi"))
    )
    base = per_stop_trip.groupBy("stop_id").agg(
        F.sum("_n").cast("bigint").alias("n_calls"),
        F.count("trip_id").alias("n_trips"),
        F.min("_lo").cast("int").alias("first_departure_s"),
        F.max("_hi").cast("int").alias("last_departure_s"),
    )
    trip_routes = trips.select("trip_id", "route_id").where(F.col("route_id").isNotNull()).distinct()
    routes = (
        per_stop_trip.select("stop_id", "trip_id")
        .join(trip_routes, "trip_id")
        .groupBy("stop_id")
        .agg(F.count_distinct("route_id").alias("n_routes"))
    )
    return base.join(routes, "stop_id", "left").select(
        "stop_id",
        "n_calls",
        F.col("n_trips").cast("bigint"),
        F.coalesce("n_routes", F.lit(0)).cast("bigint").alias("n_routes"),
        "first_departure_s",
        "last_departure_s",
    )


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables for the reports above.

_ISO_FLAGS = ", ".join(int_sql(d) for d in WEEKDAYS)

SERVICE_DATES_CTE = f"""
cal AS ({cleaned_select('calendar')}),
cdx AS ({cleaned_select('calendar_dates')}),
weekly AS (
  SELECT service_id, CAST(d AS DATE) AS service_date FROM (
    SELECT service_id, [{_ISO_FLAGS}] AS flags,
           unnest(generate_series({date_sql('start_date')}, {date_sql('end_date')},
                                  INTERVAL 1 DAY)) AS d
    FROM cal WHERE {date_sql('start_date')} <= {date_sql('end_date')})
  WHERE list_extract(flags, isodow(d)) = 1 AND service_id IS NOT NULL),
added AS (SELECT service_id, {date_sql('date')} AS service_date FROM cdx
          WHERE {int_sql('exception_type')} = 1 AND {date_sql('date')} IS NOT NULL
            AND service_id IS NOT NULL),
removed AS (SELECT service_id, {date_sql('date')} AS service_date FROM cdx
            WHERE {int_sql('exception_type')} = 2 AND {date_sql('date')} IS NOT NULL),
sd AS (SELECT * FROM (SELECT * FROM weekly UNION SELECT * FROM added)
       EXCEPT SELECT * FROM removed)
"""

SERVICE_DATES_SQL = f"WITH {SERVICE_DATES_CTE} SELECT service_id, service_date FROM sd"

DATED_DEPARTURES_PER_HOUR_SQL = f"""
WITH {SERVICE_DATES_CTE},
st AS ({cleaned_select('stop_times')}),
t AS ({cleaned_select('trips')}),
per_service AS (SELECT service_id, count(*) AS n FROM sd GROUP BY 1),
per_trip AS (SELECT trip_id, sum(n) AS w FROM t JOIN per_service USING (service_id) GROUP BY 1),
per_hour AS (SELECT {hour_sql('departure_time')} AS h, sum(w) AS n
             FROM st JOIN per_trip USING (trip_id)
             WHERE departure_time IS NOT NULL GROUP BY 1)
SELECT CAST(range AS INTEGER) AS hour_of_day, CAST(coalesce(n, 0) AS BIGINT) AS nb_dated_departures
FROM range(24) LEFT JOIN per_hour ON per_hour.h = range
"""

DAILY_TRIP_COUNTS_SQL = f"""
WITH {SERVICE_DATES_CTE},
st AS ({cleaned_select('stop_times')}),
t AS ({cleaned_select('trips')}),
calls AS (SELECT trip_id, count(*) AS c FROM st GROUP BY 1)
SELECT service_date, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(sum(coalesce(c, 0)) AS BIGINT) AS n_calls
FROM t JOIN sd USING (service_id) LEFT JOIN calls USING (trip_id)
GROUP BY service_date
"""

_STATIONS_CTE = f"""
st AS ({cleaned_select('stop_times')}),
s AS ({cleaned_select('stops')}),
m AS (SELECT stop_id, coalesce(parent_station, stop_id) AS station_id FROM s
      WHERE stop_id IS NOT NULL)
"""

STATION_ROLLUP_CALLS_SQL = f"""
WITH {_STATIONS_CTE},
x AS (SELECT m.station_id, CAST(count(*) AS BIGINT) AS n_calls,
             CAST(count(DISTINCT st.trip_id) AS BIGINT) AS n_trips,
             CAST(count(DISTINCT st.stop_id) AS BIGINT) AS n_stop_ids
      FROM st JOIN m ON st.stop_id = m.stop_id GROUP BY 1)
SELECT x.station_id, s.stop_name AS station_name, n_calls, n_trips, n_stop_ids
FROM x LEFT JOIN s ON s.stop_id = x.station_id
"""

STATION_HOURLY_DEPARTURES_SQL = f"""
WITH {_STATIONS_CTE}
SELECT m.station_id, CAST({hour_sql('st.departure_time')} AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS nb_departures
FROM st JOIN m ON st.stop_id = m.stop_id
WHERE st.departure_time IS NOT NULL GROUP BY 1, 2
"""

TRANSLATED_STOP_NAMES_SQL = f"""
WITH s AS ({cleaned_select('stops')}),
tr AS (SELECT * FROM ({cleaned_select('translations')})
       WHERE table_name = 'stops' AND field_name = 'stop_name'
         AND language IN ('fr', 'nl', 'de', 'en')),
langs AS (SELECT unnest(['fr', 'nl', 'de', 'en']) AS language),
m AS (SELECT s.stop_id, tr.language, min(tr.translation) AS t FROM s JOIN tr
      ON tr.record_id = s.stop_id OR (tr.record_id IS NULL AND tr.field_value = s.stop_name)
      GROUP BY 1, 2)
SELECT s.stop_id, l.language, coalesce(m.t, s.stop_name) AS name, m.t IS NOT NULL AS translated
FROM s CROSS JOIN langs l LEFT JOIN m ON m.stop_id = s.stop_id AND m.language = l.language
"""

VALID_CALLS_CTE = f"""
st AS ({cleaned_select('stop_times')}),
c AS (SELECT trip_id, stop_id, arrival_time, departure_time, pickup_type, drop_off_type, {int_sql('stop_sequence')} AS seq,
             {seconds_sql('arrival_time')} AS arr_s, {seconds_sql('departure_time')} AS dep_s
      FROM st),
bad AS (SELECT trip_id FROM c GROUP BY trip_id
        HAVING count(*) FILTER (WHERE seq IS NULL) > 0 OR count(*) > count(DISTINCT seq)),
v AS (SELECT * FROM c WHERE NOT EXISTS
        (SELECT 1 FROM bad WHERE bad.trip_id IS NOT DISTINCT FROM c.trip_id))
"""

ROUTE_STOP_PATTERNS_SQL = f"""
WITH {VALID_CALLS_CTE},
t AS ({cleaned_select('trips')}),
p AS (SELECT trip_id, list(stop_id ORDER BY seq) AS pattern FROM v GROUP BY trip_id)
SELECT t.route_id, t.direction_id, p.pattern, CAST(count(*) AS BIGINT) AS n_trips
FROM t JOIN p ON t.trip_id = p.trip_id GROUP BY ALL
"""

TRIP_SUMMARY_SQL = f"""
WITH {VALID_CALLS_CTE}
SELECT trip_id, CAST(count(*) AS BIGINT) AS n_calls,
       arg_min_null(stop_id, seq) AS first_stop_id,
       arg_min_null(departure_time, seq) AS first_departure,
       arg_max_null(stop_id, seq) AS last_stop_id,
       arg_max_null(arrival_time, seq) AS last_arrival,
       CAST(arg_max_null(arr_s, seq) - arg_min_null(dep_s, seq) AS INTEGER) AS duration_seconds
FROM v GROUP BY trip_id
"""

SEGMENT_RUN_TIMES_SQL = f"""
WITH {VALID_CALLS_CTE},
r AS (SELECT stop_id AS from_stop_id,
             lead(stop_id) OVER (PARTITION BY trip_id ORDER BY seq) AS to_stop_id,
             lead(arr_s) OVER (PARTITION BY trip_id ORDER BY seq) - dep_s AS run
      FROM v)
SELECT from_stop_id, to_stop_id, CAST(count(*) AS BIGINT) AS n_runs,
       CAST(min(run) AS INTEGER) AS min_run_s, avg(run) AS avg_run_s,
       CAST(max(run) AS INTEGER) AS max_run_s
FROM r WHERE run IS NOT NULL GROUP BY 1, 2
"""

PLATFORM_DWELL_SQL = f"""
WITH st AS ({cleaned_select('stop_times')}),
d AS (SELECT stop_id, {seconds_sql('departure_time')} - {seconds_sql('arrival_time')} AS dwell
      FROM st)
SELECT stop_id, CAST(count(*) AS BIGINT) AS n_calls, avg(dwell) AS avg_dwell_s,
       CAST(max(dwell) AS INTEGER) AS max_dwell_s,
       CAST(count(*) FILTER (WHERE dwell = 0) AS BIGINT) AS zero_dwell_calls
FROM d WHERE dwell IS NOT NULL GROUP BY stop_id
"""

ROUTE_HEADWAYS_SQL = f"""
WITH st AS ({cleaned_select('stop_times')}),
t AS ({cleaned_select('trips')}),
d AS (SELECT DISTINCT route_id, direction_id, stop_id, dep FROM (
        SELECT t.route_id, t.direction_id, st.stop_id, {seconds_sql('st.departure_time')} AS dep
        FROM st JOIN t ON st.trip_id = t.trip_id) WHERE dep IS NOT NULL),
g AS (SELECT *, dep - lag(dep) OVER (PARTITION BY route_id, direction_id, stop_id ORDER BY dep)
             AS gap FROM d)
SELECT route_id, direction_id, stop_id, CAST(count(*) AS BIGINT) AS n_departures,
       CAST(min(gap) AS INTEGER) AS min_headway_s, avg(gap) AS avg_headway_s,
       CAST(max(gap) AS INTEGER) AS max_headway_s
FROM g GROUP BY ALL
"""

STOP_ACTIVITY_SQL = f"""
WITH st AS ({cleaned_select('stop_times')}),
t AS ({cleaned_select('trips')}),
b AS (SELECT stop_id, CAST(count(*) AS BIGINT) AS n_calls,
             CAST(count(DISTINCT trip_id) AS BIGINT) AS n_trips,
             CAST(min({seconds_sql('departure_time')}) AS INTEGER) AS first_departure_s,
             CAST(max({seconds_sql('departure_time')}) AS INTEGER) AS last_departure_s
      FROM st WHERE stop_id IS NOT NULL GROUP BY stop_id),
r AS (SELECT x.stop_id, count(DISTINCT t.route_id) AS n FROM
        (SELECT DISTINCT stop_id, trip_id FROM st WHERE stop_id IS NOT NULL) x
        JOIN t ON x.trip_id = t.trip_id WHERE t.route_id IS NOT NULL GROUP BY 1)
SELECT b.stop_id, n_calls, n_trips, CAST(coalesce(r.n, 0) AS BIGINT) AS n_routes,
       first_departure_s, last_departure_s
FROM b LEFT JOIN r ON b.stop_id = r.stop_id
"""
