"""The five timetable questions: peak hours, busiest platforms, morning
destinations, service frequency (per service and per class) and accessibility.

Inputs are cleaned timetable tables (``sources.gtfs.cleaned``): cells
stripped, empty as NULL, exact repeated rows removed.  The questions count
timetable rows, not dated runs: no calendar weighting is applied.  Ties are
broken by the group key so results are deterministic.

Plans: every aggregation is a hash aggregate with a map-side partial step, so
a hot key (the hub station holds a large share of all calls) is combined
before the shuffle.  Joins against ``stops`` and ``routes`` are left to the
optimizer, which broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and sort-merges otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.cleaning import (
    ascii_lower,
    leading_hour,
    parse_date,
    round_half_up,
    to_int,
)
from railyard.functions.sqltext import cleaned_select, hour_sql, int_sql, date_sql, pct_sql

HIGH = "High Frequency"
MEDIUM = "Medium Frequency"
LOW = "Low Frequency/Special"


def peak_hours(stop_times: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours of the day with most scheduled departures."""
    return (
        stop_times.where(F.col("departure_time").isNotNull())
        .groupBy(leading_hour("departure_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("nb_departures"))
        .orderBy(F.desc("nb_departures"), F.asc("hour_of_day"))
        .limit(k)
    )


def busiest_platforms(
    stop_times: DataFrame, stops: DataFrame, names: Sequence[str], k: int = 3
) -> DataFrame:
    """The ``k`` platform codes with most calls at stops whose name contains any of ``names``.

    Names match as substrings with ASCII letters compared without case; other
    characters (accents included) must be equal.  Calls group on the platform
    code alone, so NULL is a group.
    """
    lowered = ascii_lower("stop_name")
    match = F.lit(False)
    for name in names:
        match = match | F.coalesce(lowered.contains(ascii_lower(F.lit(name))), F.lit(False))
    matched = stops.where(match).select("stop_id", "platform_code")
    return (
        stop_times.select("stop_id")
        .join(matched, "stop_id")
        .groupBy("platform_code")
        .agg(F.count(F.lit(1)).alias("nb_events"))
        .orderBy(F.desc("nb_events"), F.asc_nulls_first("platform_code"))
        .limit(k)
    )


def morning_destinations(
    trips: DataFrame, stop_times: DataFrame, before: str = "12:00:00", k: int = 3
) -> DataFrame:
    """The ``k`` headsigns with most trips whose call number 1 departs before ``before``.

    The cutoff compares text, so ``24:30:00`` and the unpadded ``8:05:00`` are
    not morning.
    """
    first_calls = stop_times.where(
        (to_int("stop_sequence") == 1)
        & F.col("departure_time").isNotNull()
        & (F.col("departure_time") < F.lit(before))
    ).select("trip_id")
    headsigns = trips.where(F.col("trip_headsign").isNotNull()).select("trip_id", "trip_headsign")
    return (
        headsigns.join(first_calls, "trip_id")
        .groupBy("trip_headsign")
        .agg(F.count(F.lit(1)).alias("nb_trips"))
        .orderBy(F.desc("nb_trips"), F.asc("trip_headsign"))
        .limit(k)
    )


def service_frequency(calendar_dates: DataFrame, high: int = 5, medium: int = 2) -> DataFrame:
    """Classify each service by added service days per week over its own date span.

    Only added dates count.  ``avg_days_per_week = active_days * 7 / span``
    with an inclusive span from first to last added date, so a one-day
    service scores 7.  Thresholds are compared exactly on integers.
    """
    added = calendar_dates.where(to_int("exception_type") == 1).select(
        "service_id", parse_date("date").alias("d")
    )
    per_service = added.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )
    span = F.datediff("last_date", "first_date") + 1
    weekly = F.col("active_days") * 7
    category = (
        F.when(weekly >= span * high, F.lit(HIGH))
        .when(weekly >= span * medium, F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )
    return per_service.select(
        "service_id",
        "active_days",
        (weekly.cast("double") / span.cast("double")).alias("avg_days_per_week"),
        category.alias("frequency_category"),
    )


def frequency_breakdown(classified: DataFrame) -> DataFrame:
    """Services per frequency class and each class's share of all, largest first."""
    per_class = classified.groupBy("frequency_category").agg(
        F.count(F.lit(1)).alias("nb_services")
    )
    # At most three rows reach this window, so one partition is safe.
    total = F.sum("nb_services").over(Window.partitionBy())
    return per_class.select(
        "frequency_category",
        "nb_services",
        round_half_up(F.col("nb_services"), total).alias("pct_of_total"),
    ).orderBy(F.desc("nb_services"), F.asc("frequency_category"))


def accessibility_audit(
    trips: DataFrame, routes: DataFrame, min_trips: int = 10, k: int = 10
) -> DataFrame:
    """The ``k`` routes with the lowest share of trips offering wheelchair or bike access.

    A trip is accessible when ``wheelchair_accessible`` or ``bikes_allowed``
    is ``'1'``; NULL counts as not accessible.  Trips are aggregated per
    route before the join (route ids are unique), so only one row per route
    meets the routes table.
    """
    flag = (F.col("wheelchair_accessible") == "1") | (F.col("bikes_allowed") == "1")
    per_route = (
        trips.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.count_if(F.coalesce(flag, F.lit(False))).alias("accessible_trips"),
        )
        .where(F.col("total_trips") >= min_trips)
    )
    names = routes.select("route_id", "route_short_name", "route_long_name")
    return (
        per_route.join(names, "route_id")
        .select(
            "route_id",
            "route_short_name",
            "route_long_name",
            "total_trips",
            "accessible_trips",
            round_half_up(F.col("accessible_trips"), F.col("total_trips")).alias(
                "pct_accessible"
            ),
        )
        .orderBy(F.asc("pct_accessible"), F.asc("route_id"))
        .limit(k)
    )


# Reference SQL (DuckDB) for the questions above, with default parameters and
# the hub station's French and Dutch names as the platform search.
HUB_NAMES = ("Orvane-Centrale", "Orvaan-Centraal")

PEAK_HOURS_SQL = f"""
WITH st AS ({cleaned_select('stop_times')})
SELECT CAST({hour_sql('departure_time')} AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS nb_departures
FROM st WHERE departure_time IS NOT NULL
GROUP BY 1 ORDER BY nb_departures DESC, hour_of_day ASC LIMIT 5
"""

_LOWER = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BUSIEST_PLATFORMS_SQL = f"""
WITH st AS ({cleaned_select('stop_times')}),
     s AS ({cleaned_select('stops')}),
     m AS (SELECT stop_id, platform_code FROM s
           WHERE coalesce(contains({_LOWER.format(x='stop_name')}, 'orvane-centrale'), false)
              OR coalesce(contains({_LOWER.format(x='stop_name')}, 'orvaan-centraal'), false))
SELECT m.platform_code, CAST(count(*) AS BIGINT) AS nb_events
FROM st JOIN m ON st.stop_id = m.stop_id
GROUP BY m.platform_code
ORDER BY nb_events DESC, m.platform_code ASC NULLS FIRST LIMIT 3
"""

MORNING_DESTINATIONS_SQL = f"""
WITH st AS ({cleaned_select('stop_times')}),
     t AS ({cleaned_select('trips')})
SELECT t.trip_headsign, CAST(count(*) AS BIGINT) AS nb_trips
FROM t JOIN st ON t.trip_id = st.trip_id
WHERE {int_sql('st.stop_sequence')} = 1 AND st.departure_time IS NOT NULL
  AND st.departure_time < '12:00:00' AND t.trip_headsign IS NOT NULL
GROUP BY t.trip_headsign ORDER BY nb_trips DESC, t.trip_headsign ASC LIMIT 3
"""

_CLASSIFIED_SQL = f"""
cd AS ({cleaned_select('calendar_dates')}),
added AS (SELECT service_id, {date_sql('date')} AS d FROM cd
          WHERE {int_sql('exception_type')} = 1),
per AS (SELECT service_id, CAST(count(*) AS BIGINT) AS active_days,
               date_diff('day', min(d), max(d)) + 1 AS span
        FROM added GROUP BY service_id),
classified AS (
  SELECT service_id, active_days,
         CAST(active_days * 7 AS DOUBLE) / span AS avg_days_per_week,
         CASE WHEN active_days * 7 >= 5 * span THEN 'High Frequency'
              WHEN active_days * 7 >= 2 * span THEN 'Medium Frequency'
              ELSE 'Low Frequency/Special' END AS frequency_category
  FROM per)
"""

SERVICE_FREQUENCY_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT service_id, active_days, avg_days_per_week, frequency_category FROM classified
"""

FREQUENCY_BREAKDOWN_SQL = f"""
WITH {_CLASSIFIED_SQL},
per_class AS (SELECT frequency_category, CAST(count(*) AS BIGINT) AS nb_services
              FROM classified GROUP BY 1)
SELECT frequency_category, nb_services,
       {pct_sql('nb_services', '(SELECT sum(nb_services) FROM per_class)')} AS pct_of_total
FROM per_class ORDER BY nb_services DESC, frequency_category
"""

ACCESSIBILITY_AUDIT_SQL = f"""
WITH t AS ({cleaned_select('trips')}),
     r AS ({cleaned_select('routes')}),
     per AS (SELECT route_id, CAST(count(*) AS BIGINT) AS total_trips,
                    CAST(sum(CASE WHEN wheelchair_accessible = '1' OR bikes_allowed = '1'
                                  THEN 1 ELSE 0 END) AS BIGINT) AS accessible_trips
             FROM t WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) >= 10)
SELECT per.route_id, r.route_short_name, r.route_long_name, total_trips, accessible_trips,
       {pct_sql('accessible_trips', 'total_trips')} AS pct_accessible
FROM per JOIN r ON per.route_id = r.route_id
ORDER BY pct_accessible ASC, per.route_id ASC LIMIT 10
"""
