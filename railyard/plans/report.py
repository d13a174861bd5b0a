"""The five timetable questions as one job over an imported feed.

The tables that the questions read are first imported (``plans.feed_import``), then
the questions run over the typed rows.  These are there for refused tables too, so
every question is answered.  Every answer is a top-k or a three-row breakdown,
so the one-partition ranking windows below see at most ten rows each.  The
answers are stacked into one long table:
``question``, ``rank`` (1 = first row of that answer), ``item`` (the hour,
platform, headsign, class or route) and up to two figures.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.operators import timetable as q
from railyard.plans.feed_import import import_feed, read_checked
from railyard.session import checkpoint_root
from railyard.sources.gtfs import read_table

READ_TABLES = ("stop_times", "stops", "trips", "routes", "calendar_dates")


def _stack(name: str, df: DataFrame, order: list, item, first, second=None) -> DataFrame:
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.lit(name).alias("question"),
        F.col("rank").cast("int").alias("rank"),
        item.cast("string").alias("item"),
        first.cast("double").alias("value"),
        (second if second is not None else F.lit(None)).cast("double").alias("share"),
    )


def question_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Answers of the five questions over cleaned tables, stacked into one table."""
    st, stops, trips = tables["stop_times"], tables["stops"], tables["trips"]
    peak = q.peak_hours(st)
    platforms = q.busiest_platforms(st, stops, q.HUB_NAMES)
    morning = q.morning_destinations(trips, st)
    breakdown = q.frequency_breakdown(q.service_frequency(tables["calendar_dates"]))
    access = q.accessibility_audit(trips, tables["routes"])
    parts = [
        _stack("peak_hours", peak, [F.desc("nb_departures"), "hour_of_day"],
               F.col("hour_of_day"), F.col("nb_departures")),
        _stack("busiest_platforms", platforms,
               [F.desc("nb_events"), F.asc_nulls_first("platform_code")],
               F.col("platform_code"), F.col("nb_events")),
        _stack("morning_destinations", morning, [F.desc("nb_trips"), "trip_headsign"],
               F.col("trip_headsign"), F.col("nb_trips")),
        _stack("frequency_breakdown", breakdown, [F.desc("nb_services"), "frequency_category"],
               F.col("frequency_category"), F.col("nb_services"), F.col("pct_of_total")),
        _stack("accessibility_audit", access, ["pct_accessible", "route_id"],
               F.col("route_id"), F.col("total_trips"), F.col("pct_accessible")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def timetable_question_report(spark: SparkSession, root: str) -> DataFrame:
    """Import the feed under ``root`` into a fresh folder, then answer the five questions."""
    out_root = os.path.join(checkpoint_root(spark), f"report-{uuid.uuid4().hex}")
    import_feed({n: read_table(spark, root, n) for n in READ_TABLES}, out_root, READ_TABLES)

    def table(name: str) -> DataFrame:
        rows = read_checked(spark, out_root, name)
        return rows.select(*[F.col(c).cast("string") for c in rows.columns])

    return question_report({n: table(n) for n in READ_TABLES})
