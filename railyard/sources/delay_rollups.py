"""Stored delay summaries, one per route and day, that answer quantiles for any period.

Layout under a store root (a shared folder)::

    <root>/summaries   route_id, day, n_obs, sketch, load_id
    <root>/polls       ids of the polls that the summaries hold, with load_id
    <root>/_loads_...  one row per committed load

A load adds its new polls to the summaries of the days they were fetched on, however
late they landed, and writes the merged summaries of these days only.  Readers take
committed loads alone and of each route and day the summary with most delays, which is
the newest since summaries only grow.  Loads into one store must not overlap.

A summary is a KLL sketch.  With 800 items kept, the rank of a quantile is off by about
a third of a per cent in 99 of 100 cases; up to about that many delays it is exact.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import realtime as rt
from railyard.sources import history

FEED = "delay_rollups"
SKETCH_ITEMS = 800
SUMMARY_DDL = "route_id string, day date, n_obs bigint, sketch binary"


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The current summary of each route and UTC day."""
    stored = history.read_table(spark, root, "summaries", FEED)
    if stored is None:
        return spark.createDataFrame([], SUMMARY_DDL)
    return stored.groupBy("route_id", "day").agg(
        F.max("n_obs").alias("n_obs"), F.max_by("sketch", "n_obs").alias("sketch"))


def add_polls(polls: DataFrame, routes_of_trips: DataFrame, root: str) -> None:
    """Add the delays of landed trip-update polls to the store; known polls are skipped."""
    spark, load_id = polls.sparkSession, uuid.uuid4().hex
    known = history.read_table(spark, root, "polls", FEED)
    fresh = rt.unique_polls(polls)
    if known is not None:
        fresh = fresh.join(known, "poll_id", "left_anti")
    updates = rt.stop_updates(rt.valid(rt.parse_trip_polls(fresh)), keep=("fetched_at",))
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("fetched_at")))
    added = (
        updates.where(F.col("arrival_delay").isNotNull()).join(routes_of_trips, "trip_id")
        .groupBy("route_id", day.alias("day")).agg(
            F.count(F.lit(1)).alias("more"),
            F.kll_sketch_agg_bigint(F.col("arrival_delay").cast("bigint"), SKETCH_ITEMS).alias("addition"))
    )
    merged = added.join(read_summaries(spark, root), ["route_id", "day"], "left").select(
        "route_id", "day", (F.col("more") + F.coalesce("n_obs", F.lit(0))).alias("n_obs"),
        F.when(F.col("sketch").isNull(), F.col("addition")).otherwise(
            F.kll_sketch_merge_bigint("sketch", "addition")).alias("sketch"))
    for table, rows in (("summaries", merged), ("polls", fresh.select("poll_id"))):
        rows.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(os.path.join(root, table))
    history.commit(spark, root, FEED, load_id)


def period_quantiles(summaries: DataFrame) -> DataFrame:
    """Median and 90th percentile of the delays per route and day, week and month."""
    periods = F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("week", "month")
    ], F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")))
    merged = summaries.select("route_id", "n_obs", "sketch", F.inline(periods)).groupBy(
        "route_id", "period", "period_start").agg(
        F.sum("n_obs").alias("n_obs"), F.kll_merge_agg_bigint("sketch", SKETCH_ITEMS).alias("sketch"))
    return merged.select(
        "route_id", "period", "period_start", "n_obs",
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name)
          for name, q in (("p50_delay_s", 0.5), ("p90_delay_s", 0.9))])
