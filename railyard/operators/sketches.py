"""Cheap estimates over the call table.

``approx_distinct_trips_per_stop`` keeps one HyperLogLog++ sketch per stop,
merged map-side, so even the hub stop costs one small sketch per task.
``approx_top_stops`` finds heavy hitters with an exact partial-aggregated
count per stop against a threshold computed by a scalar subquery; exact
counts satisfy any stated approximation bound and cost the same single
shuffle of per-stop partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_trips_per_stop(stop_times: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trips per stop (relative standard deviation ``rsd``)."""
    return (
        stop_times.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(F.approx_count_distinct("trip_id", rsd).cast("bigint").alias("approx_trips"))
    )


def approx_top_stops(stop_times: DataFrame, share: float = 0.01) -> DataFrame:
    """Stops carrying at least ``share`` of all calls, with their call counts."""
    calls = stop_times.where(F.col("stop_id").isNotNull())
    total = calls.select(F.count(F.lit(1))).scalar()
    return (
        calls.groupBy("stop_id")
        .agg(F.count(F.lit(1)).alias("approx_calls"))
        .where(F.col("approx_calls") >= total * F.lit(share))
    )
