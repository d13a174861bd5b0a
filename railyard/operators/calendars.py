"""Weekday patterns rebuilt from the single dates on which services run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.schemas import WEEKDAYS

# Days from 1970-01-01, a Thursday, to the first Monday.
FIRST_MONDAY = 4


def weekday_patterns(running: DataFrame) -> DataFrame:
    """Per service: its span, the weekdays on most of whose dates it runs, and the exceptions left.

    Setting a weekday where the service runs on more than half of its dates in the span
    leaves the fewest exceptions.
    """
    runs = [F.count_if(F.weekday("service_date") == i).alias(f"_runs{i}") for i in range(7)]
    spans = running.groupBy("service_id").agg(
        F.min("service_date").alias("start_date"), F.max("service_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_dates"), *runs)
    start, end = F.unix_date("start_date"), F.unix_date("end_date")
    flags, added, removed = [], [], []
    for i, day in enumerate(WEEKDAYS):
        first = FIRST_MONDAY + i
        dates = F.floor((end - first) / 7) - F.floor((start - 1 - first) / 7)
        n = F.col(f"_runs{i}")
        flags.append(F.when(2 * n > dates, 1).otherwise(0).alias(day))
        added.append(F.when(2 * n > dates, 0).otherwise(n))
        removed.append(F.when(2 * n > dates, dates - n).otherwise(0))
    return spans.select("service_id", "start_date", "end_date", *flags, "n_dates",
                        reduce(lambda a, b: a + b, added).cast("bigint").alias("n_added"),
                        reduce(lambda a, b: a + b, removed).cast("bigint").alias("n_removed"))


def declared_calendar(patterns: DataFrame) -> DataFrame:
    """The patterns as rows of a feed's ``calendar`` table, every cell a string."""
    return patterns.select("service_id", *[F.col(d).cast("string").alias(d) for d in WEEKDAYS],
                           *[F.date_format(c, "yyyyMMdd").alias(c) for c in ("start_date", "end_date")])


def declared_exceptions(patterns: DataFrame, running: DataFrame) -> DataFrame:
    """Rows of ``calendar_dates``: dates added to (1) and removed from (2) the patterns."""
    flags = F.array(*WEEKDAYS)
    planned = patterns.select("service_id", flags.alias("_flags"), F.explode(
        F.sequence("start_date", "end_date")).alias("service_date"))
    both = planned.join(running.withColumn("_runs", F.lit(1)), ["service_id", "service_date"], "left").withColumn(
        "_planned", F.get("_flags", F.weekday("service_date"))).withColumn("_runs", F.coalesce("_runs", F.lit(0)))
    return both.where(F.col("_runs") != F.col("_planned")).select(
        "service_id", F.date_format("service_date", "yyyyMMdd").alias("date"),
        F.when(F.col("_runs") == 1, "1").otherwise("2").alias("exception_type"))
