"""Editions of the timetable kept side by side, and what changed between two of them."""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.plans.feed_import import typed_rows
from railyard.schemas import TABLES

EDITION_TABLES = ("trips", "stop_times")


def store_edition(raw_tables: Mapping[str, DataFrame], root: str, edition: str) -> None:
    """Clean, type and store the raw trips and calls of an edition; one that exists is never written to."""
    for name in EDITION_TABLES:
        typed_rows(raw_tables[name], name).select(*TABLES[name].columns).write.parquet(
            os.path.join(root, edition, name))


def read_edition(spark: SparkSession, root: str, edition: str) -> dict[str, DataFrame]:
    return {n: spark.read.schema(TABLES[n].typed_schema).parquet(os.path.join(root, edition, n))
            for n in EDITION_TABLES}


def _compared(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Per key: whether each edition has it, and whether the sets of rows under it differ."""
    both = old.select("*", F.lit(True).alias("_old"), F.lit(False).alias("_new")).unionByName(
        new.select("*", F.lit(False).alias("_old"), F.lit(True).alias("_new")))
    rows = both.where(F.col("trip_id").isNotNull()).groupBy(*old.columns).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    return rows.groupBy(*key).agg(F.max("_old").alias("in_old"), F.max("_new").alias("in_new"),
                                  F.max(F.col("_old") != F.col("_new")).alias("differs"))


def edition_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """One row per trip whose rows differ between two editions.

    Rows are compared as sets, NULL being a value.  A call is known by its trip and
    ``stop_sequence``.  A trip is added or withdrawn if only one edition has its id, in
    either table.
    """
    trips = _compared(old["trips"], new["trips"], ["trip_id"]).select(
        "trip_id", "in_old", "in_new", F.col("differs").alias("trip_changed"))
    here, there = F.col("in_old"), F.col("in_new")
    calls = _compared(old["stop_times"], new["stop_times"], ["trip_id", "stop_sequence"]).groupBy("trip_id").agg(
        F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"),
        F.count_if(there & ~here).alias("calls_added"), F.count_if(here & ~there).alias("calls_removed"),
        F.count_if(here & there & F.col("differs")).alias("calls_changed"))
    counts = ["calls_added", "calls_removed", "calls_changed"]
    found = trips.unionByName(calls, allowMissingColumns=True).groupBy("trip_id").agg(
        F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"),
        F.coalesce(F.max("trip_changed"), F.lit(False)).alias("trip_changed"),
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts])
    change = F.when(~here, "added").when(~there, "withdrawn").otherwise("changed")
    return found.where(F.col("trip_changed") | (reduce(lambda a, b: a + b, [F.col(c) for c in counts]) > 0)).select(
        "trip_id", change.alias("change"), "trip_changed", *counts)
