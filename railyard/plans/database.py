"""The transit database: all declared tables of the timetable and the realtime history, by name.

``build_database`` creates each table that does not exist yet, with its declared columns
and types, and adds what is new:

* timetable rows are cleaned and typed and counted once.  Rows that miss a required
  or key column, or share their key with another distinct row, are set aside in
  ``rejected_rows`` with the reason; all others are stored, also those without a parent;
* the realtime history takes every valid poll that it does not hold, and
  ``rejected_polls`` keeps the others unchanged, with the reason.

Each table is filled by one append of rows that it lacks, and a poll's header follows
its details.  A run that stopped half way is therefore completed by the next one, and a
run over the same input stores nothing twice.  Rows without a parent are counted after
the load in ``missing_parents``.

Trips and calls are bucketed by ``trip_id``, so that reports for each trip, and joins of
the two, need no shuffle.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import quality
from railyard.operators import realtime as rt
from railyard.plans.feed_import import repeated_keys, typed_rows
from railyard.schemas import FEED_TABLES, HISTORY_TABLES, TABLES
from railyard.session import checkpoint_root
from railyard.sources.gtfs import read_table
from railyard.sources.polls import ALERT_POLLS, TRIP_POLLS, read_polls

BUCKETED = {"trips": "trip_id", "stop_times": "trip_id, stop_sequence"}
LOGS = {
    "rejected_rows": "table_name string, reason string, row string",
    "rejected_polls": "feed string, poll_id bigint, fetched_at timestamp, reason string, body string",
    "missing_parents": "checked_at timestamp, child_table string, child_key string, orphan_rows bigint",
}
# History tables of each feed in the order they are filled: the headers mark a poll as complete.
FILLED = {
    rt.TRIP_FEED: {"realtime_stop_updates": rt.stop_updates, "realtime_snapshots": rt.trip_headers},
    rt.ALERT_FEED: {
        "realtime_alerts": rt.alerts, "realtime_alert_texts": rt.alert_texts,
        "realtime_alert_entities": rt.alert_entities, "realtime_alert_periods": rt.alert_periods,
        "realtime_alert_snapshots": rt.alert_headers},
}


def create_tables(spark: SparkSession, database: str, root: str, buckets: int) -> None:
    """Create the database and each of its tables that does not exist; data lies below ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    columns = {n: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[n].typed_schema) for n in FEED_TABLES}
    for name, declared in (columns | HISTORY_TABLES | LOGS).items():
        layout = ""
        if name in BUCKETED:
            layout = f"CLUSTERED BY (trip_id) SORTED BY ({BUCKETED[name]}) INTO {buckets} BUCKETS"
        path = os.path.join(root, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({declared}) USING parquet {layout} LOCATION '{path}'")


def _append(rows: DataFrame, table: str) -> None:
    spark = rows.sparkSession
    rows.select(*spark.table(table).columns).write.insertInto(table)


def _add_timetable_rows(spark: SparkSession, database: str, name: str, raw: DataFrame, buckets: int) -> None:
    spec, table = TABLES[name], f"{database}.{name}"
    held = spark.table(table)
    rows = typed_rows(raw, name).select(*spec.columns).subtract(held).checkpoint()
    must = dict.fromkeys((*spec.required, *spec.key))
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in must], F.lit(False))
    judged = rows.withColumn("_again", F.lit(None).cast("boolean"))
    if spec.key:
        again = repeated_keys(rows.unionByName(held), name).withColumn("_again", F.lit(True))
        judged = rows.join(again, list(spec.key), "left")
    reason = F.when(missing, "missing value").when(F.col("_again"), "repeated key")
    judged = judged.withColumn("_reason", reason)
    refused = judged.where("_reason is not null").select(
        F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), F.to_json(F.struct(*spec.columns)).alias("row"))
    _append(refused.subtract(spark.table(f"{database}.rejected_rows")), f"{database}.rejected_rows")
    good = judged.where("_reason is null")
    _append(good.repartition(buckets, "trip_id") if name in BUCKETED else good, table)


def _add_polls(spark: SparkSession, database: str, feed: str, polls: DataFrame) -> None:
    parse = {rt.TRIP_FEED: rt.parse_trip_polls, rt.ALERT_FEED: rt.parse_alert_polls}[feed]
    tables = FILLED[feed]
    rejected = spark.table(f"{database}.rejected_polls").where(F.col("feed") == feed).select("poll_id")
    known = spark.table(f"{database}.{list(tables)[-1]}").select(F.col("snapshot_id").alias("poll_id"))
    parsed = parse(rt.unique_polls(polls).join(known.unionByName(rejected), "poll_id", "left_anti")).checkpoint()
    good = rt.valid(parsed)
    for name, rows_of in tables.items():
        table = f"{database}.{name}"
        stored = spark.table(table).select("snapshot_id").distinct()
        _append(rows_of(good).join(stored, "snapshot_id", "left_anti"), table)
    _append(parsed.where("reason is not null").withColumn("feed", F.lit(feed)), f"{database}.rejected_polls")


def _audit(spark: SparkSession, database: str) -> None:
    """Count the rows without a parent for every declared key."""
    static = quality.foreign_key_orphans({n: spark.table(f"{database}.{n}") for n in FEED_TABLES})
    names = {short: long for short, long in quality.AUDIT_NAMES.items()}
    history = quality.realtime_reference_audit({short: spark.table(f"{database}.{long}") for short, long in names.items()})
    found = static.groupBy("child_table", F.col("child_column").alias("child_key")).agg(
        F.sum("n_rows").alias("orphan_rows")).unionByName(history.select("child_table", "child_key", "orphan_rows"))
    _append(found.where("orphan_rows > 0").withColumn("checked_at", F.current_timestamp()), f"{database}.missing_parents")


def build_database(spark: SparkSession, feed: Mapping[str, DataFrame], trip_polls: DataFrame, alert_polls: DataFrame,
                   database: str, root: str, buckets: int | None = None) -> DataFrame:
    """Create or extend the database and report, per table, the rows stored and those set aside.

    ``feed`` maps timetable tables to their raw rows; absent ones stay as they are.
    ``buckets`` (by default as many as the session has shuffle partitions) counts
    only when the tables are created.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    create_tables(spark, database, root, buckets)
    for name, raw in feed.items():
        _add_timetable_rows(spark, database, name, raw, buckets)
    _add_polls(spark, database, rt.TRIP_FEED, trip_polls)
    _add_polls(spark, database, rt.ALERT_FEED, alert_polls)
    _audit(spark, database)
    headers = {rt.TRIP_FEED: "realtime_snapshots", rt.ALERT_FEED: "realtime_alert_snapshots"}
    label = F.when(F.col("feed") == rt.TRIP_FEED, headers[rt.TRIP_FEED]).otherwise(headers[rt.ALERT_FEED])
    refused = spark.table(f"{database}.rejected_rows").select("table_name").unionByName(
        spark.table(f"{database}.rejected_polls").select(label.alias("table_name")))
    counts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(n).alias("table_name"), "n_rows") for n in (*FEED_TABLES, *HISTORY_TABLES)]
    return reduce(DataFrame.unionByName, counts).join(
        refused.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rejected")), "table_name", "left"
    ).select("table_name", "n_rows", F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"))


def transit_database_build(spark: SparkSession, root: str) -> DataFrame:
    """Build a new database from the timetable tables and landed polls of a folder."""
    name = f"transit_{uuid.uuid4().hex}"
    feed = {n: read_table(spark, root, n) for n in FEED_TABLES if n != "feed_info"}
    return build_database(spark, feed, read_polls(spark, root, TRIP_POLLS), read_polls(spark, root, ALERT_POLLS),
                          name, os.path.join(checkpoint_root(spark), name))
