"""SQL access: register stored tables as temporary views.

``register_feed`` exposes the typed timetable tables written by the static
import and ``register_history`` the committed realtime history tables, under
their table names, so they can be queried with ``spark.sql``.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from railyard.operators import realtime as rt
from railyard.schemas import FEED_TABLES, TABLES
from railyard.sources import history


def register_feed(spark: SparkSession, imported_root: str) -> list[str]:
    """Temporary views over the typed tables of an import folder; returns the names."""
    names = []
    for name in FEED_TABLES:
        path = os.path.join(imported_root, name)
        if history._exists(spark, path):
            spark.read.schema(TABLES[name].typed_schema).parquet(path).createOrReplaceTempView(name)
            names.append(name)
    return names


def register_history(spark: SparkSession, store: str) -> list[str]:
    """Temporary views over the committed rows of a realtime history store."""
    names = []
    for feed, tables in ((rt.TRIP_FEED, history.TRIP_TABLES), (rt.ALERT_FEED, history.ALERT_TABLES)):
        for table in tables:
            df = history.read_table(spark, store, table, feed)
            if df is not None:
                df.createOrReplaceTempView(table)
                names.append(table)
    return names
