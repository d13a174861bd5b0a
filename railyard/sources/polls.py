"""Readers for landed realtime polls and the feed's time zone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.schemas import POLL_SCHEMA
from railyard.sources.gtfs import cleaned

TRIP_POLLS = "trip_update_polls"
ALERT_POLLS = "alert_polls"


def read_polls(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Landed polls stored as ``<root>/<name>.parquet`` with the declared poll columns."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in POLL_SCHEMA.fields])


def feed_timezone(spark: SparkSession, root: str) -> str:
    """The feed's local time zone, taken from ``agency.agency_timezone``.

    GTFS requires every agency of a feed to share one time zone; a feed with
    several raises.  Only distinct values of a small dimension table reach the
    Spark driver.
    """
    zones = [
        r[0]
        for r in cleaned(spark, root, "agency")
        .where(F.col("agency_timezone").isNotNull())
        .select("agency_timezone")
        .distinct()
        .limit(2)
        .collect()
    ]
    if len(zones) != 1:
        raise ValueError(f"expected one agency time zone, found {zones}")
    return zones[0]


# <epoch_millis>.json, or <poll_id>-<epoch_micros>.json; a number before the ending tells deliveries apart.
DOCUMENT_NAME = r"([0-9]+)(?:-([0-9]+))?(?:\.[0-9]+)?\.json$"


def _stamped(raw: DataFrame) -> DataFrame:
    """Poll rows from whole-file text: identity and fetch time from the file's name."""
    name = F.col("_metadata.file_name")
    first, micros = (F.regexp_extract(name, DOCUMENT_NAME, i).try_cast("bigint") for i in (1, 2))
    return raw.select(
        first.alias("poll_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.coalesce(F.timestamp_micros(micros), F.timestamp_millis(first)).alias("fetched_at"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_landed_documents(spark: SparkSession, folder: str, stream: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed poll documents, one JSON file per fetch.

    A file is named by its fetch time, ``<epoch_millis>.json``, or by an id of its
    own and the time, ``<poll_id>-<epoch_micros>.json``.  Each file is read whole
    (``wholetext``), so a document spanning several lines stays one poll.  The
    landing time is the file's modification time.  With ``stream=True`` the folder
    is read as a file stream, oldest files first.
    """
    # wholetext must be passed to text() itself; its default would override an option.
    if stream:
        reader = spark.readStream.option("latestFirst", False)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return _stamped(reader.text(folder, wholetext=True))
    return _stamped(spark.read.text(folder, wholetext=True))
