"""GTFS-Realtime polls: parsing, validity, history projections and poll audits.

A landed poll is one row (``poll_id``, ``file_name``, ``fetched_at``,
``landed_at``, ``body``).  ``parse_trip_polls`` and ``parse_alert_polls`` parse
the body against a declared schema in one projection and attach the reason a
poll cannot be stored (NULL for a valid poll).  The history tables are plain
projections of the parsed rows (``explode``/``posexplode``), so they run the
same way in batch and inside a streaming micro-batch; they keep each row's
position in the document (``entity_pos``, ``update_pos``) so that "last in
document order" stays well defined.

Rules applied to every poll:

* rows repeating a ``poll_id`` are copies and count once;
* a body that does not parse as a JSON object is ``unparseable``;
* trip feed: the entity list is ``entity``, or ``entities`` when ``entity`` is
  absent or null; an entity with stop updates but no ``trip.tripId`` makes
  the poll ``missing_trip_id``;
* alert feed: an entity without an id makes the poll ``missing_alert_id`` and
  an id used twice makes it ``repeated_alert_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.functions.cleaning import epoch_value, list_size, service_seconds, to_int, to_long
from railyard.functions.ranking import sequence_numbers
from railyard.schemas import ALERT_FEED_SCHEMA, TRIP_FEED_SCHEMA

TRIP_FEED = "trip_updates"
ALERT_FEED = "alerts"

# Strict JSON: no single quotes and no bare NaN or Infinity.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_document(polls: DataFrame, schema: T.StructType) -> DataFrame:
    """``polls`` with ``_doc``, the parsed body; NULL unless it is exactly one JSON object.

    The body is read as the only element of a list, so text after the object
    is an error.  Fields that do not fit the schema are NULL and do not make
    the body unreadable.  ``explode`` keeps the optimizer from copying the
    parse into every expression that uses it.
    """
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(schema), _JSON_OPTIONS)
    listed = polls.select("*", F.explode(F.array(parsed)).alias("_docs"))
    return listed.withColumn("_doc", F.when(F.size("_docs") == 1, F.get("_docs", F.lit(0)))).drop("_docs")


def unique_polls(polls: DataFrame) -> DataFrame:
    """One row per ``poll_id``; repeated rows of a poll are identical copies."""
    return polls.dropDuplicates(["poll_id"])


def parse_trip_polls(polls: DataFrame) -> DataFrame:
    """Parse trip-update bodies; adds ``entities``, ``feed_timestamp`` and ``reason``."""
    entity_type = TRIP_FEED_SCHEMA["entity"].dataType
    with_doc = _with_document(polls, TRIP_FEED_SCHEMA)
    ok = F.col("_doc").isNotNull()
    entities = F.when(
        ok, F.coalesce(F.col("_doc.entity"), F.col("_doc.entities"), F.array().cast(entity_type))
    )
    lacks_trip = F.exists(
        "entities",
        lambda e: (list_size(e["tripUpdate"]["stopTimeUpdate"]) > 0)
        & e["tripUpdate"]["trip"]["tripId"].isNull(),
    )
    return (
        with_doc.withColumn("entities", entities)
        .withColumn(
            "reason",
            F.when(~ok, F.lit("unparseable")).when(lacks_trip, F.lit("missing_trip_id")),
        )
        .withColumn(
            "feed_timestamp", epoch_value(F.get(F.col("entities"), 0)["tripUpdate"]["timestamp"])
        )
        .drop("_doc")
    )


def parse_alert_polls(polls: DataFrame) -> DataFrame:
    """Parse alert bodies; adds ``entities``, ``feed_timestamp`` and ``reason``."""
    entity_type = ALERT_FEED_SCHEMA["entity"].dataType
    with_doc = _with_document(polls, ALERT_FEED_SCHEMA)
    ok = F.col("_doc").isNotNull()
    entities = F.when(ok, F.coalesce(F.col("_doc.entity"), F.array().cast(entity_type)))
    missing_id = F.exists("entities", lambda e: e["id"].isNull())
    ids = F.transform("entities", lambda e: e["id"])
    repeated = F.size(F.array_distinct(ids)) < F.size(ids)
    return (
        with_doc.withColumn("entities", entities)
        .withColumn(
            "reason",
            F.when(~ok, F.lit("unparseable"))
            .when(missing_id, F.lit("missing_alert_id"))
            .when(repeated, F.lit("repeated_alert_id")),
        )
        .withColumn("feed_timestamp", to_long(F.col("_doc.header.timestamp")))
        .drop("_doc")
    )


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


# ---------------------------------------------------------------- trip feed

STOP_UPDATE_COLUMNS = (
    "snapshot_id", "trip_id", "trip_start_time", "trip_start_date", "stop_id", "stop_sequence",
    "schedule_relationship", "arrival_time", "arrival_delay", "departure_time", "departure_delay",
)


def trip_headers(parsed_valid: DataFrame) -> DataFrame:
    """One header row per stored trip-update poll, empty polls included."""
    return parsed_valid.select(
        F.col("poll_id").alias("snapshot_id"),
        "fetched_at",
        F.col("feed_timestamp").cast("bigint").alias("feed_timestamp"),
        F.size("entities").cast("int").alias("n_entities"),
    )


def stop_updates_wide(parsed_valid: DataFrame) -> DataFrame:
    """Stop updates with fetch time and document positions kept."""
    ents = parsed_valid.select(
        F.col("poll_id").alias("snapshot_id"),
        "fetched_at",
        F.posexplode("entities").alias("entity_pos", "e"),
    )
    ups = ents.select(
        "snapshot_id",
        "fetched_at",
        "entity_pos",
        F.col("e.tripUpdate.trip").alias("trip"),
        F.posexplode("e.tripUpdate.stopTimeUpdate").alias("update_pos", "u"),
    )
    return ups.select(
        "snapshot_id",
        F.col("trip.tripId").alias("trip_id"),
        F.col("trip.startTime").alias("trip_start_time"),
        F.col("trip.startDate").alias("trip_start_date"),
        F.col("u.stopId").alias("stop_id"),
        to_int(F.col("u.stopSequence")).alias("stop_sequence"),
        to_int(F.col("u.scheduleRelationship")).alias("schedule_relationship"),
        epoch_value(F.col("u.arrival.time")).alias("arrival_time"),
        to_int(F.col("u.arrival.delay")).alias("arrival_delay"),
        epoch_value(F.col("u.departure.time")).alias("departure_time"),
        to_int(F.col("u.departure.delay")).alias("departure_delay"),
        "fetched_at",
        "entity_pos",
        "update_pos",
    )


def stop_updates(parsed_valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per stop time update of each stored poll; ``keep`` may name ``fetched_at``."""
    return stop_updates_wide(parsed_valid).select(*STOP_UPDATE_COLUMNS, *keep)


# --------------------------------------------------------------- alert feed

def alert_headers(parsed_valid: DataFrame) -> DataFrame:
    return parsed_valid.select(
        F.col("poll_id").alias("snapshot_id"),
        "fetched_at",
        F.col("feed_timestamp").cast("bigint").alias("feed_timestamp"),
        F.size("entities").cast("int").alias("n_alerts"),
    )


def _alert_entities(parsed_valid: DataFrame) -> DataFrame:
    return parsed_valid.select(
        F.col("poll_id").alias("snapshot_id"),
        "fetched_at",
        F.posexplode("entities").alias("entity_pos", "e"),
    )


def alerts_wide(parsed_valid: DataFrame) -> DataFrame:
    return _alert_entities(parsed_valid).select(
        "snapshot_id",
        F.col("e.id").alias("alert_id"),
        to_int(F.col("e.alert.cause")).alias("cause"),
        to_int(F.col("e.alert.effect")).alias("effect"),
        "fetched_at",
        "entity_pos",
        F.col("e.alert.headerText.translation").alias("header_translations"),
        F.col("e.alert.descriptionText.translation").alias("description_translations"),
    )


def alerts(parsed_valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per alert entity of each stored poll; ``keep`` may name ``fetched_at``, as below."""
    return alerts_wide(parsed_valid).select("snapshot_id", "alert_id", "cause", "effect", *keep)


def alert_texts(parsed_valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Header, description and link translations, one row per field and language."""
    fields = F.array(
        F.struct(F.lit("header").alias("field_name"),
                 F.col("e.alert.headerText.translation").alias("tr")),
        F.struct(F.lit("description").alias("field_name"),
                 F.col("e.alert.descriptionText.translation").alias("tr")),
        F.struct(F.lit("url").alias("field_name"), F.col("e.alert.url.translation").alias("tr")),
    )
    per_field = _alert_entities(parsed_valid).select(
        "snapshot_id", F.col("e.id").alias("alert_id"), *keep, F.inline(fields)
    )
    return per_field.select(
        "snapshot_id", "alert_id", "field_name", *keep, F.explode("tr").alias("t")
    ).select(
        "snapshot_id",
        "alert_id",
        "field_name",
        F.col("t.language").alias("language"),
        F.col("t.text").alias("text_value"),
        *keep,
    )


def alert_entities(parsed_valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per agency, route, stop or trip an alert says it affects."""
    return _alert_entities(parsed_valid).select(
        "snapshot_id", F.col("e.id").alias("alert_id"), *keep,
        F.explode("e.alert.informedEntity").alias("ie"),
    ).select(
        "snapshot_id",
        "alert_id",
        F.col("ie.agencyId").alias("agency_id"),
        F.col("ie.routeId").alias("route_id"),
        F.col("ie.stopId").alias("stop_id"),
        F.col("ie.trip.tripId").alias("trip_id"),
        *keep,
    )


def alert_periods(parsed_valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per active period; a missing bound stays NULL."""
    return _alert_entities(parsed_valid).select(
        "snapshot_id", F.col("e.id").alias("alert_id"), *keep,
        F.explode("e.alert.activePeriod").alias("p"),
    ).select(
        "snapshot_id",
        "alert_id",
        epoch_value(F.col("p.start")).alias("start_time"),
        epoch_value(F.col("p.end")).alias("end_time"),
        *keep,
    )


# ------------------------------------------------------------- poll audits

def _feed_polls(trip_polls: DataFrame, alert_polls: DataFrame) -> DataFrame:
    cols = ["poll_id", "file_name", "fetched_at", "landed_at", "body"]
    return unique_polls(trip_polls).select(F.lit(TRIP_FEED).alias("feed"), *cols).unionByName(
        unique_polls(alert_polls).select(F.lit(ALERT_FEED).alias("feed"), *cols)
    )


def quarantine(trip_polls: DataFrame, alert_polls: DataFrame) -> DataFrame:
    """Polls that cannot be stored, with the first failing rule and the body unchanged."""
    cols = ["poll_id", "fetched_at", "reason", "body"]
    trips = parse_trip_polls(unique_polls(trip_polls)).where(F.col("reason").isNotNull())
    alerts_ = parse_alert_polls(unique_polls(alert_polls)).where(F.col("reason").isNotNull())
    return trips.select(F.lit(TRIP_FEED).alias("feed"), *cols).unionByName(
        alerts_.select(F.lit(ALERT_FEED).alias("feed"), *cols)
    )


def poll_stamping(trip_polls: DataFrame, alert_polls: DataFrame) -> DataFrame:
    """Snapshot identity and per-feed sequence number by fetch time for every distinct poll."""
    polls = _feed_polls(trip_polls, alert_polls).select("feed", "poll_id", "fetched_at", "landed_at")
    numbered = sequence_numbers(polls, ["fetched_at", "poll_id"], group="feed", out="snapshot_seq")
    lag = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)
    ).cast("bigint")
    return numbered.select(
        "feed",
        F.col("poll_id").alias("snapshot_id"),
        "fetched_at",
        "landed_at",
        F.col("snapshot_seq").cast("bigint").alias("snapshot_seq"),
        lag.alias("landing_lag_seconds"),
    )


def _consecutive(trip_polls: DataFrame, alert_polls: DataFrame, with_body: bool) -> DataFrame:
    """Pairs of each poll with the poll before it in its feed (by fetched_at, poll_id).

    Bodies are replaced by their SHA-256, so no whole document is sorted or joined.
    """
    cols = ["feed", "poll_id", "fetched_at"] + (["body"] if with_body else [])
    polls = _feed_polls(trip_polls, alert_polls).withColumn("body", F.sha2("body", 256)).select(*cols)
    numbered = sequence_numbers(polls, ["fetched_at", "poll_id"], group="feed")
    prev = numbered.select(
        "feed",
        (F.col("seq") + 1).alias("seq"),
        *[F.col(c).alias(f"prev_{c}") for c in cols if c != "feed"],
    )
    return numbered.join(prev, ["feed", "seq"])


def duplicate_poll_bodies(trip_polls: DataFrame, alert_polls: DataFrame) -> DataFrame:
    """Polls whose body repeats the previous poll of the same feed byte for byte."""
    pairs = _consecutive(trip_polls, alert_polls, with_body=True)
    return pairs.where(F.col("body") == F.col("prev_body")).select(
        "feed", "poll_id", F.col("prev_poll_id").alias("previous_poll_id"), "fetched_at"
    )


def poll_gaps(trip_polls: DataFrame, alert_polls: DataFrame, max_gap: int = 3600) -> DataFrame:
    """Consecutive polls of a feed more than ``max_gap`` seconds apart."""
    pairs = _consecutive(trip_polls, alert_polls, with_body=False)
    gap = F.floor(
        (F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")) / F.lit(1_000_000)
    ).cast("bigint")
    return (
        pairs.withColumn("gap_seconds", gap)
        .where(F.col("gap_seconds") > max_gap)
        .select("feed", "poll_id", F.col("prev_poll_id").alias("previous_poll_id"), "gap_seconds")
    )


def feed_staleness(trip_polls: DataFrame, alert_polls: DataFrame) -> DataFrame:
    """Age of the feed's own timestamp at fetch time, for every stored poll."""
    trips = trip_headers(valid(parse_trip_polls(unique_polls(trip_polls))))
    alerts_ = alert_headers(valid(parse_alert_polls(unique_polls(alert_polls))))
    cols = ["snapshot_id", "fetched_at", "feed_timestamp"]
    both = trips.select(F.lit(TRIP_FEED).alias("feed"), *cols).unionByName(
        alerts_.select(F.lit(ALERT_FEED).alias("feed"), *cols)
    )
    fetched_s = F.floor(F.unix_micros("fetched_at") / F.lit(1_000_000)).cast("bigint")
    return both.withColumn("staleness_seconds", fetched_s - F.col("feed_timestamp"))


def snapshot_row_counts(trip_polls: DataFrame, alert_polls: DataFrame) -> DataFrame:
    """Detail rows each stored snapshot adds to each history table; zero for empty polls.

    Counted on the nested rows with array sizes, so no explode or shuffle is
    needed.
    """
    trips = valid(parse_trip_polls(unique_polls(trip_polls)))
    n_updates = F.aggregate(
        "entities",
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + list_size(e["tripUpdate"]["stopTimeUpdate"]),
    )
    trip_rows = trips.select(
        F.lit(TRIP_FEED).alias("feed"),
        F.col("poll_id").alias("snapshot_id"),
        F.lit("stop_updates").alias("table_name"),
        n_updates.alias("row_count"),
    )

    def total(fn) -> Column:
        return F.aggregate("entities", F.lit(0).cast("bigint"),
                           lambda acc, e: acc + list_size(fn(e)))

    alerts_ = valid(parse_alert_polls(unique_polls(alert_polls)))
    per_table = F.array(
        F.struct(F.lit("alerts").alias("table_name"),
                 F.size("entities").cast("bigint").alias("row_count")),
        F.struct(
            F.lit("alert_texts").alias("table_name"),
            (total(lambda e: e["alert"]["headerText"]["translation"])
             + total(lambda e: e["alert"]["descriptionText"]["translation"])
             + total(lambda e: e["alert"]["url"]["translation"])).alias("row_count"),
        ),
        F.struct(F.lit("alert_entities").alias("table_name"),
                 total(lambda e: e["alert"]["informedEntity"]).alias("row_count")),
        F.struct(F.lit("alert_periods").alias("table_name"),
                 total(lambda e: e["alert"]["activePeriod"]).alias("row_count")),
    )
    alert_rows = alerts_.select(
        F.lit(ALERT_FEED).alias("feed"), F.col("poll_id").alias("snapshot_id"), F.inline(per_table)
    )
    return trip_rows.unionByName(alert_rows)


# ------------------------------------------------------- latest predictions

FINAL_KEY = ("trip_id", "trip_start_date", "stop_id")


def latest_stop_updates(updates_wide: DataFrame) -> DataFrame:
    """Most recent prediction per (trip_id, trip_start_date, stop_id), NULL being a value.

    The update comes from the poll with the greatest ``snapshot_id``; within
    that poll the last one in document order.  Two hash aggregates, each
    with a map-side partial step: first per key and poll, then per key.
    """
    payload = F.struct(
        "snapshot_id", "stop_sequence", "schedule_relationship", "arrival_time", "arrival_delay",
        "departure_time", "departure_delay", "fetched_at",
    )
    per_poll = updates_wide.groupBy(*FINAL_KEY, "snapshot_id").agg(
        F.max_by(payload, F.struct("entity_pos", "update_pos")).alias("u")
    )
    latest = per_poll.groupBy(*FINAL_KEY).agg(
        F.max_by(F.col("u"), F.col("snapshot_id")).alias("u"),
        F.count(F.lit(1)).alias("n_polls"),
    )
    return latest.select(
        *FINAL_KEY,
        F.col("u.snapshot_id").alias("snapshot_id"),
        F.col("u.stop_sequence").alias("stop_sequence"),
        F.col("u.schedule_relationship").alias("schedule_relationship"),
        F.col("u.arrival_time").alias("arrival_time"),
        F.col("u.arrival_delay").alias("arrival_delay"),
        F.col("u.departure_time").alias("departure_time"),
        F.col("u.departure_delay").alias("departure_delay"),
        "n_polls",
    )


# ------------------------------------------------- realtime against timetable

def realtime_match_rate(
    headers: DataFrame, updates: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Per stored poll, how many stop updates match a scheduled trip and a scheduled call."""
    trip_ids = trips.select("trip_id").distinct().withColumn("_trip", F.lit(True))
    calls = (
        stop_times.select("trip_id", to_int("stop_sequence").alias("stop_sequence"))
        .where(F.col("stop_sequence").isNotNull())
        .distinct()
        .withColumn("_call", F.lit(True))
    )
    flagged = updates.select("snapshot_id", "trip_id", "stop_sequence").join(
        trip_ids, "trip_id", "left"
    ).join(calls, ["trip_id", "stop_sequence"], "left")
    per_poll = flagged.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("stop_updates"),
        F.count_if(F.col("_trip").isNotNull()).alias("matched_trip"),
        F.count_if(F.col("_call").isNotNull()).alias("matched_call"),
    )
    return (
        headers.select("snapshot_id")
        .join(per_poll, "snapshot_id", "left")
        .select(
            "snapshot_id",
            F.coalesce("stop_updates", F.lit(0)).cast("bigint").alias("stop_updates"),
            F.coalesce("matched_trip", F.lit(0)).cast("bigint").alias("matched_trip"),
            F.coalesce("matched_call", F.lit(0)).cast("bigint").alias("matched_call"),
        )
        .withColumn(
            "trip_match_rate",
            F.when(
                F.col("stop_updates") > 0,
                F.col("matched_trip").cast("double") / F.col("stop_updates").cast("double"),
            ),
        )
    )


def scheduled_departures(stop_times: DataFrame) -> DataFrame:
    """The one scheduled departure per (trip_id, integer stop_sequence), NULL when ambiguous."""
    calls = stop_times.select(
        "trip_id", to_int("stop_sequence").alias("stop_sequence"), "departure_time"
    ).where(F.col("stop_sequence").isNotNull())
    agg = calls.groupBy("trip_id", "stop_sequence").agg(
        F.min("departure_time").alias("_lo"),
        F.max("departure_time").alias("_hi"),
        F.count_if(F.col("departure_time").isNull()).alias("_nulls"),
    )
    return agg.select(
        "trip_id",
        "stop_sequence",
        F.when((F.col("_lo") == F.col("_hi")) & (F.col("_nulls") == 0), F.col("_lo")).alias(
            "scheduled_departure"
        ),
    )


def service_day_epoch(date_text: Column, tz: str) -> Column:
    """Epoch of a GTFS service day's start: noon minus 12 hours, local time, on ``yyyyMMdd``."""
    d = F.when(date_text.rlike(r"^[0-9]{8}$"), F.try_to_date(date_text, "yyyyMMdd"))
    noon = F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(12), F.lit(0), F.lit(0).cast("decimal(16,6)"),
        F.lit(tz),
    )
    return F.unix_seconds(noon) - F.lit(43200)


def realtime_vs_schedule(updates: DataFrame, schedule: DataFrame, tz: str) -> DataFrame:
    """Each realtime departure prediction against its scheduled departure instant."""
    joined = updates.select(
        "snapshot_id", "trip_id", "trip_start_date", "stop_sequence", "departure_time"
    ).join(schedule, ["trip_id", "stop_sequence"], "left")
    scheduled_epoch = (
        service_day_epoch(F.col("trip_start_date"), tz)
        + service_seconds("scheduled_departure").cast("bigint")
    )
    return joined.select(
        "snapshot_id",
        "trip_id",
        "trip_start_date",
        "stop_sequence",
        "scheduled_departure",
        scheduled_epoch.alias("scheduled_epoch"),
        "departure_time",
    ).withColumn("deviation_seconds", F.col("departure_time") - F.col("scheduled_epoch"))
