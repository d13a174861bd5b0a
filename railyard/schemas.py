"""Table registry: columns, declared types, required columns and keys.

The timetable follows the GTFS static reference.  Every table is read as
strings; ``declared`` names the columns that take a numeric type on import.
Foreign keys are the eleven relations between static tables that the loader
audits (it reports orphans and never drops them).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    declared: dict[str, str] = field(default_factory=dict)

    @property
    def string_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    @property
    def typed_schema(self) -> T.StructType:
        kinds = {"int": T.IntegerType(), "double": T.DoubleType()}
        return T.StructType(
            [
                T.StructField(c, kinds.get(self.declared.get(c, ""), T.StringType()), True)
                for c in self.columns
            ]
        )


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "agency",
            ("agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang",
             "agency_phone", "agency_fare_url"),
            required=("agency_id", "agency_name", "agency_url", "agency_timezone"),
            key=("agency_id",),
        ),
        TableSpec(
            "feed_info",
            ("feed_id", "feed_publisher_name", "feed_publisher_url", "feed_lang", "default_lang",
             "feed_start_date", "feed_end_date", "feed_version", "feed_contact_email",
             "feed_contact_url"),
            required=("feed_publisher_name", "feed_publisher_url", "feed_lang"),
        ),
        TableSpec(
            "calendar",
            ("service_id",) + WEEKDAYS + ("start_date", "end_date"),
            required=("service_id",) + WEEKDAYS + ("start_date", "end_date"),
            key=("service_id",),
            declared={d: "int" for d in WEEKDAYS},
        ),
        TableSpec(
            "calendar_dates",
            ("service_id", "date", "exception_type"),
            required=("service_id", "date", "exception_type"),
            key=("service_id", "date"),
            declared={"exception_type": "int"},
        ),
        TableSpec(
            "routes",
            ("route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
             "route_type", "route_url", "route_color", "route_text_color"),
            required=("route_id", "route_type"),
            key=("route_id",),
            declared={"route_type": "int"},
        ),
        TableSpec(
            "stops",
            ("stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id",
             "stop_url", "location_type", "parent_station", "wheelchair_boarding",
             "platform_code"),
            key=("stop_id",),
            declared={"stop_lat": "double", "stop_lon": "double", "location_type": "int"},
        ),
        TableSpec(
            "trips",
            ("trip_id", "route_id", "service_id", "trip_headsign", "trip_short_name",
             "direction_id", "block_id", "shape_id", "wheelchair_accessible", "bikes_allowed"),
            required=("trip_id", "route_id", "service_id"),
            key=("trip_id",),
            declared={"direction_id": "int"},
        ),
        TableSpec(
            "stop_times",
            ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
             "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled"),
            required=("trip_id", "stop_sequence"),
            key=("trip_id", "stop_sequence"),
            declared={"stop_sequence": "int", "pickup_type": "int", "drop_off_type": "int",
                      "shape_dist_traveled": "double"},
        ),
        TableSpec(
            "transfers",
            ("from_stop_id", "to_stop_id", "transfer_type", "min_transfer_time", "from_trip_id",
             "to_trip_id"),
            declared={"transfer_type": "int", "min_transfer_time": "int"},
        ),
        TableSpec(
            "translations",
            ("table_name", "field_name", "record_id", "record_sub_id", "field_value", "language",
             "translation"),
            required=("table_name", "field_name", "language", "translation"),
        ),
    ]
}

# Tables of a GTFS feed in the order a loader visits them (parents first).
FEED_TABLES = ("agency", "feed_info", "calendar", "calendar_dates", "routes", "stops", "trips",
               "stop_times", "transfers", "translations")

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("calendar_dates", "service_id", "calendar", "service_id"),
    ("routes", "agency_id", "agency", "agency_id"),
    ("stops", "parent_station", "stops", "stop_id"),
    ("trips", "route_id", "routes", "route_id"),
    ("trips", "service_id", "calendar", "service_id"),
    ("stop_times", "trip_id", "trips", "trip_id"),
    ("stop_times", "stop_id", "stops", "stop_id"),
    ("transfers", "from_stop_id", "stops", "stop_id"),
    ("transfers", "to_stop_id", "stops", "stop_id"),
    ("transfers", "from_trip_id", "trips", "trip_id"),
    ("transfers", "to_trip_id", "trips", "trip_id"),
)

# Keys of the realtime history: (child table, child columns, parent table, parent columns)
HISTORY_KEYS: tuple[tuple[str, tuple[str, ...], str, tuple[str, ...]], ...] = (
    ("stop_updates", ("snapshot_id",), "trip_headers", ("snapshot_id",)),
    ("stop_updates", ("trip_id",), "trips", ("trip_id",)),
    ("stop_updates", ("stop_id",), "stops", ("stop_id",)),
    ("alerts", ("snapshot_id",), "alert_headers", ("snapshot_id",)),
    ("alert_texts", ("snapshot_id", "alert_id"), "alerts", ("snapshot_id", "alert_id")),
    ("alert_entities", ("snapshot_id", "alert_id"), "alerts", ("snapshot_id", "alert_id")),
    ("alert_periods", ("snapshot_id", "alert_id"), "alerts", ("snapshot_id", "alert_id")),
)

# Tables of the realtime history as a database holds them.
HISTORY_TABLES: dict[str, str] = {
    "realtime_snapshots": "snapshot_id bigint, fetched_at timestamp, feed_timestamp bigint",
    "realtime_stop_updates": (
        "snapshot_id bigint, trip_id string, trip_start_time string, trip_start_date string, stop_id string, "
        "stop_sequence int, schedule_relationship int, arrival_time bigint, arrival_delay int, "
        "departure_time bigint, departure_delay int"),
    "realtime_alert_snapshots": "snapshot_id bigint, fetched_at timestamp, feed_timestamp bigint",
    "realtime_alerts": "snapshot_id bigint, alert_id string, cause int, effect int",
    "realtime_alert_texts": "snapshot_id bigint, alert_id string, field_name string, language string, text_value string",
    "realtime_alert_entities": (
        "snapshot_id bigint, alert_id string, agency_id string, route_id string, stop_id string, trip_id string"),
    "realtime_alert_periods": "snapshot_id bigint, alert_id string, start_time bigint, end_time bigint",
}

# Landed realtime polls: one row per fetched document.
POLL_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

_S = T.StringType()


def _translated() -> T.StructType:
    return T.StructType([
        T.StructField("translation", T.ArrayType(T.StructType([
            T.StructField("language", _S), T.StructField("text", _S)]))),
    ])


# GTFS-Realtime trip updates as JSON.  Every scalar is read as text: epoch
# times arrive as numbers, numeric strings or {low, high, unsigned} objects,
# and a string field keeps whichever form arrived for later conversion.
_TRIP_ENTITY = T.StructType([
    T.StructField("id", _S),
    T.StructField("tripUpdate", T.StructType([
        T.StructField("trip", T.StructType([
            T.StructField("tripId", _S), T.StructField("startTime", _S),
            T.StructField("startDate", _S)])),
        T.StructField("timestamp", _S),
        T.StructField("stopTimeUpdate", T.ArrayType(T.StructType([
            T.StructField("stopId", _S),
            T.StructField("stopSequence", _S),
            T.StructField("scheduleRelationship", _S),
            T.StructField("arrival", T.StructType([
                T.StructField("time", _S), T.StructField("delay", _S)])),
            T.StructField("departure", T.StructType([
                T.StructField("time", _S), T.StructField("delay", _S)])),
        ]))),
    ])),
])

TRIP_FEED_SCHEMA = T.StructType([
    T.StructField("header", T.StructType([T.StructField("timestamp", _S)])),
    T.StructField("entity", T.ArrayType(_TRIP_ENTITY)),
    T.StructField("entities", T.ArrayType(_TRIP_ENTITY)),
])

_ALERT_ENTITY = T.StructType([
    T.StructField("id", _S),
    T.StructField("alert", T.StructType([
        T.StructField("cause", _S),
        T.StructField("effect", _S),
        T.StructField("headerText", _translated()),
        T.StructField("descriptionText", _translated()),
        T.StructField("url", _translated()),
        T.StructField("informedEntity", T.ArrayType(T.StructType([
            T.StructField("agencyId", _S), T.StructField("routeId", _S),
            T.StructField("stopId", _S),
            T.StructField("trip", T.StructType([T.StructField("tripId", _S)])),
        ]))),
        T.StructField("activePeriod", T.ArrayType(T.StructType([
            T.StructField("start", _S), T.StructField("end", _S)]))),
    ])),
])

ALERT_FEED_SCHEMA = T.StructType([
    T.StructField("header", T.StructType([T.StructField("timestamp", _S)])),
    T.StructField("entity", T.ArrayType(_ALERT_ENTITY)),
])
