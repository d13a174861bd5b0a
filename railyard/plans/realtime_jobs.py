"""Jobs over the landed realtime polls of a folder of tables.

Each job takes a session and the folder holding ``trip_update_polls`` /
``alert_polls`` (and timetable tables where needed) and returns a lazy
DataFrame computed straight from the landed polls.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import alert_history as ah
from railyard.operators import delays as dl
from railyard.operators import learning as ml
from railyard.operators import predictions, quality
from railyard.operators import realtime as rt
from railyard.session import checkpoint_root
from railyard.sources import delay_rollups, history
from railyard.sources.gtfs import cleaned
from railyard.sources.polls import ALERT_POLLS, TRIP_POLLS, feed_timezone, read_polls


def trip_polls(spark: SparkSession, root: str) -> DataFrame:
    """Stored (valid, de-duplicated) trip-update polls, parsed."""
    return rt.valid(rt.parse_trip_polls(rt.unique_polls(read_polls(spark, root, TRIP_POLLS))))


def alert_polls(spark: SparkSession, root: str) -> DataFrame:
    """Stored (valid, de-duplicated) alert polls, parsed."""
    return rt.valid(rt.parse_alert_polls(rt.unique_polls(read_polls(spark, root, ALERT_POLLS))))


def stop_updates_wide(spark: SparkSession, root: str) -> DataFrame:
    return rt.stop_updates_wide(trip_polls(spark, root))


def final_stop_updates(spark: SparkSession, root: str) -> DataFrame:
    return rt.latest_stop_updates(stop_updates_wide(spark, root))


def trip_snapshot_headers(spark: SparkSession, root: str) -> DataFrame:
    return rt.trip_headers(trip_polls(spark, root))


def alert_snapshot_headers(spark: SparkSession, root: str) -> DataFrame:
    return rt.alert_headers(alert_polls(spark, root))


def alert_texts(spark: SparkSession, root: str) -> DataFrame:
    return rt.alert_texts(alert_polls(spark, root))


def alert_entities(spark: SparkSession, root: str) -> DataFrame:
    return rt.alert_entities(alert_polls(spark, root))


def alert_periods(spark: SparkSession, root: str) -> DataFrame:
    return rt.alert_periods(alert_polls(spark, root))


def poll_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return rt.quarantine(
        read_polls(spark, root, TRIP_POLLS), read_polls(spark, root, ALERT_POLLS)
    ).select("feed", "poll_id", "fetched_at", "reason")


def poll_stamping(spark: SparkSession, root: str) -> DataFrame:
    return rt.poll_stamping(read_polls(spark, root, TRIP_POLLS), read_polls(spark, root, ALERT_POLLS))


def snapshot_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return rt.snapshot_row_counts(
        read_polls(spark, root, TRIP_POLLS), read_polls(spark, root, ALERT_POLLS)
    )


def duplicate_poll_bodies(spark: SparkSession, root: str) -> DataFrame:
    return rt.duplicate_poll_bodies(
        read_polls(spark, root, TRIP_POLLS), read_polls(spark, root, ALERT_POLLS)
    )


def feed_staleness(spark: SparkSession, root: str) -> DataFrame:
    return rt.feed_staleness(read_polls(spark, root, TRIP_POLLS), read_polls(spark, root, ALERT_POLLS))


def poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    return rt.poll_gaps(read_polls(spark, root, TRIP_POLLS), read_polls(spark, root, ALERT_POLLS))


def latest_stop_update(spark: SparkSession, root: str) -> DataFrame:
    return final_stop_updates(spark, root)


def realtime_match_rate(spark: SparkSession, root: str) -> DataFrame:
    polls = trip_polls(spark, root)
    return rt.realtime_match_rate(
        rt.trip_headers(polls),
        rt.stop_updates(polls),
        cleaned(spark, root, "trips", distinct=False),
        cleaned(spark, root, "stop_times", distinct=False),
    )


def realtime_vs_schedule(spark: SparkSession, root: str) -> DataFrame:
    schedule = rt.scheduled_departures(cleaned(spark, root, "stop_times"))
    return rt.realtime_vs_schedule(
        rt.stop_updates(trip_polls(spark, root)), schedule, feed_timezone(spark, root)
    )


# ------------------------------------------------------------ delay reports

def _routes(spark: SparkSession, root: str) -> DataFrame:
    return dl.trip_routes(cleaned(spark, root, "trips"))


def route_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    return dl.route_delay_summary(final_stop_updates(spark, root), _routes(spark, root))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return dl.approx_delay_quantiles(rt.stop_updates(trip_polls(spark, root)), _routes(spark, root))


def station_hour_punctuality(spark: SparkSession, root: str) -> DataFrame:
    return dl.station_hour_punctuality(final_stop_updates(spark, root), feed_timezone(spark, root))


def route_hour_punctuality(spark: SparkSession, root: str) -> DataFrame:
    return dl.route_hour_punctuality(
        final_stop_updates(spark, root), _routes(spark, root), feed_timezone(spark, root)
    )


def stop_skip_rate(spark: SparkSession, root: str) -> DataFrame:
    return dl.stop_skip_rate(final_stop_updates(spark, root), _routes(spark, root))


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    return dl.delay_histogram(rt.stop_updates(trip_polls(spark, root)))


def delay_outliers(spark: SparkSession, root: str) -> DataFrame:
    return dl.delay_outliers(final_stop_updates(spark, root))


def trip_delay_progression(spark: SparkSession, root: str) -> DataFrame:
    return dl.trip_delay_progression(final_stop_updates(spark, root))


def segment_delay_gain(spark: SparkSession, root: str) -> DataFrame:
    return dl.segment_delay_gain(stop_updates_wide(spark, root))


def prediction_intervals(spark: SparkSession, root: str) -> DataFrame:
    polls = trip_polls(spark, root)
    return predictions.prediction_intervals(
        rt.stop_updates(polls), predictions.numbered_polls(rt.trip_headers(polls)))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    updates = stop_updates_wide(spark, root)
    return predictions.prediction_accuracy(updates, rt.latest_stop_updates(updates))


def broken_connections(spark: SparkSession, root: str) -> DataFrame:
    return predictions.broken_connections(final_stop_updates(spark, root), cleaned(spark, root, "transfers"))


def delay_quantile_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Summarise delays per route and day as polls land, and answer days, weeks and months from the summaries.

    Polls that landed on the day they were fetched are loaded first.  The second load is
    given all polls and adds the late ones.
    """
    store = f"{checkpoint_root(spark)}/delay-rollups-{uuid.uuid4().hex}"
    polls, routes = read_polls(spark, root, TRIP_POLLS), _routes(spark, root)
    for landed in (polls.where(F.to_date("landed_at") == F.to_date("fetched_at")), polls):
        delay_rollups.add_polls(landed, routes, store)
    return delay_rollups.period_quantiles(delay_rollups.read_summaries(spark, store))


# ------------------------------------------------------------ alert reports

# 2025-03-20T08:00:00Z, the instant the active-alert listing looks at by default.
ACTIVE_AT_EPOCH = 1742457600


def alerts_active_at(spark: SparkSession, root: str) -> DataFrame:
    return ah.alerts_active_at(alert_polls(spark, root), ACTIVE_AT_EPOCH)


def alerts_by_route(spark: SparkSession, root: str) -> DataFrame:
    return ah.alerts_by_route(alert_polls(spark, root))


def alert_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return ah.alert_lifecycle(alert_polls(spark, root))


def alert_cause_effect_summary(spark: SparkSession, root: str) -> DataFrame:
    return ah.alert_cause_effect_summary(alert_polls(spark, root))


def alert_coverage_of_delays(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return ah.alert_coverage_of_delays(
        stop_updates_wide(spark, root), alert_polls(spark, root), _routes(spark, root), cleaned(spark, root, "stops")
    )


# ------------------------------------------------------- history ingest

def history_store(spark: SparkSession) -> str:
    """A fresh history store folder under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"history-{uuid.uuid4().hex}")


def trip_update_history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed trip-update polls and return the stored stop-update history."""
    store = history_store(spark)
    history.append_trip_polls(read_polls(spark, root, TRIP_POLLS), store)
    return history.read_stop_updates(spark, store)


def alert_history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed alert polls and return the stored alert history."""
    store = history_store(spark)
    history.append_alert_polls(read_polls(spark, root, ALERT_POLLS), store)
    return history.read_alerts(spark, store)


def _stored_history(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Store the landed polls of both feeds; the stored tables and those they refer to, by name."""
    store = history_store(spark)
    history.append_trip_polls(read_polls(spark, root, TRIP_POLLS), store)
    history.append_alert_polls(read_polls(spark, root, ALERT_POLLS), store)
    tables = {n: cleaned(spark, root, n, distinct=False) for n in ("trips", "stops")}
    for feed, names in ((rt.TRIP_FEED, history.TRIP_TABLES), (rt.ALERT_FEED, history.ALERT_TABLES)):
        stored = {n: history.read_table(spark, store, n, feed) for n in names}
        tables |= {n: df for n, df in stored.items() if df is not None}
    return tables


def history_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed polls of both feeds, then report stored keys without a parent row."""
    return quality.history_key_orphans(_stored_history(spark, root))


def realtime_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed polls of both feeds, then count the rows without a parent for each key."""
    return quality.realtime_reference_audit(_stored_history(spark, root))


# --------------------------------------------------------- learned models

# Polls fetched before these instants train the models; later ones are predicted.
DELAY_TRAIN_CUTOFF = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)
ALERT_TRAIN_CUTOFF = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)


def delay_prediction(spark: SparkSession, root: str) -> DataFrame:
    return ml.delay_prediction(stop_updates_wide(spark, root), _routes(spark, root), DELAY_TRAIN_CUTOFF)


def alert_effect_classifier(spark: SparkSession, root: str) -> DataFrame:
    return ml.alert_effect_classifier(rt.alerts_wide(alert_polls(spark, root)), ALERT_TRAIN_CUTOFF)
