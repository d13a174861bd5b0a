"""Stored predictions over time: unbroken runs of equal ones, how far arrivals can be trusted, missed connections.

A feed repeats most predictions from poll to poll.  ``prediction_intervals``
keeps one row for each unbroken run, and ``expand_intervals`` gives back every
stored stop update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.ranking import sequence_numbers
from railyard.operators.dated import transfer_rules
from railyard.operators.realtime import FINAL_KEY, STOP_UPDATE_COLUMNS

PREDICTION = STOP_UPDATE_COLUMNS[1:]
LEAD_SPAN = 300


def numbered_polls(headers: DataFrame) -> DataFrame:
    """(snapshot_id, seq): the stored polls in order of their ids, numbered without gaps."""
    return sequence_numbers(headers.select("snapshot_id"), ["snapshot_id"])


def prediction_intervals(updates: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per longest run of successive polls that all hold an equal update, equally often.

    ``polls`` are the numbered ones.  In a run, the number of a poll less its rank among
    the polls with that update stays the same.  A window holds one row for each poll at
    most, however often a poll repeats the update.
    """
    held = updates.groupBy(*PREDICTION, "snapshot_id").agg(F.count(F.lit(1)).alias("n_copies"))
    in_order = Window.partitionBy(*PREDICTION, "n_copies").orderBy("seq")
    runs = held.join(polls, "snapshot_id").withColumn("_run", F.col("seq") - F.row_number().over(in_order))
    return runs.groupBy(*PREDICTION, "n_copies", "_run").agg(
        F.min("snapshot_id").alias("first_snapshot_id"), F.max("snapshot_id").alias("last_snapshot_id"),
        F.count(F.lit(1)).alias("n_polls"),
    ).select(*PREDICTION, "first_snapshot_id", "last_snapshot_id", "n_polls", "n_copies")


def expand_intervals(intervals: DataFrame, polls: DataFrame) -> DataFrame:
    """The stop updates that ``prediction_intervals`` condensed, each as often as it was stored."""
    starts = polls.select(F.col("snapshot_id").alias("first_snapshot_id"), F.col("seq").alias("_first"))
    per_poll = intervals.join(starts, "first_snapshot_id").select(
        *PREDICTION, "n_copies", F.explode(F.expr("sequence(_first, _first + n_polls - 1)")).alias("seq"))
    return per_poll.join(polls, "seq").select(
        *PREDICTION, "snapshot_id", F.explode(F.expr("sequence(1, n_copies)")).alias("_copy")
    ).select(*STOP_UPDATE_COLUMNS)


def prediction_accuracy(updates_wide: DataFrame, finals: DataFrame) -> DataFrame:
    """Error of arrival predictions by how long before the final arrival they were fetched.

    Leads are grouped in spans of five minutes, named by their start in minutes.  Times
    are compared as doubles, which hold every plausible epoch exactly and cannot
    overflow on absurd ones.
    """
    final = finals.where(F.col("arrival_time").isNotNull()).select(
        *[F.col(c).alias(f"_{c}") for c in FINAL_KEY],
        F.col("snapshot_id").alias("_snapshot"), F.col("arrival_time").cast("double").alias("_final"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FINAL_KEY]
    earlier = updates_wide.where(F.col("arrival_time").isNotNull()).join(
        final, [*same, F.col("snapshot_id") < F.col("_snapshot")])
    # Spans begin at whole seconds, so the fraction of the lead is dropped after rounding down.
    fetched = F.ceil(F.unix_micros("fetched_at") / F.lit(1_000_000)).cast("double")
    span = F.floor((F.col("_final") - fetched) / LEAD_SPAN) * (LEAD_SPAN // 60)
    error = F.col("arrival_time").cast("double") - F.col("_final")
    return earlier.groupBy(span.try_cast("int").alias("lead_min")).agg(
        F.count(F.lit(1)).alias("n_predictions"), F.avg(error).alias("mean_error_s"),
        F.avg(F.abs(error)).alias("mean_abs_error_s"))


def broken_connections(finals: DataFrame, transfers: DataFrame, max_wait: int = 3600) -> DataFrame:
    """Connections per transfer rule, and those that the predicted delays break.

    A planned time is the predicted one less its delay.  Arrivals meet the departures of
    the hours that their wait can fall in, so that a busy stop is spread over the hours
    of all days.  Of the reachable departures the one planned first counts, of several
    at that second the one predicted last.  Both are told by one number, the wait and the
    delay, so that joined rows are reduced as they come and never sorted.
    """
    def timed(event: str, stop: str) -> DataFrame:
        predicted = F.col(f"{event}_time")
        return finals.select(
            "trip_id", "trip_start_date", F.col("stop_id").alias(stop), predicted.alias("predicted"),
            F.try_subtract(predicted, F.col(f"{event}_delay")).alias("planned"),
        ).where(F.col("planned").isNotNull() & F.col(stop).isNotNull())

    rule = ["from_stop_id", "to_stop_id", "min_transfer_time"]
    arrivals = timed("arrival", "from_stop_id").join(
        transfer_rules(transfers).where(F.col("min_transfer_time") <= max_wait), "from_stop_id"
    ).withColumn("hour", F.explode(F.expr(
        f"sequence(floor((planned + min_transfer_time) / 3600), floor((planned + {max_wait}) / 3600))")))
    departures = timed("departure", "to_stop_id").select(
        "to_stop_id", F.floor(F.col("planned") / 3600).alias("hour"), F.col("trip_id").alias("next_trip"),
        F.col("planned").alias("next_planned"), F.col("predicted").alias("next_predicted"))
    reachable = arrivals.join(departures, ["to_stop_id", "hour"]).where(
        (F.col("next_trip") != F.col("trip_id"))
        & (F.col("next_planned") - F.col("planned")).between(F.col("min_transfer_time"), F.lit(max_wait)))
    # Delays are integers of 32 bits, so they never outweigh a second of waiting.
    wait, delay = F.col("next_planned") - F.col("planned"), F.col("next_predicted") - F.col("next_planned")
    connections = reachable.groupBy(*rule, "trip_id", "trip_start_date", "predicted").agg(
        F.min_by("next_predicted", wait * F.lit(1 << 32) - delay).alias("leaves"))
    broken = F.col("leaves") - F.col("predicted") < F.col("min_transfer_time")
    return connections.groupBy(*rule).agg(
        F.count(F.lit(1)).alias("n_connections"), F.count_if(broken).alias("n_broken"),
        F.avg(broken.cast("int")).alias("broken_share"))
