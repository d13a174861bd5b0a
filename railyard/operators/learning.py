"""Learned predictions over the realtime history, with Spark ML.

``delay_prediction`` regresses a stop update's arrival delay on the delay the
same trip reported at its earlier stops in the same poll (delays propagate
along a run) and on route and stop means learned from the training polls.
``alert_effect_classifier`` classifies an alert's effect from the words of
its header and description in every language (multinomial logistic
regression over hashed term counts, header and description words kept in
separate feature blocks so the short, telling header is not drowned by a long
description).

Both split by time: training rows come from polls fetched before a cutoff,
and every later row is predicted.  The feature table is checkpointed once, so
the polls are parsed once for training and prediction.  Feature windows are per trip within one
poll, a bounded group; model fitting is Spark ML's distributed training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.session import checkpoint_root


def _cut_ts(cutoff: dt.datetime):
    return F.lit(cutoff).cast("timestamp")


def delay_features(updates_wide: DataFrame, routes_of_trips: DataFrame) -> DataFrame:
    """Per stop update: the latest delay the trip reported at earlier stops of the same poll."""
    earlier = (
        Window.partitionBy("snapshot_id", "entity_pos")
        .orderBy(F.col("stop_sequence").asc_nulls_first(), "update_pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known = F.coalesce("departure_delay", "arrival_delay")
    return (
        updates_wide.withColumn("prev_delay", F.last(known, ignorenulls=True).over(earlier))
        .withColumn("prev_arrival", F.last("arrival_delay", ignorenulls=True).over(earlier))
        .join(routes_of_trips, "trip_id", "left")
    )


def delay_prediction(
    updates_wide: DataFrame, routes_of_trips: DataFrame, cutoff: dt.datetime
) -> DataFrame:
    """Predicted arrival delay of every update from polls fetched at or after ``cutoff``."""
    checkpoint_root(updates_wide.sparkSession)
    rows = delay_features(updates_wide, routes_of_trips).where(
        F.col("arrival_delay").isNotNull()
    ).checkpoint(eager=True)
    train = rows.where(F.col("fetched_at") < _cut_ts(cutoff))
    overall = train.select(F.avg("arrival_delay")).scalar()
    route_mean = train.groupBy("route_id").agg(F.avg("arrival_delay").alias("route_mean"))
    stop_mean = train.groupBy("stop_id").agg(F.avg("arrival_delay").alias("stop_mean"))

    def encode(df: DataFrame) -> DataFrame:
        enc = df.join(route_mean, "route_id", "left").join(stop_mean, "stop_id", "left")
        base = F.coalesce("route_mean", overall)
        return enc.select(
            "*",
            F.coalesce(F.col("prev_delay").cast("double"), base).alias("f_prev"),
            F.col("prev_delay").isNotNull().cast("double").alias("f_has_prev"),
            F.coalesce(F.col("prev_arrival").cast("double"), base).alias("f_prev_arr"),
            base.alias("f_route"),
            F.coalesce("stop_mean", base).alias("f_stop"),
        )

    assembler = VectorAssembler(
        inputCols=["f_prev", "f_has_prev", "f_prev_arr", "f_route", "f_stop"], outputCol="features"
    )
    training = encode(train).withColumn("label", F.col("arrival_delay").cast("double"))
    model = Pipeline(stages=[
        assembler,
        LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=1e-6),
    ]).fit(training)
    evaluated = encode(rows.where(F.col("fetched_at") >= _cut_ts(cutoff)))
    return model.transform(evaluated).select(
        "snapshot_id", "trip_id", "stop_id", "stop_sequence",
        F.col("arrival_delay").alias("actual_delay"),
        F.col("prediction").alias("predicted_delay"),
    )


def _texts(translations: str) -> F.Column:
    return F.concat_ws(" ", F.transform(F.coalesce(F.col(translations), F.array()), lambda t: t["text"]))


def first_alert_versions(alerts_wide: DataFrame) -> DataFrame:
    """Each alert from its first poll (by fetched_at, then poll) with a known effect."""
    known = alerts_wide.where(F.col("effect").isNotNull()).select(
        "alert_id", "fetched_at", "snapshot_id", "effect",
        _texts("header_translations").alias("header"),
        _texts("description_translations").alias("description"),
    )
    first = known.groupBy("alert_id").agg(
        F.min_by(F.struct("effect", "header", "description", "fetched_at"),
                 F.struct("fetched_at", "snapshot_id")).alias("_v")
    )
    return first.select(
        "alert_id",
        F.col("_v.effect").alias("effect"),
        F.col("_v.header").alias("header"),
        F.col("_v.description").alias("description"),
        F.col("_v.fetched_at").alias("first_seen"),
    )


def alert_effect_classifier(alerts_wide: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Predicted effect code of every alert first seen at or after ``cutoff``."""
    checkpoint_root(alerts_wide.sparkSession)
    versions = first_alert_versions(alerts_wide).withColumn(
        "label", F.col("effect").cast("double")
    ).checkpoint(eager=True)
    train = versions.where(F.col("first_seen") < _cut_ts(cutoff))
    words = "[^\\p{L}\\p{N}]+"
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="header", outputCol="h_words", pattern=words, toLowercase=True),
        RegexTokenizer(inputCol="description", outputCol="d_words", pattern=words,
                       toLowercase=True),
        HashingTF(inputCol="h_words", outputCol="h_tf", numFeatures=1 << 12),
        HashingTF(inputCol="d_words", outputCol="d_tf", numFeatures=1 << 12),
        VectorAssembler(inputCols=["h_tf", "d_tf"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=25, regParam=0.01),
    ])
    model = pipeline.fit(train)
    evaluated = versions.where(F.col("first_seen") >= _cut_ts(cutoff))
    return model.transform(evaluated).select(
        "alert_id",
        F.col("effect").alias("actual_effect"),
        F.col("prediction").cast("int").alias("predicted_effect"),
    )
