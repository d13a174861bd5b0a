"""Learned models judged on held-out polls."""

from __future__ import annotations

from builders import data_dir
from railyard.operators import learning, realtime as rt
from railyard.plans import realtime_jobs as jobs


def test_effect_classifier_beats_majority(spark):
    root = data_dir("sf0.01")
    pred = jobs.alert_effect_classifier(spark, root).toPandas()
    versions = learning.first_alert_versions(rt.alerts_wide(jobs.alert_polls(spark, root))).toPandas()
    cutoff = jobs.ALERT_TRAIN_CUTOFF.replace(tzinfo=None)
    majority = versions[versions.first_seen < cutoff].effect.mode()[0]
    accuracy = (pred.actual_effect == pred.predicted_effect).mean()
    assert accuracy >= 0.6
    assert accuracy >= (pred.actual_effect == majority).mean() + 0.2
    assert pred.predicted_effect.between(1, 11).all()
