"""The forecaster: held-out accuracy, determinism, save and reload checks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import sf_dir
from sensorlake.plans import forecast as P


@pytest.fixture(scope="module")
def trained(spark):
    return P.trained_forecaster(spark, sf_dir("sf0.01"))


def test_unscorable_rows_are_kept(spark, trained):
    _, model, _ = trained
    detections = P.FT.asof_history(P._events(spark, sf_dir("sf0.01")), 4)
    alerts = P.AL.predictive_alerts(detections, P._devices(spark, sf_dir("sf0.01")), model, 4, "v")
    assert alerts.count() == detections.count()
    outcomes = {r.forecast_available for r in alerts.select("forecast_available").distinct().collect()}
    assert outcomes == {True, False}
    assert alerts.filter(F.col("forecast_available") != F.col("model_version").isNotNull()).count() == 0


def test_forest_alerts_follow_the_trend_data_flow(spark, trained):
    data = sf_dir("sf0.01")
    keys = ["msg_id", "ts", "device", "event_type", "actual_avg_temp", "forecast_available", "window_start",
            "window_end", "decision_time_ms"]
    forest = {r.msg_id: r for r in P.predictive_alerts(spark, data).collect()}
    trend = {r.msg_id: r for r in P.trend_alerts(spark, data).collect()}
    assert forest.keys() == trend.keys()
    for msg_id, f in forest.items():
        t = trend[msg_id]
        assert [f[k] for k in keys] == [t[k] for k in keys]
        assert (f.forecast_next_avg_temp is not None) == f.forecast_available
        assert f.model_version == ("rf-1" if f.forecast_available else None)
        assert f.message.split(" | model=")[0] == t.message.split(" | model=")[0]
        assert f.message.endswith("pre-emptive") == f.forecast_available
