"""Jobs whose values no statement fixes, checked by round trips, by
brute force over the same rows and against their batch forms."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_spark, sf_dir
from sensorlake import config as C
from sensorlake.operators import rules as R
from sensorlake.operators import windows as W
from sensorlake.plans import forecast as P
from sensorlake.plans import quality as Q
from sensorlake.plans import streams as ST
from sensorlake.schemas import ALERT_COLUMNS, MEASURES
from sensorlake.sources import messages as M
from sensorlake.sources.tables import read_table


def test_event_messages_decode_to_the_rule_events(spark):
    data = sf_dir("odd")
    messages = ST.rules_to_event_messages(spark, data)
    decoded = M.decode_events(messages.select(
        F.monotonically_increasing_id().alias("msg_id"), F.lit(0).cast("long").alias("received_at_ms"), "payload"))
    fields = ["device", "event_type", "avg_temp", "max_temp", "min_temp", "avg_humidity", "avg_co", "avg_lpg",
              "avg_smoke", "sample_count", "window_start", "window_end", "co", "temp"]
    events = R.rule_events(read_table(spark, data, "readings"), W.WindowSpec("tumbling", 10.0))
    assert_same_spark(decoded.select(*fields, "ts"), events.select(*fields, "ts"), tol=1e-12)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sketch_profile_within_its_rank_error(spark, scale):
    data = sf_dir(scale)
    accuracy = 10_000
    got = {(r.device, r.is_overall, r.measure): r for r in Q.sensor_profile_approx(spark, data).collect()}
    readings = pq.read_table(f"{data}/readings.parquet", columns=["device", *MEASURES]).to_pandas()
    groups = [((d, False), g) for d, g in readings.groupby("device")] + [((None, True), readings)]
    checked = 0
    for (device, overall), g in groups:
        for m in MEASURES:
            v = np.sort(g[m].dropna().to_numpy(dtype=float))
            r = got[(device, overall, m)]
            assert r.n == len(v)
            if not len(v):
                continue
            assert (r.min, r.max) == (v[0], v[-1])
            assert abs(r.mean - v.mean()) <= 1e-9 * max(1.0, abs(v.mean()))
            slack = len(v) / accuracy + 1
            for q, value in ((0.5, r.median), (0.95, r.p95)):
                lo, hi = np.searchsorted(v, value, "left"), np.searchsorted(v, value, "right")
                assert lo < hi, "the sketch returns one of the values"
                assert lo - slack <= q * len(v) <= hi + slack
            checked += 1
    assert checked > 0


def test_score_forecasts_scores_every_valid_request(spark):
    data = sf_dir("sf0.01")
    scored = P.score_forecasts(spark, data).collect()
    valid = P.validate_requests(spark, data).filter(F.col("reject_reason").isNull()).select("request_id")
    assert sorted(r.request_id for r in scored) == sorted(r.request_id for r in valid.collect())
    path, _, card = P.trained_forecaster(spark, data)
    labels = spark.read.parquet(f"{path}/samples").filter("split = 'train'").agg(F.min("label"), F.max("label")).first()
    for r in scored:
        # A forest predicts averages of training labels, so it stays in their range.
        assert labels[0] - 1e-9 <= r.prediction <= labels[1] + 1e-9
        assert (r.target, r.unit, r.model_version) == (C.FORECAST_TARGET, C.FORECAST_UNIT, card["version"])


def test_alert_job_and_stream_equal_the_batch_alerts(spark):
    data = sf_dir("sf0.01")
    batch = P.predictive_alerts(spark, data)
    assert_same_spark(P.event_alerts_job(spark, data), batch.select(*ALERT_COLUMNS))
    assert_same_spark(ST.stream_alerts(spark, data).select("msg_id", *ALERT_COLUMNS),
                      batch.select("msg_id", *ALERT_COLUMNS))


def test_model_card_row(spark):
    row = P.model_card(spark, sf_dir("sf0.01")).first()
    assert (row.n_features, row.lag, row.window_seconds) == (19, C.LAG_WINDOWS, C.WINDOW_SECONDS)
    assert (row.num_trees, row.max_depth, row.min_leaf, row.seed) == (
        C.FOREST_TREES, C.FOREST_MAX_DEPTH, C.FOREST_MIN_LEAF, C.FOREST_SEED)
    assert row.target == C.FORECAST_TARGET and row.task == "regression"
