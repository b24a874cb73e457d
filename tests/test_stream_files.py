"""Streaming jobs over a table of several files, read one per micro-batch,
equal their batch twins; late readings are counted."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_spark, sf_dir
from sensorlake.operators import rules as R
from sensorlake.operators import windows as W
from sensorlake.plans import streams as ST
from sensorlake.session import work_root
from sensorlake.sources.tables import read_table


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The readings in three files, the latest landed first, so that most rows come late."""
    folder = str(tmp_path_factory.mktemp("parts"))
    readings = read_table(spark, sf_dir("sf0.001"), "readings")
    a, b = readings.approxQuantile("arrival_id", [0.33, 0.66], 0.0)
    for lo, hi in ((b, 1e18), (a, b), (-1, a)):
        readings.filter((F.col("arrival_id") > lo) & (F.col("arrival_id") <= hi)).coalesce(1).write.mode("append").parquet(f"{folder}/readings.parquet")
    return folder


def metrics(spark, job):
    runs = Path(work_root(spark), "runs").glob(f"{job}-*/metrics")
    return json.loads(spark.read.text(str(max(runs, key=os.path.getmtime))).first()[0])


CASES = {
    "stream_rules": (ST.stream_rules, lambda r: R.rule_events(r, W.WindowSpec("tumbling", 10.0))),
    "stream_sliding_rollup": (ST.stream_sliding_rollup, lambda r: W.rollup_sliding(r, 10.0)),
    "stream_session_rollup": (ST.stream_session_rollup, lambda r: W.rollup_session(r, 5.0, 60.0)),
    "stream_count_rollup": (ST.stream_count_rollup, lambda r: W.rollup_count(r, 100, 100)),
}


@pytest.mark.parametrize("job", CASES)
def test_one_file_per_batch_equals_batch(spark, parts, job):
    stream, batch = CASES[job]
    assert_same_spark(stream(spark, parts, files_per_batch=1), batch(read_table(spark, parts, "readings")))
    assert metrics(spark, job)["late"] == 0


def test_hopping_rules_equal_batch(spark, parts):
    expected = R.rule_events(read_table(spark, parts, "readings"), W.WindowSpec("hopping", 10.0, 5.0))
    assert_same_spark(ST.stream_rules_hopping(spark, parts), expected)
    assert metrics(spark, "stream_rules")["late"] == 0


def test_late_readings_are_counted(spark, parts):
    n = read_table(spark, parts, "readings").count()
    kept = ST.stream_sliding_rollup(spark, parts, 0.0, 1).count()
    assert 0 < metrics(spark, "stream_sliding_rollup")["late"] == n - kept
    used = ST.stream_rules(spark, parts, 0.0, files_per_batch=1).agg(F.sum("sample_count")).first()[0]
    assert used is not None and metrics(spark, "stream_rules")["late"] > 0
