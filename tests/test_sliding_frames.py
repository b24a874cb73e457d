"""Sliding frames put together from slices equal Spark's own range frames."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_spark, sf_dir
from sensorlake.operators import rules as R
from sensorlake.operators import windows as W
from sensorlake.operators.scans import spread
from sensorlake.schemas import ROLLUP_COLUMNS
from sensorlake.sources.tables import read_table


@pytest.fixture(scope="module")
def readings(spark):
    return read_table(spark, sf_dir("odd"), "readings").cache()


@pytest.mark.parametrize("size, delay", [(10.0, 0.0), (10.0, 2.5), (0.0, 7.0), (3600.0, 0.0)])
def test_rollups_equal_range_frames(readings, size, delay):
    us = F.unix_micros("ts")
    frame = Window.partitionBy("device").orderBy(us).rangeBetween(-round(size * 1e6), round(delay * 1e6))
    expected = readings.filter("ts is not null").select(
        "arrival_id", "device", *[x.over(frame).alias(name) for name, x in W.rollup_aggregate_pairs()],
        F.floor((us - round(size * 1e6)) / 1000).alias("window_start"), F.floor((us + round(delay * 1e6)) / 1000).alias("window_end"), F.lit("WINDOW_METRICS").alias("event_type"))
    assert_same_spark(W.rollup_sliding(readings, size, delay), expected.select("arrival_id", *ROLLUP_COLUMNS))


def test_rises_equal_range_frames(readings):
    known = readings.filter("temp <> 0")
    before = Window.partitionBy("device").orderBy(F.unix_micros("ts")).rangeBetween(-600_000_000, -1)
    expected = known.withColumn("low", F.min("temp").over(before)).filter("temp - low > 0.1").select("arrival_id", "temp", "low")
    found = R.rising_temp(readings, 600.0, 0.1).select("arrival_id", "temp", "low")
    assert found.count() > 0
    assert_same_spark(found, expected)


def test_large_tables_get_more_partitions(spark, readings):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = readings.count()
    assert spread(readings, ["device"], rows, rows) is readings
    assert spread(readings, ["device"], rows, rows // (3 * usual)).rdd.getNumPartitions() >= 3 * usual
    assert_same_spark(W.rollup_sliding(readings, 10.0, 0.0, rows // (3 * usual)), W.rollup_sliding(readings, 10.0))


def test_frames_need_a_length(readings):
    with pytest.raises(ValueError):
        W.rollup_sliding(readings, 0.0)
