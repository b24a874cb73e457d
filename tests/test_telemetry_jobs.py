"""Continuous telemetry jobs, stopped and resumed, against their batch forms;
daily loads that break off; the forecast backtest."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, assert_same_spark, duckdb_frame, sf_dir
from sensorlake.operators import features as FT
from sensorlake.operators import rules as R
from sensorlake.plans import daily, telemetry
from sensorlake.plans.streams import event_messages
from sensorlake.sources import messages as M
from sensorlake.sources.tables import read_table

SMALL = "sf0.001"
LATE = 3 * 86400.0


@pytest.fixture
def landing(spark, tmp_path):
    """A folder of tables whose messages land in two halves, the later half first."""
    messages = read_table(spark, sf_dir(SMALL), "sensor_messages")
    middle = messages.approxQuantile("msg_id", [0.5], 0.0)[0]

    def land(later: bool) -> str:
        half = messages.filter((F.col("msg_id") > middle) == F.lit(later))
        half.repartition(2).write.mode("append").parquet(str(tmp_path / "sensor_messages.parquet"))
        return str(tmp_path)

    for name in ("device_profiles", "csv_lines"):
        read_table(spark, sf_dir(SMALL), name).write.parquet(str(tmp_path / f"{name}.parquet"))
    return land


def rule_events(spark):
    readings = M.decode_readings(read_table(spark, sf_dir(SMALL), "sensor_messages")).filter(M.has_key())
    return readings, R.rule_events(readings.withColumnRenamed("msg_id", "arrival_id"))


def resumed(job, spark, landing, folder):
    job(spark, landing(True), LATE, 1, folder, False)
    return job(spark, landing(False), LATE, 1, folder)


def test_event_messages(spark, landing, tmp_path):
    folder = str(tmp_path / "run")
    found = resumed(telemetry.stream_event_messages, spark, landing, folder)
    readings, events = rule_events(spark)
    assert_same_spark(found.drop("payload"), event_messages(events).drop("payload"))
    lines = spark.read.text(f"{folder}/messages")
    assert sorted(r[0] for r in lines.collect()) == sorted(r.payload for r in found.collect())
    counts = json.loads(spark.read.text(f"{folder}/metrics").first()[0])
    assert counts == {"decoded": readings.count(), "used": readings.count(), "late": 0}
    rejected = spark.read.parquet(f"{folder}/quarantine").count()
    assert rejected + readings.count() == read_table(spark, sf_dir(SMALL), "sensor_messages").count()


def test_daily_loads_resume(spark, tmp_path, monkeypatch):
    folder, real = str(tmp_path / "loads"), daily.store_batch

    def breaks(spark, batch, n, *rest):
        real(spark, batch, n, *rest)
        if n == 2:
            raise OSError("made up for the test")

    monkeypatch.setattr(daily, "store_batch", breaks)
    with pytest.raises(OSError):
        daily.daily_store_loads(spark, sf_dir("sf0.01"), folder)
    monkeypatch.setattr(daily, "store_batch", real)
    expected = duckdb_frame(daily.DAILY_STORE_LOADS_SQL, sf_dir("sf0.01"))
    assert_same_rows(daily.daily_store_loads(spark, sf_dir("sf0.01"), folder), expected)
    store = spark.read.parquet(f"{folder}/store")
    assert store.count() == store.select("ts", "device").distinct().count() == expected["store_rows"].max()
