"""Loading, counter and alert jobs go on in the folder that they are given."""

import shutil

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, assert_same_spark, duckdb_frame, sf_dir
from sensorlake.operators import features as FT
from sensorlake.operators import rules as R
from sensorlake.operators import windows as W
from sensorlake.plans import ingest as I
from sensorlake.plans import streams as ST
from sensorlake.sources.tables import read_table

SMALL = "sf0.001"


@pytest.fixture
def landing(spark, tmp_path):
    """Tables of which one file is there, and the function that lands the rest."""
    for name in ("stored_readings", "device_profiles", "csv_lines"):
        shutil.copy(f"{sf_dir(SMALL)}/{name}.parquet", tmp_path)
    halves = {}
    for name, order in (("readings", "arrival_id"), ("sensor_messages", "msg_id"), ("event_messages", "msg_id")):
        rows = read_table(spark, sf_dir(SMALL), name)
        middle = rows.approxQuantile(order, [0.5], 0.0)[0]
        rows.filter(F.col(order) <= middle).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        halves[name] = rows.filter(F.col(order) > middle)
    return str(tmp_path), lambda: [rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet") for name, rows in halves.items()]


def test_loads_append_only_what_is_new(spark, landing, tmp_path):
    folder, land = landing
    jobs = [(I.readings_ingest_store, I.READINGS_INGEST_STORE_SQL), (I.csv_backfill_store, I.CSV_BACKFILL_STORE_SQL)]
    first = [job(spark, folder, str(tmp_path / job.__name__)).count() for job, _ in jobs]
    land()
    for (job, sql), before in zip(jobs, first):
        found = job(spark, folder, str(tmp_path / job.__name__))
        stored = found.count()
        assert stored > before if job is I.readings_ingest_store else stored == before
        assert found.select("ts", "device").distinct().count() == stored == len(duckdb_frame(sql, sf_dir(SMALL)))
        assert job(spark, folder, str(tmp_path / job.__name__)).count() == stored
    assert_same_rows(I.csv_backfill_store(spark, folder, str(tmp_path / "csv_backfill_store")), duckdb_frame(I.CSV_BACKFILL_STORE_SQL, sf_dir(SMALL)))


def test_rules_with_sessions_equal_batch(spark):
    window = W.WindowSpec("session", gap=5.0, max_duration=60.0)
    assert_same_spark(ST.stream_rules_session(spark, sf_dir(SMALL)), R.rule_events(read_table(spark, sf_dir(SMALL), "readings"), window))
