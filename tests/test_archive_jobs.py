"""Rollup archive, interpolated dropouts and live rules under every window type."""

import shutil

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_frame, sf_dir
from sensorlake.operators.repair import interpolate_dropouts
from sensorlake.plans import archive as A
from sensorlake.plans import quality as Q
from sensorlake.plans import streams as ST
from sensorlake.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (A.rollup_archive, A.ROLLUP_ARCHIVE_SQL),
    (Q.dropout_interpolation, Q.DROPOUT_INTERPOLATION_SQL),
    (ST.stream_rules_window_types, ST.STREAM_RULES_WINDOW_TYPES_SQL),
], ids=["archive", "interpolation", "live_rules"])
def test_job_matches_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, sf_dir(scale)), duckdb_frame(sql, sf_dir(scale)))


def test_dropouts_at_the_edges_and_in_a_row(spark):
    nan = float("nan")
    temps = {"a": [0.0, 10.0, None, 0.0, nan, 20.0, 0.0], "b": [0.0, None], "a ": [5.0, 0.0, 1.0]}
    rows = [(10 * i, device, t) for device, given in temps.items() for i, t in enumerate(given)]
    table = spark.createDataFrame(rows, "s long, device string, temp double").select(F.timestamp_seconds("s").alias("ts"), "device", "temp")
    for budget in (2, 1000):
        found = {}
        for r in interpolate_dropouts(table, budget).orderBy("device", "ts").collect():
            found.setdefault(r.device, []).append((r.temp, r.repaired))
        assert found == {"a": [(None, False), (10.0, False), (12.5, True), (15.0, True), (17.5, True), (20.0, False), (None, False)],
                         "b": [(None, False)] * 2, "a ": [(5.0, False), (3.0, True), (1.0, False)]}
