"""Streams over several micro-batches with a stop and restart from the
checkpoint give the batch result.

The readings table is landed as eight files in arrival order, one file per
micro-batch.  The first half is processed, the query stops, the rest lands
(ending with the end-of-input marker) and the query resumes from its
checkpoint.  The watermark delay covers the table's lateness, so no row is
late and the result must equal the batch operator over the whole table.
"""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import assert_same_spark, sf_dir
from sensorlake.operators import sequence as S
from sensorlake.operators import windows as W
from sensorlake.sources import store as ST
from sensorlake.sources.tables import read_table
from sensorlake.streaming import common as SC
from sensorlake.streaming import ingest as SI

PARTS = 8
DELAY = 3 * 86400.0


@pytest.fixture(scope="module")
def landed(spark):
    readings = read_table(spark, sf_dir("sf0.001"), "readings").withColumn("_end", F.lit(False))
    bounds = readings.approxQuantile("arrival_id", [i / PARTS for i in range(1, PARTS)], 0.0)
    edges = [None, *bounds, None]
    chunks = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        c = readings
        if lo is not None:
            c = c.filter(F.col("arrival_id") > F.lit(lo))
        if hi is not None:
            c = c.filter(F.col("arrival_id") <= F.lit(hi))
        chunks.append(c)
    marker = spark.range(1).select(F.timestamp_micros(F.lit(SC.END_MARKER_MICROS)).alias("ts"),
                                   F.lit(True).alias("_end"))
    return readings, chunks, readings.unionByName(marker, allowMissingColumns=True).schema, marker


def _run(spark, chunks, schema, marker, build, sink, with_marker):
    root = tempfile.mkdtemp(prefix="stream-restart-")
    src_dir, out, ck = (os.path.join(root, n) for n in ("src", "out", "ck"))

    def land(frames):
        for f in frames:
            f.coalesce(1).write.mode("append").parquet(src_dir)

    half = len(chunks) // 2
    land(chunks[:half])
    sink(build(SC.folder_stream(spark, src_dir, schema, 1)), out, ck)
    land(chunks[half:] + ([marker] if with_marker else []))
    sink(build(SC.folder_stream(spark, src_dir, schema, 1)), out, ck)
    return out


def _file_sink(df, out, ck):
    q = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
         .trigger(availableNow=True).start())
    progress = SC.run_to_end(q)
    assert len([p for p in progress if p["numInputRows"] > 0]) >= 2


WINDOWS = {
    "sliding ahead": W.WindowSpec("sliding", 10.0, delay=7.0),
    "short sessions": W.WindowSpec("session", gap=60.0, max_duration=7.0),
    "whole sessions": W.WindowSpec("session", gap=600.0),
    "count": W.WindowSpec("count", 20, 5),
}


def test_store_restart(spark, landed):
    readings, chunks, schema, marker = landed
    stored = read_table(spark, sf_dir("sf0.001"), "stored_readings")
    root = tempfile.mkdtemp(prefix="store-restart-")
    store, stats = os.path.join(root, "store"), os.path.join(root, "stats")

    def sink(df, out, ck):
        SI.stream_store(df.drop("_end"), stored, store, stats, ck)

    _run(spark, chunks, schema, marker, lambda s: s, sink, False)
    got = SI.read_stream_store(spark, store, stats).select(*ST.READING_COLUMNS)
    assert_same_spark(got, ST.idempotent_append(readings, stored))
    per_batch = spark.read.parquet(stats).agg(F.sum("received"), F.sum("stored")).first()
    assert per_batch[0] == readings.count() and per_batch[1] == got.count()


def test_a_broken_load_is_not_seen_and_replayed(spark, landed, monkeypatch):
    readings, chunks, schema, marker = landed
    root, real, broken = tempfile.mkdtemp(prefix="store-broken-"), SI.log_load, []
    store, stats = os.path.join(root, "store"), os.path.join(root, "stats")

    def breaks(spark, path, number, *figures):
        if number == 2 and not broken:
            broken.append(spark.read.parquet(store).filter("load_batch = 2").count())
            raise OSError("made up for the test")
        real(spark, path, number, *figures)

    def sink(df, out, ck):
        rows = df.drop("_end")
        try:
            SI.stream_store(rows, rows.sparkSession.createDataFrame([], readings.drop("_end").schema), store, stats, ck)
        except StreamingQueryException:
            seen = SI.read_stream_store(spark, store, stats)
            assert broken[0] > 0 and seen.count() > 0 and seen.filter("load_batch = 2").count() == 0
            sink(df, out, ck)

    monkeypatch.setattr(SI, "log_load", breaks)
    _run(spark, chunks, schema, marker, lambda s: s, sink, False)
    assert broken
    got = SI.read_stream_store(spark, store, stats).select(*ST.READING_COLUMNS)
    assert_same_spark(got, ST.idempotent_append(readings, readings.limit(0)))
