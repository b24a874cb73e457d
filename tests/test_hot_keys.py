"""Splitting busy devices into blocks never changes a result.

Every ordered scan is run with a tiny row budget, so that every device is
"hot" and cut into many blocks, and compared with the unsplit plan."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_spark, sf_dir
from sensorlake.operators import features as FT
from sensorlake.operators import quality as Q
from sensorlake.operators import reports as RP
from sensorlake.operators import sequence as S
from sensorlake.operators import windows as W
from sensorlake.operators.scans import add_blocks, block_previous, spread
from sensorlake.plans import ingest as I
from sensorlake.sources import messages as M
from sensorlake.sources import store as ST
from sensorlake.sources.tables import read_table

SMALL = 7
BIG = 10_000_000


@pytest.fixture(scope="module")
def readings(spark):
    return read_table(spark, sf_dir("odd"), "readings").cache()


@pytest.fixture(scope="module")
def events(spark):
    return M.decode_events(read_table(spark, sf_dir("odd"), "event_messages")).cache()


CASES = {
    "seq_classify": lambda r, e, n: S.seq_classify(r, rows_per_block=n),
    "session": lambda r, e, n: W.rollup_session(r, 5.0, 30.0, n),
    "count": lambda r, e, n: W.rollup_count(r, 10, 3, rows_per_block=n),
    "profile": lambda r, e, n: Q.sensor_profile(r, n),
    "calibration": lambda r, e, n: Q.threshold_calibration(r, "co", [0.5, 0.99], n),
    "write_stats": lambda r, e, n: ST.write_stats(r, r.limit(0).select(*ST.KEY), 50, rows_per_block=n),
    "rollup_history": lambda r, e, n: FT.rollup_history(e.filter("event_type = 'WINDOW_METRICS'"), 4, n),
    "asof_history": lambda r, e, n: FT.asof_history(e, 4, n),
    "window_audit": lambda r, e, n: RP.window_audit(e, 10_000, n),
    "alert_latency": lambda r, e, n: RP.alert_latency(
        r.select("device", r.arrival_id.alias("alert_id"), (r.received_at_ms / 1000.0).alias("ts"),
                 r.device.alias("event_type"), r.sent_at_ms.alias("decision_time_ms")).na.drop(
            subset=["decision_time_ms"]), n),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_blocked_equals_unsplit(spark, readings, events, name):
    build = CASES[name]
    assert_same_spark(build(readings, events, SMALL), build(readings, events, BIG))


def test_stamp_sequence_blocked(spark):
    parsed = I.csv_readings(spark, sf_dir("odd"))
    assert_same_spark(S.stamp_sequence(parsed, rows_per_block=SMALL), S.stamp_sequence(parsed, rows_per_block=BIG))


@pytest.mark.parametrize("max_rows", [0, 1_000_000])
def test_join_summary_broadcasts_only_within_the_bound(spark, max_rows):
    from sensorlake.operators.joins import join_summary

    rows = spark.createDataFrame([(d, i) for d in ("a", "b", "c") for i in range(5)] + [("z", 9)], "device STRING, i INT")
    sizes = rows.filter("device <> 'z'").groupBy("device").count()
    # Spark's own size-based broadcast is turned off, so the plan shows the
    # choice made here.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = join_summary(rows, sizes, ["device"], max_rows=max_rows)
        assert sorted(out.collect()) == sorted(rows.join(sizes, "device").collect())
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            out.explain()
        plan = buf.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("Broadcast" in plan) == (max_rows > 0)


def _file_scans(df) -> int:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return sum(1 for line in buf.getvalue().splitlines() if "FileScan parquet" in line)


def test_no_hot_key_reads_the_input_once(spark):
    """Below the budget the block is a constant, so the per-block summaries
    fold away and the session scan reads its input once; with every device
    hot, the split plan reads it again for its summaries."""
    raw = read_table(spark, sf_dir("odd"), "readings")
    assert _file_scans(W.rollup_session(raw, 5.0, 30.0, BIG)) == 1
    assert _file_scans(W.rollup_session(raw, 5.0, 30.0, SMALL)) > 1


def test_blocks_stay_even_with_outlying_positions(spark):
    """A reset clock and a NaN time (made up) must not pull a hot device into one block."""
    from pyspark.sql import functions as F

    from sensorlake.operators.scans import BLOCK, add_blocks, double_position

    rows = spark.range(2000).select(F.lit("d").alias("device"), (F.lit(1.7e9) + F.col("id")).alias("ts"))
    odd = spark.createDataFrame([("d", 0.0), ("d", float("nan")), ("d", -5.0)], "device string, ts double")
    sizes = add_blocks(rows.union(odd), ["device"], double_position(F.col("ts")), 100).groupBy(BLOCK).count().collect()
    assert len(sizes) >= 18 and max(r["count"] for r in sizes) <= 220


def test_profile_of_a_large_table_equals_the_plain_one(spark, readings, monkeypatch):
    plain = Q.sensor_profile(readings)
    monkeypatch.setattr(Q, "ROWS_PER_TASK", readings.count() // 10)
    parts = []
    monkeypatch.setattr(Q, "spread", lambda df, *a: parts.append(spread(df, *a)) or parts[-1])
    assert_same_spark(Q.sensor_profile(readings), plain)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts[0].rdd.getNumPartitions() > usual and parts[1].rdd.getNumPartitions() > usual


@pytest.mark.parametrize("budget", [200, 20])
def test_scans_of_a_large_table_take_more_tasks(spark, budget):
    """60 devices of 100 rows each, whole or split."""
    rows = spark.range(6_000).select((F.col("id") % 60).cast("string").alias("device"), "id")
    blocks = add_blocks(rows, ["device"], F.col("id"), budget, 6_000)
    assert block_previous(blocks, ["device"], [F.col("id")], "id", "before").rdd.getNumPartitions() == 6_000 // budget
