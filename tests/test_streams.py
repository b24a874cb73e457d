"""Each stream's final output equals its batch job over the same table."""

from helpers import assert_same_spark, sf_dir
from sensorlake.operators import quality as Q
from sensorlake.operators import rules as R
from sensorlake.operators import sequence as S
from sensorlake.operators import windows as W
from sensorlake.plans import ingest as I
from sensorlake.plans import streams as ST
from sensorlake.sources import messages as M
from sensorlake.sources.tables import read_table


def test_stream_decode_equals_batch(spark):
    d = sf_dir("sf0.01")
    assert_same_spark(ST.stream_decode_readings(spark, d), I.decode_readings(spark, d))


def test_stream_store_equals_batch(spark):
    d = sf_dir("sf0.01")
    assert_same_spark(ST.stream_store(spark, d), I.idempotent_append(spark, d))


def test_stream_rules_equals_batch(spark):
    d = sf_dir("sf0.01")
    expected = R.rule_events(read_table(spark, d, "readings"), W.WindowSpec("tumbling", 10.0))
    assert_same_spark(ST.stream_rules(spark, d), expected)


def test_stream_sliding_equals_batch(spark):
    d = sf_dir("sf0.01")
    assert_same_spark(ST.stream_sliding_rollup(spark, d), W.rollup_sliding(read_table(spark, d, "readings"), 10.0))


def test_stream_session_equals_batch(spark):
    d = sf_dir("sf0.01")
    expected = W.rollup_session(read_table(spark, d, "readings"), 5.0, 60.0)
    assert_same_spark(ST.stream_session_rollup(spark, d), expected)


def test_stream_count_equals_batch(spark):
    d = sf_dir("sf0.01")
    expected = W.rollup_count(read_table(spark, d, "readings"), 100, 100)
    assert_same_spark(ST.stream_count_rollup(spark, d), expected)


def test_stream_seq_integrity_equals_batch(spark):
    d = sf_dir("sf0.01")
    expected = S.seq_integrity(S.seq_classify(read_table(spark, d, "readings")))
    assert_same_spark(ST.stream_seq_integrity(spark, d), expected)


def test_stream_counters_equal_batch(spark):
    d = sf_dir("sf0.01")
    got = {(r["kind"], r["name"]): r["value"] for r in ST.stream_counters(spark, d).collect()}
    lat = Q.transport_latency(read_table(spark, d, "readings")).first()
    assert got[("latency", "count")] == lat["count"]
    assert got[("latency", "mean_ms")] == lat["mean_ms"]
    assert got[("latency", "max_ms")] == lat["max_ms"]
    events = M.decode_events(read_table(spark, d, "event_messages"))
    assert got[("events", "total")] == events.count()
