"""Small hand-built inputs with known answers, including boundary and odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import features as FT
from sensorlake.operators import quality as Q
from sensorlake.operators import reports as RP
from sensorlake.operators import rules as R
from sensorlake.operators import sequence as S
from sensorlake.operators import windows as W
from sensorlake.sources import messages as M
from sensorlake.sources import store as ST

BASE = 1594419190  # epoch seconds, a multiple of 10
READING_DDL = (
    "arrival_id BIGINT, ts TIMESTAMP, device STRING, co DOUBLE, humidity DOUBLE, light BOOLEAN, lpg DOUBLE, "
    "motion BOOLEAN, smoke DOUBLE, temp DOUBLE, seq BIGINT, sent_at_ms BIGINT, received_at_ms BIGINT"
)


def ts(offset):
    return dt.datetime.fromtimestamp(BASE + offset, tz=dt.timezone.utc)


@pytest.fixture(scope="module")
def window_readings(spark):
    rows = [
        (1, ts(0), "d", 0.004, 50.0, True, 0.01, False, 0.02, 24.0, 1, None, None),
        (2, ts(4), "d", 0.010, 50.0, True, 0.01, False, 0.02, 26.0, 2, None, None),
        (3, ts(9.5), "d", 0.011, 50.0, True, 0.01, False, 0.02, 25.0, 3, None, None),
        (4, ts(10), "d", 0.004, 39.0, True, 0.01, False, 0.02, 29.0, 4, None, None),
        (5, ts(31), "d", 0.004, 40.0, True, 0.01, False, 0.02, 30.0, 5, None, None),
    ]
    return spark.createDataFrame(rows, READING_DDL)


def rel(ms):
    return (ms - BASE * 1000) / 1000


def test_tumbling(window_readings):
    rows = sorted(W.rollup_tumbling(window_readings, 10).collect(), key=lambda r: r.window_start)
    assert [rel(r.window_start) for r in rows] == [0, 10, 30]
    assert [r.sample_count for r in rows] == [3, 1, 1]
    assert [r.avg_temp for r in rows] == [25.0, 29.0, 30.0]


def test_hopping(window_readings):
    rows = sorted(W.rollup_hopping(window_readings, 10, 5).collect(), key=lambda r: r.window_start)
    assert [rel(r.window_start) for r in rows] == [-5, 0, 5, 10, 25, 30]
    assert [r.sample_count for r in rows] == [2, 3, 2, 1, 1, 1]


def test_hopping_step_longer_than_size(window_readings):
    rows = W.rollup_hopping(window_readings, 5, 10).collect()
    # Windows [0, 5), [10, 15), [30, 35): t = 9.5 falls in no window.
    assert sorted((rel(r.window_start), r.sample_count) for r in rows) == [(0, 2), (10, 1), (30, 1)]


@pytest.mark.parametrize("rows_per_block", [1_000_000, 1])
def test_sliding(window_readings, rows_per_block):
    rows = sorted(W.rollup_sliding(window_readings, 10, 0, rows_per_block).collect(), key=lambda r: r.arrival_id)
    assert [r.sample_count for r in rows] == [1, 2, 3, 4, 1]


@pytest.mark.parametrize("rows_per_block", [1_000_000, 1])
def test_session(window_readings, rows_per_block):
    rows = sorted(W.rollup_session(window_readings, 5, None, rows_per_block).collect(), key=lambda r: r.window_start)
    assert [(rel(r.window_start), r.sample_count) for r in rows] == [(0, 2), (9.5, 2), (31, 1)]
    assert rel(rows[0].window_end) == 4 + 5


def test_session_cap(window_readings):
    rows = W.rollup_session(window_readings, 30, 10).collect()
    # One session of all five readings, cut every 10 s from its first reading.
    assert sorted((rel(r.window_start), r.sample_count) for r in rows) == [(0, 3), (10, 1), (31, 1)]


@pytest.mark.parametrize("rows_per_block", [1_000_000, 1])
def test_count(window_readings, rows_per_block):
    rows = sorted(W.rollup_count(window_readings, 2, None, rows_per_block=rows_per_block).collect(),
                  key=lambda r: r.end_n)
    assert [(r.end_n, rel(r.window_start), rel(r.window_end)) for r in rows] == [(2, 0, 4), (4, 9.5, 10)]


def test_rules(window_readings):
    co = R.high_co(window_readings, 0.010).collect()
    assert [r.arrival_id for r in co] == [3]
    rolled = W.rollup_tumbling(window_readings, 10)
    assert sorted(rel(r.window_start) for r in R.sustained_high_temp(rolled, 25.0).collect()) == [10, 30]
    assert [rel(r.window_start) for r in R.heat_drying(rolled, 28.0, 40.0).collect()] == [10]


def test_sequence_classes(spark):
    seqs = [5, 6, 9, 9, 7, 6, 10, 12]
    df = spark.createDataFrame([(i + 1, "d", s) for i, s in enumerate(seqs)] + [(99, "d", None)],
                               "arrival_id BIGINT, device STRING, seq BIGINT")
    for rpb in (1_000_000, 2):
        got = sorted(S.seq_classify(df, rows_per_block=rpb).collect(), key=lambda r: r.arrival_id)
        assert [r["class"] for r in got] == ["first", "in_order", "gap", "duplicate", "out_of_order",
                                             "out_of_order", "in_order", "gap"]
        total = S.seq_integrity(S.seq_classify(df, rows_per_block=rpb)).first()
        assert (total.received, total.gaps, total.missing, total.duplicates, total.out_of_order) == (8, 2, 3, 1, 2)


def test_seq_integrity_empty(spark):
    df = spark.createDataFrame([], "arrival_id BIGINT, device STRING, seq BIGINT")
    assert tuple(S.seq_integrity(S.seq_classify(df)).first()) == (0, 0, 0, 0, 0, 0)


@pytest.mark.parametrize("lat,expected", [([10, 20, 25], (3, 18.33, 25)), ([-5, -2], (2, -3.5, 0)), ([], (0, 0.0, 0))])
def test_latency(spark, lat, expected):
    df = spark.createDataFrame([(0, x) for x in lat], "sent_at_ms BIGINT, received_at_ms BIGINT")
    assert tuple(Q.transport_latency(df).first()) == expected


def test_first_wins_and_rerun(spark):
    store = spark.createDataFrame([(ts(0), "A", 1.0)], "ts TIMESTAMP, device STRING, temp DOUBLE")
    batch = spark.createDataFrame(
        [(1, ts(0), "A", 9.0), (2, ts(5), "B", 2.0), (3, ts(5), "B", 3.0), (4, ts(6), None, 1.0)],
        "arrival_id BIGINT, ts TIMESTAMP, device STRING, temp DOUBLE")
    for c in ("co", "humidity", "lpg", "smoke"):
        batch = batch.withColumn(c, F.lit(None).cast("double"))
        store = store.withColumn(c, F.lit(None).cast("double"))
    for c in ("light", "motion"):
        batch = batch.withColumn(c, F.lit(None).cast("boolean"))
        store = store.withColumn(c, F.lit(None).cast("boolean"))
    for c in ("seq", "sent_at_ms"):
        batch = batch.withColumn(c, F.lit(None).cast("long"))
        store = store.withColumn(c, F.lit(None).cast("long"))
    new = ST.idempotent_append(batch, store)
    rows = new.collect()
    assert [(r.device, r.temp) for r in rows] == [("B", 2.0)]
    again = ST.idempotent_append(batch, store.unionByName(new.select(*store.columns)))
    assert again.count() == 0
    stats = ST.write_stats(batch, store, batch_size=2).orderBy("batch_no").collect()
    assert [(r.received, r.stored, r.conflicts, r.is_last) for r in stats] == [(2, 1, 1, False), (2, 0, 2, True)]


def test_decode_events_keeps_only_keyed_objects(spark):
    # Made-up payloads for the test: broken JSON, an array, an object without
    # device, and an object with both keys and a null event type.
    payloads = ['{"device": "a", "event_type": ', '[{"device": "a", "event_type": "X"}]',
                '{"event_type": "X"}', '{"device": "a", "event_type": null, "window_end": 1594419200}']
    df = spark.createDataFrame([(i, 0, p) for i, p in enumerate(payloads)],
                               "msg_id BIGINT, received_at_ms BIGINT, payload STRING")
    rows = M.decode_events(df).collect()
    assert [(r.msg_id, r.device, r.event_type, r.window_end) for r in rows] == [(3, "a", None, 1594419200000)]


def test_decode_readings_partial_fields(spark):
    # Made-up payloads: mistyped fields become null one by one.
    payloads = ['{"ts": 1594419200.5, "device": "a", "seq": "12.0", "light": "TRUE", "temp": 21.5}',
                'null', '', '{"ts": 1594419200.5, "device": 7}']
    df = spark.createDataFrame([(i, 0, p) for i, p in enumerate(payloads)],
                               "msg_id BIGINT, received_at_ms BIGINT, payload STRING")
    rows = sorted(M.decode_readings(df).collect(), key=lambda r: r.msg_id)
    assert [r.msg_id for r in rows] == [0, 3]
    assert (rows[0].seq, rows[0].light, rows[0].temp, rows[0].device) == (None, None, 21.5, "a")
    assert rows[1].device is None


def test_encode_round_trip(spark, window_readings):
    enc = M.encode_messages(window_readings)
    back = M.decode_readings(enc.withColumnRenamed("arrival_id", "msg_id")).withColumnRenamed("msg_id", "arrival_id")
    cols = ["arrival_id", "ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp", "seq",
            "sent_at_ms"]
    assert sorted(back.select(*cols).collect()) == sorted(window_readings.select(*cols).collect())


def _windows(spark, counts):
    rows = []
    for d, n in counts.items():
        for i in range(n):
            rows.append((d, 20.0 + i, 21.0 + i, 19.0 + i, 50.0, 0.003, 0.004, 0.01, 3, i * 10000, i * 10000 + 10000))
    return spark.createDataFrame(rows, (
        "device STRING, avg_temp DOUBLE, max_temp DOUBLE, min_temp DOUBLE, avg_humidity DOUBLE, avg_co DOUBLE, "
        "avg_lpg DOUBLE, avg_smoke DOUBLE, sample_count BIGINT, window_start BIGINT, window_end BIGINT"))


def test_training_samples_and_split(spark):
    w = _windows(spark, {"a": 4, "b": 5, "c": 10})
    samples = FT.training_samples(w, ["a", "b", "c"], 4, rows_per_block=3)
    counts = {r.device: r["count"] for r in samples.groupBy("device").count().collect()}
    assert counts == {"b": 1, "c": 6}
    first_c = samples.filter("device = 'c'").orderBy("target_start").first()
    assert (first_c.t0, first_c.t3, first_c.label, first_c.dev_2) == (20.0, 23.0, 24.0, 1.0)
    split_in = _windows(spark, {"p": 1, "q": 10, "r": 20, "s": 90}).withColumnRenamed("window_start", "target_start")
    got = FT.chrono_split(split_in, 0.70, 0.15, rows_per_block=7).groupBy("device", "split").count().collect()
    table = {(r.device, r.split): r["count"] for r in got}
    for d, (tr, va, te) in {"p": (0, 0, 1), "q": (7, 1, 2), "r": (14, 3, 3), "s": (62, 14, 14)}.items():
        assert (table.get((d, "train"), 0), table.get((d, "validation"), 0), table.get((d, "test"), 0)) == (tr, va, te)


def test_asof_history_ties(spark):
    def ev(msg_id, etype, end):
        return (msg_id, 0, "d", etype, float(end), None, None, None, None, None, None, None, None, end * 1000,
                None, None, None)

    ddl = ("msg_id BIGINT, received_at_ms BIGINT, device STRING, event_type STRING, avg_temp DOUBLE, "
           "max_temp DOUBLE, min_temp DOUBLE, avg_humidity DOUBLE, avg_co DOUBLE, avg_lpg DOUBLE, "
           "avg_smoke DOUBLE, sample_count BIGINT, window_start BIGINT, window_end BIGINT, co DOUBLE, "
           "temp DOUBLE, ts DOUBLE")
    rows = [ev(i, "WINDOW_METRICS", e) for i, e in enumerate([10, 20, 30, 40, 60], start=1)]
    rows += [ev(10 + i, "HEAT_DRYING", e) for i, e in enumerate([39, 40, 59, 60])]
    rows += [(20, 0, None, "HIGH_CO", None, None, None, None, None, None, None, None, None, None, 0.02, 20.0, 50.0)]
    for rpb in (1_000_000, 2):
        got = {r.msg_id: ([h.avg_temp for h in r.history], r.history_ready)
               for r in FT.asof_history(spark.createDataFrame(rows, ddl), 4, rpb).collect()}
        assert got[10] == ([10.0, 20.0, 30.0], False)
        assert got[11] == ([10.0, 20.0, 30.0, 40.0], True)
        assert got[12] == ([10.0, 20.0, 30.0, 40.0], True)
        assert got[13] == ([20.0, 30.0, 40.0, 60.0], True)
        assert got[20] == ([], False)


def test_normalize_time_and_delta(spark):
    df = spark.createDataFrame([(1, 1594419200.5, 1594419200499, 25.0, 25.5), (2, None, None, 25.0, 25.03125),
                                (3, 1594419200.0, None, 25.0, 24.5), (4, 1.0, None, None, 1.0)],
                               "alert_id BIGINT, ts DOUBLE, window_end BIGINT, actual_avg_temp DOUBLE, "
                               "forecast_next_avg_temp DOUBLE")
    got = {r.alert_id: (r.ts_bucket_ms, r.end_bucket_ms, r.clock) for r in RP.normalize_time(df).collect()}
    assert got[1] == (1594419201000, 1594419200000, "22:13:21")
    assert got[2] == (None, None, None)
    deltas = {r.alert_id: (r.direction, r.label) for r in RP.forecast_delta(df).collect()}
    assert deltas == {1: ("up", "+0.5°C"), 2: ("flat", "+0.0°C"), 3: ("down", "-0.5°C")}


def test_lag_feature_vector(spark):
    hist = [(25.1, 42.0, 0.0060, 26.0), (25.6, 41.5, 0.0064, 26.4), (25.9, 41.1, 0.0068, 26.9),
            (26.1, 41.2, 0.0071, 27.4)]
    df = spark.createDataFrame([(1, "b", hist), (2, "b-27", hist), (3, "b", hist[:3]), (4, "zz", hist)],
                               "request_id BIGINT, device STRING, history ARRAY<STRUCT<avg_temp: DOUBLE, "
                               "avg_humidity: DOUBLE, avg_co: DOUBLE, max_temp: DOUBLE>>")
    got = {r.request_id: r for r in FT.lag_features(df, ["a", "b", "c"], 4).collect()}
    assert set(got) == {1, 2, 4}
    r = got[1]
    assert (r.t0, r.t3, r.max_temp_last, r.temp_trend) == (25.1, 26.1, 27.4, pytest.approx(1.0))
    assert math.isclose(r.temp_mean, 25.675) and math.isclose(r.temp_std, 0.376663, abs_tol=1e-6)
    assert (r.dev_0, r.dev_1, r.dev_2) == (0.0, 1.0, 0.0)
    assert tuple(got[2])[1:] == tuple(r)[1:]
    assert (got[4].dev_0, got[4].dev_1, got[4].dev_2) == (0.0, 0.0, 0.0)


@pytest.mark.parametrize("rows_per_block", [1_000_000, 1])
def test_silence_gaps(spark, rows_per_block):
    rows = [
        (1, ts(0), "d", 0.0, 50.0, True, 0.0, False, 0.0, 20.0, 1, None, None),
        (2, ts(40), "d", 0.0, 50.0, True, 0.0, False, 0.0, 20.0, 2, None, None),
        # A repeated delivery of t = 40 arriving later: a step of zero.
        (7, ts(40), "d", 0.0, 50.0, True, 0.0, False, 0.0, 21.0, 2, None, None),
        # Arrives out of order but sorts by event time.
        (9, ts(20), "d", None, None, None, None, None, None, None, None, None, None),
        (3, ts(70), "d", 0.0, 50.0, True, 0.0, False, 0.0, 20.0, 3, None, None),
        # Exactly the limit is not a silence.
        (4, ts(100), "d", 0.0, 50.0, True, 0.0, False, 0.0, 20.0, 4, None, None),
        (5, ts(5), "e", 0.0, 50.0, True, 0.0, False, 0.0, 20.0, 1, None, None),
    ]
    out = {r.device: r for r in Q.silence_gaps(spark.createDataFrame(rows, READING_DDL), 30.0, rows_per_block).collect()}
    d = out["d"]
    assert (d.readings, d.silences) == (6, 0)
    assert d.longest_step_s == 30.0 and d.silent_s == 0.0
    e = out["e"]
    assert (e.readings, e.silences, e.longest_step_s, e.silent_s) == (1, 0, None, 0.0)
    wide = {r.device: r for r in Q.silence_gaps(spark.createDataFrame(rows, READING_DDL), 25.0, rows_per_block).collect()}
    assert (wide["d"].silences, wide["d"].silent_s) == (2, 60.0)


def test_conflicting_copies(spark):
    rows = [
        (1, ts(0), "d", 0.01, 50.0, True, 0.1, False, 0.2, 20.0, 1, None, None),
        # Same key, same values: a plain repeat.
        (5, ts(0), "d", 0.01, 50.0, True, 0.1, False, 0.2, 20.0, 1, None, None),
        # Same key, another temperature: dropped although it differs.
        (6, ts(0), "d", 0.01, 50.0, True, 0.1, False, 0.2, 21.0, 1, None, None),
        # A key whose first copy has a null measure; the later copy equals it.
        (2, ts(1), "d", None, 50.0, True, 0.1, False, 0.2, 20.0, 2, None, None),
        (8, ts(1), "d", None, 50.0, True, 0.1, False, 0.2, 20.0, 2, None, None),
        # The later copy fills the null: it differs from the stored copy.
        (3, ts(2), "d", 0.01, None, True, 0.1, False, 0.2, 20.0, 3, None, None),
        (9, ts(2), "d", 0.01, 50.0, True, 0.1, False, 0.2, 20.0, 3, None, None),
        # The first arrival wins even when it comes later in the table.
        (12, ts(3), "d", 0.01, 50.0, True, 0.1, False, 0.2, 30.0, 4, None, None),
        (4, ts(3), "d", 0.01, 50.0, True, 0.1, False, 0.2, 31.0, 4, None, None),
        (11, ts(3), "d", 0.01, 50.0, True, 0.1, False, 0.2, 31.0, 4, None, None),
        (10, ts(0), "e", 0.01, 50.0, True, 0.1, False, 0.2, 20.0, 1, None, None),
    ]
    out = {r.device: r for r in Q.conflicting_copies(spark.createDataFrame(rows, READING_DDL)).collect()}
    d = out["d"]
    assert (d.delivered, d.keys, d.repeated_keys, d.extra_copies) == (10, 4, 4, 6)
    assert (d.conflicting_keys, d.conflicting_copies) == (3, 3)
    e = out["e"]
    assert (e.delivered, e.keys, e.repeated_keys, e.extra_copies, e.conflicting_keys, e.conflicting_copies) == (
        1, 1, 0, 0, 0, 0)


def test_event_emit_delay_and_alert_outcomes(spark):
    events = spark.createDataFrame(
        [
            (1, 100_000 + 2_500, "WINDOW_METRICS", 90_000, 100_000, None),
            (2, 100_000 + 12_000, "WINDOW_METRICS", 90_000, 100_000, None),
            (3, 50_700, "HIGH_CO", None, None, 50.2),
            (4, 60_000, None, None, None, None),
        ],
        "msg_id BIGINT, received_at_ms BIGINT, event_type STRING, window_start BIGINT, window_end BIGINT, ts DOUBLE",
    )
    out = {r.event_type: r for r in RP.event_emit_delay(events, 10.0).collect()}
    assert (out["WINDOW_METRICS"].events, out["WINDOW_METRICS"].mean_delay_ms) == (2, 7250.0)
    assert (out["WINDOW_METRICS"].max_delay_ms, out["WINDOW_METRICS"].over_window) == (12_000, 1)
    assert (out["HIGH_CO"].events, out["HIGH_CO"].max_delay_ms) == (1, 500)
    # An event with neither a window nor a reading time has no delay.
    assert None not in out
    alerts = spark.createDataFrame(
        [
            ("HIGH_CO", True, "x | model=next 25.0°C | pre-emptive"),
            ("HIGH_CO", False, "x | model=unavailable (buffer not full yet)"),
            ("HIGH_CO", False, "x | model=unavailable (prediction unavailable)"),
            (None, None, "x | model=unavailable (buffer not full yet)"),
        ],
        "event_type STRING, forecast_available BOOLEAN, message STRING",
    )
    rows = {(r.event_type, r.is_total): r for r in RP.alert_outcomes(alerts).collect()}
    co = rows[("HIGH_CO", False)]
    assert (co.alerts, co.with_forecast, co.buffer_not_full, co.unavailable) == (3, 1, 1, 1)
    assert rows[(None, False)].buffer_not_full == 1
    total = rows[(None, True)]
    assert (total.alerts, total.with_forecast, total.buffer_not_full, total.unavailable) == (4, 1, 2, 1)
    assert total.forecast_share == 0.25


@pytest.mark.parametrize("rows_per_block", [1_000_000, 3])
def test_exact_quantiles_against_numpy(spark, rows_per_block):
    import numpy as np

    rng = np.random.default_rng(7)
    rows = [("a", float(v)) for v in rng.integers(0, 5, 40)]  # many ties
    rows += [("b", float(v)) for v in rng.normal(20.0, 3.0, 25)]
    rows += [("c", 4.5), ("c", None)]  # one value and a null
    qs = [0.0, 0.25, 0.5, 0.95, 1.0]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r.g: r for r in Q.exact_quantiles(df, ["g"], "v", qs, rows_per_block).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for i, q in enumerate(qs):
            assert math.isclose(got[g][f"q_{i}"], float(np.percentile(vals, q * 100)), rel_tol=1e-12, abs_tol=1e-12)


def test_window_rule_hit_rate(spark, window_readings):
    rollups = W.rollup_tumbling(window_readings, 10)
    # A window whose readings all lack a temperature has no mean and fires nothing.
    no_mean = rollups.limit(1).withColumn("avg_temp", F.lit(None).cast("double")).withColumn("device", F.lit("e"))
    rows = {(r.device, r.is_total): r for r in R.window_rule_hit_rate(rollups.unionByName(no_mean)).collect()}
    # Means 25.0 (not above 25), 29.0 at 39 % (both rules) and 30.0 at 40 % (sustained only).
    d = rows[("d", False)]
    assert (d.windows, d.sustained_high_temp, d.heat_drying) == (3, 2, 1)
    assert rows[("e", False)].sustained_high_temp == 0
    total = rows[(None, True)]
    assert (total.windows, total.sustained_high_temp, total.heat_drying, total.heat_drying_share) == (4, 2, 1, 0.25)
