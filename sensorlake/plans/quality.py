"""Audit, profile and device jobs over the ``readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.devices import base_device, device_list, one_hot_columns
from ..operators import quality as Q
from ..operators import sequence as S
from ..operators.repair import interpolate_dropouts
from ..sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def seq_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence class of every delivered reading, per device in arrival order."""
    return S.seq_classify(_readings(spark, data_dir), ["arrival_id"])


_SEQ_CLASSIFIED = """
    SELECT arrival_id, device, seq,
           CASE WHEN p IS NULL THEN 'first' WHEN seq = p + 1 THEN 'in_order' WHEN seq > p + 1 THEN 'gap'
                WHEN seq = p THEN 'duplicate' ELSE 'out_of_order' END AS class,
           CASE WHEN p IS NOT NULL AND seq > p + 1 THEN seq - p - 1 ELSE 0 END AS missing
    FROM (
        SELECT arrival_id, device, seq,
               max(seq) OVER (PARTITION BY device ORDER BY arrival_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
        FROM readings WHERE seq IS NOT NULL
    )
"""

SEQ_CLASSIFY_SQL = _SEQ_CLASSIFIED


def seq_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of sequence loss, duplicates and reordering over all deliveries."""
    return S.seq_integrity(S.seq_classify(_readings(spark, data_dir), ["arrival_id"]))


SEQ_INTEGRITY_SQL = f"""
    SELECT count(DISTINCT device) AS devices, count(*) AS received,
           coalesce(sum(missing), 0)::BIGINT AS missing,
           count(*) FILTER (WHERE class = 'gap') AS gaps,
           count(*) FILTER (WHERE class = 'duplicate') AS duplicates,
           count(*) FILTER (WHERE class = 'out_of_order') AS out_of_order
    FROM ({_SEQ_CLASSIFIED})
"""


def seq_integrity_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence loss, duplicate and reorder counts per device."""
    return S.seq_integrity_by_device(S.seq_classify(_readings(spark, data_dir), ["arrival_id"]))


SEQ_INTEGRITY_BY_DEVICE_SQL = f"""
    SELECT device, count(*) AS received, coalesce(sum(missing), 0)::BIGINT AS missing,
           count(*) FILTER (WHERE class = 'gap') AS gaps,
           count(*) FILTER (WHERE class = 'duplicate') AS duplicates,
           count(*) FILTER (WHERE class = 'out_of_order') AS out_of_order
    FROM ({_SEQ_CLASSIFIED}) GROUP BY device
"""


def transport_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send-to-receive latency over every delivery, before deduplication."""
    return Q.transport_latency(_readings(spark, data_dir))


TRANSPORT_LATENCY_SQL = """
    SELECT count(*) AS count, coalesce(floor(avg(l) * 100 + 0.5) / 100, 0.0) AS mean_ms,
           coalesce(greatest(max(l), 0), 0)::BIGINT AS max_ms
    FROM (SELECT received_at_ms - sent_at_ms AS l FROM readings
          WHERE sent_at_ms IS NOT NULL AND received_at_ms IS NOT NULL)
"""


def dropout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature dropouts and missing temperatures per device."""
    return Q.dropout_report(_readings(spark, data_dir))


DROPOUT_REPORT_SQL = """
    SELECT device, count(*) AS readings, count(*) FILTER (WHERE temp = 0.0) AS dropouts,
           count(*) FILTER (WHERE temp IS NULL) AS null_temp,
           (count(*) FILTER (WHERE temp = 0.0)) / count(*) AS dropout_share
    FROM readings GROUP BY device
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings received more than 10 s after their event time, per device."""
    return Q.late_arrival_report(_readings(spark, data_dir), 10_000)


LATE_ARRIVAL_REPORT_SQL = """
    SELECT device, count(*) AS readings, count(*) FILTER (WHERE l > 10000) AS late, max(l) AS max_lateness_ms
    FROM (SELECT device, received_at_ms - epoch_us(ts) // 1000 AS l FROM readings) GROUP BY device
"""


def device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading and live or silent status of every reporting device."""
    return Q.device_status(_readings(spark, data_dir), 60.0)


DEVICE_STATUS_SQL = """
    WITH r AS (
        SELECT *, row_number() OVER (PARTITION BY device ORDER BY ts DESC, arrival_id DESC) AS rn,
               count(*) OVER (PARTITION BY device) AS readings
        FROM readings
    )
    SELECT device, ts AS last_ts, temp AS last_temp, humidity AS last_humidity, co AS last_co, readings,
           CASE WHEN epoch_us(ts) >= epoch_us((SELECT max(ts) FROM readings)) - 60000000
                THEN 'live' ELSE 'silent' END AS status
    FROM r WHERE rn = 1
"""


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean, exact median and 95th percentile of each measure, per
    device and overall."""
    return Q.sensor_profile(_readings(spark, data_dir))


_MEASURES_LONG = """
    SELECT device, 'temp' AS measure, temp AS value FROM readings
    UNION ALL SELECT device, 'humidity', humidity FROM readings
    UNION ALL SELECT device, 'co', co FROM readings
    UNION ALL SELECT device, 'lpg', lpg FROM readings
    UNION ALL SELECT device, 'smoke', smoke FROM readings
"""

SENSOR_PROFILE_SQL = f"""
    WITH l AS ({_MEASURES_LONG})
    SELECT device, false AS is_overall, measure, count(value) AS n, min(value) AS min, max(value) AS max,
           avg(value) AS mean, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.95) AS p95
    FROM l GROUP BY device, measure
    UNION ALL
    SELECT NULL, true, measure, count(value), min(value), max(value), avg(value),
           quantile_cont(value, 0.5), quantile_cont(value, 0.95)
    FROM l GROUP BY measure
"""


def sensor_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measure profile with sketch-based median and 95th percentile."""
    return Q.sensor_profile_approx(_readings(spark, data_dir))


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO threshold candidates at per-device quantiles and their fire shares."""
    return Q.threshold_calibration(_readings(spark, data_dir), "co", [0.5, 0.9, 0.95, 0.99])


THRESHOLD_CALIBRATION_SQL = """
    WITH v AS (SELECT device, co AS value FROM readings WHERE co IS NOT NULL),
    c AS (
        SELECT device, 0.5 AS quantile, quantile_cont(value, 0.5) AS candidate FROM v GROUP BY device
        UNION ALL SELECT device, 0.9, quantile_cont(value, 0.9) FROM v GROUP BY device
        UNION ALL SELECT device, 0.95, quantile_cont(value, 0.95) FROM v GROUP BY device
        UNION ALL SELECT device, 0.99, quantile_cont(value, 0.99) FROM v GROUP BY device
    )
    SELECT device, quantile::DOUBLE AS quantile, candidate,
           (SELECT count(*) FROM v WHERE v.value > c.candidate) / (SELECT count(*) FROM v) AS fire_share
    FROM c
"""

GENERIC_LABEL = "Sensor"
GENERIC_HINT = "environmental sensor array"


def device_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and hint of every reporting device from its base profile."""
    devices = _readings(spark, data_dir).select("device").distinct()
    profiles = read_table(spark, data_dir, "device_profiles")
    # The profile lookup is a fixed table of a few rows.
    return devices.withColumn("base_device", base_device("device")).join(
        F.broadcast(profiles.select("base_device", "label", "hint")), "base_device", "left"
    ).select(
        "device", "base_device",
        F.coalesce("label", F.lit(GENERIC_LABEL)).alias("label"),
        F.coalesce("hint", F.lit(GENERIC_HINT)).alias("hint"),
    )


DEVICE_LABELS_SQL = """
    SELECT d.device, d.base_device, coalesce(p.label, 'Sensor') AS label,
           coalesce(p.hint, 'environmental sensor array') AS hint
    FROM (SELECT DISTINCT device, regexp_replace(device, '-[0-9]+$', '') AS base_device FROM readings) d
    LEFT JOIN device_profiles p ON p.base_device = d.base_device
"""


def device_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base device and one-hot code of every reporting device."""
    devices = _readings(spark, data_dir).select("device").distinct()
    known = device_list(read_table(spark, data_dir, "device_profiles"))
    base = base_device("device")
    return devices.select("device", base.alias("base_device"), *one_hot_columns(base, known))


DEVICE_ONE_HOT_SQL = """
    WITH p AS (SELECT base_device, row_number() OVER (ORDER BY base_device) - 1 AS i FROM device_profiles),
    d AS (SELECT DISTINCT device, regexp_replace(device, '-[0-9]+$', '') AS base_device FROM readings)
    SELECT device, base_device,
           CASE WHEN base_device = (SELECT base_device FROM p WHERE i = 0) THEN 1.0 ELSE 0.0 END AS dev_0,
           CASE WHEN base_device = (SELECT base_device FROM p WHERE i = 1) THEN 1.0 ELSE 0.0 END AS dev_1,
           CASE WHEN base_device = (SELECT base_device FROM p WHERE i = 2) THEN 1.0 ELSE 0.0 END AS dev_2
    FROM d
"""


def silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than 30 s between each device's consecutive readings."""
    return Q.silence_gaps(_readings(spark, data_dir), 30.0)


SILENCE_GAPS_SQL = """
    WITH s AS (
        SELECT device, ts,
               epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY device ORDER BY ts, arrival_id) AS step
        FROM readings WHERE ts IS NOT NULL
    )
    SELECT device, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) FILTER (WHERE step > 30000000) AS silences,
           max(step) / 1e6 AS longest_step_s,
           coalesce(sum(step) FILTER (WHERE step > 30000000), 0) / 1e6 AS silent_s
    FROM s GROUP BY device
"""


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries per device and the copies the store drops although they differ."""
    return Q.conflicting_copies(_readings(spark, data_dir))


CONFLICTING_COPIES_SQL = """
    WITH r AS (
        SELECT *, row_number() OVER (PARTITION BY device, ts ORDER BY arrival_id) AS rn
        FROM readings WHERE ts IS NOT NULL
    ), x AS (
        SELECT r.device, r.ts,
               (r.co IS DISTINCT FROM f.co OR r.humidity IS DISTINCT FROM f.humidity
                OR r.light IS DISTINCT FROM f.light OR r.lpg IS DISTINCT FROM f.lpg
                OR r.motion IS DISTINCT FROM f.motion OR r.smoke IS DISTINCT FROM f.smoke
                OR r.temp IS DISTINCT FROM f.temp) AS differs
        FROM r JOIN (SELECT * FROM r WHERE rn = 1) f ON r.device = f.device AND r.ts = f.ts
    ), k AS (
        SELECT device, ts, count(*) AS copies, count(*) FILTER (WHERE differs) AS diff FROM x GROUP BY device, ts
    )
    SELECT device, sum(copies)::BIGINT AS delivered, count(*) AS keys,
           count(*) FILTER (WHERE copies > 1) AS repeated_keys, sum(copies - 1)::BIGINT AS extra_copies,
           count(*) FILTER (WHERE diff > 0) AS conflicting_keys, sum(diff)::BIGINT AS conflicting_copies
    FROM k GROUP BY device
"""


def dropout_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored temperatures, with dropouts and missing values interpolated over time."""
    return interpolate_dropouts(read_table(spark, data_dir, "stored_readings"))


DROPOUT_INTERPOLATION_SQL = """
    WITH r AS (
        SELECT ts, device, temp, epoch_us(ts) AS us, coalesce(temp <> 0.0 AND NOT isnan(temp), false) AS sound FROM stored_readings
    ), near AS (
        SELECT *, last_value(CASE WHEN sound THEN {'us': us, 'temp': temp} END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
               first_value(CASE WHEN sound THEN {'us': us, 'temp': temp} END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
        FROM r WINDOW w AS (PARTITION BY device ORDER BY us)
    )
    SELECT ts, device, CASE WHEN sound THEN temp ELSE a.temp + (b.temp - a.temp) * (us - a.us) / (b.us - a.us) END AS temp,
           NOT sound AND a IS NOT NULL AND b IS NOT NULL AS repaired
    FROM near
"""
