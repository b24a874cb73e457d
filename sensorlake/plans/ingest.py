"""Loading jobs: replay CSV, JSON telemetry and events, and the reading store."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.devices import base_device
from ..functions.numeric import seconds_to_timestamp
from ..operators import sequence as S
from ..schemas import READING_COLUMNS
from ..session import new_run_dir
from ..sources import csv_lines as C
from ..sources import messages as M
from ..sources import store as ST
from ..sources.tables import read_table

CSV_READING_COLUMNS = ["line_id", "ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp"]


def parsed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.csv_readings(read_table(spark, data_dir, "csv_lines"))


def csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings parsed from the replay CSV lines."""
    return parsed_csv(spark, data_dir).select(*CSV_READING_COLUMNS)


# DuckDB text: the replay CSV lines parsed into typed readings.
_CSV_PARSED = """
    SELECT line_id, file_name, line_no,
           TRY_CAST(replace(f[1], '"', '') AS DOUBLE) AS ts,
           replace(f[2], '"', '') AS device,
           TRY_CAST(replace(f[3], '"', '') AS DOUBLE) AS co,
           TRY_CAST(replace(f[4], '"', '') AS DOUBLE) AS humidity,
           replace(f[5], '"', '') = 'true' AS light,
           TRY_CAST(replace(f[6], '"', '') AS DOUBLE) AS lpg,
           replace(f[7], '"', '') = 'true' AS motion,
           TRY_CAST(replace(f[8], '"', '') AS DOUBLE) AS smoke,
           TRY_CAST(replace(f[9], '"', '') AS DOUBLE) AS temp
    FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines)
    WHERE len(f) >= 9 AND trim(line) <> '' AND replace(f[1], '"', '') <> 'ts'
"""

CSV_READINGS_SQL = f"""
    SELECT line_id, ts, device, co, humidity, light, lpg, motion, smoke, temp FROM ({_CSV_PARSED})
"""


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings decoded from the JSON telemetry payloads."""
    return M.decode_readings(read_table(spark, data_dir, "sensor_messages"))


def _json_num(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
            f"THEN (j->>'$.{field}')::DOUBLE END")


def _json_int(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('UBIGINT', 'BIGINT') "
            f"THEN (j->>'$.{field}')::BIGINT END")


def _json_bool(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'BOOLEAN' THEN (j->>'$.{field}')::BOOLEAN END"


def _json_str(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN j->>'$.{field}' END"


DECODED_READINGS = f"""
    SELECT msg_id,
           CASE WHEN json_type(j, '$.ts') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN make_timestamp(round((j->>'$.ts')::DOUBLE * 1e6)::BIGINT) AT TIME ZONE 'UTC' END AS ts,
           {_json_str('device')} AS device, {_json_num('co')} AS co, {_json_num('humidity')} AS humidity,
           {_json_bool('light')} AS light, {_json_num('lpg')} AS lpg, {_json_bool('motion')} AS motion,
           {_json_num('smoke')} AS smoke, {_json_num('temp')} AS temp, {_json_int('seq')} AS seq,
           {_json_int('sent_at_ms')} AS sent_at_ms, received_at_ms
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM sensor_messages)
    WHERE json_type(j) = 'OBJECT'
"""

DECODED_READINGS_SQL = DECODED_READINGS


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-engine events decoded from the JSON event payloads."""
    return M.decode_events(read_table(spark, data_dir, "event_messages"))


def _json_ms(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN "
            f"floor(CASE WHEN (j->>'$.{field}')::DOUBLE < 1e12 THEN (j->>'$.{field}')::DOUBLE * 1000 "
            f"ELSE (j->>'$.{field}')::DOUBLE END + 0.5)::BIGINT END")


# DuckDB text: decoded rule-engine events.
DECODED_EVENTS = f"""
    SELECT msg_id, received_at_ms, {_json_str('device')} AS device, {_json_str('event_type')} AS event_type,
           {_json_num('avg_temp')} AS avg_temp, {_json_num('max_temp')} AS max_temp,
           {_json_num('min_temp')} AS min_temp, {_json_num('avg_humidity')} AS avg_humidity,
           {_json_num('avg_co')} AS avg_co, {_json_num('avg_lpg')} AS avg_lpg,
           {_json_num('avg_smoke')} AS avg_smoke, {_json_int('sample_count')} AS sample_count,
           {_json_ms('window_start')} AS window_start, {_json_ms('window_end')} AS window_end,
           {_json_num('co')} AS co, {_json_num('temp')} AS temp, {_json_num('ts')} AS ts
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM event_messages)
    WHERE json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'device')
      AND list_contains(json_keys(j), 'event_type')
"""

DECODED_EVENTS_SQL = DECODED_EVENTS


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as its JSON telemetry payload.  The payloads are written
    as JSON lines, one telemetry object each."""
    messages = M.encode_messages(read_table(spark, data_dir, "readings"))
    messages.select("payload").write.text(os.path.join(new_run_dir(spark, "encode_messages"), "telemetry"))
    return messages


def idempotent_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings to the store first-wins by (ts, device) and return
    the rows this load appended.  The store is ``stored_readings`` plus a
    date-partitioned folder that receives the new rows."""
    readings = read_table(spark, data_dir, "readings")
    stored = read_table(spark, data_dir, "stored_readings")
    new_rows = ST.idempotent_append(readings, stored, ["arrival_id"])
    store_path = os.path.join(new_run_dir(spark, "idempotent_append"), "store")
    ST.append_to_store(new_rows, store_path)
    return ST.read_store(spark, store_path).select(*READING_COLUMNS)


IDEMPOTENT_APPEND_SQL = """
    WITH w AS (
        SELECT *, row_number() OVER (PARTITION BY ts, device ORDER BY arrival_id) AS rn
        FROM readings WHERE ts IS NOT NULL AND device IS NOT NULL
    )
    SELECT ts, device, co, humidity, light, lpg, motion, smoke, temp, seq, sent_at_ms
    FROM w
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_readings s WHERE s.ts = w.ts AND s.device = w.device)
"""

# Range read parameters of the registered job: the first known base device
# over the first six hours of the data span, at most 1000 rows.
RANGE_START = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
RANGE_END = dt.datetime(2026, 3, 2, 6, 0, tzinfo=dt.timezone.utc)
RANGE_LIMIT = 1000


def range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored readings of the first known base device in a time range."""
    profiles = read_table(spark, data_dir, "device_profiles")
    # The profile lookup is a fixed table of a few rows.
    device = profiles.agg(F.min("base_device")).first()[0]
    return ST.range_scan(read_table(spark, data_dir, "stored_readings"), device, RANGE_START, RANGE_END,
                         RANGE_LIMIT)


RANGE_SCAN_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY ts DESC) AS INTEGER) AS rank,
           ts, device, co, humidity, light, lpg, motion, smoke, temp, seq, sent_at_ms
    FROM stored_readings
    WHERE device = (SELECT min(base_device) FROM device_profiles)
      AND ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-02 06:00:00+00'
    ORDER BY ts DESC LIMIT 1000
"""


def write_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received, stored and conflicting rows per load batch of 500 readings."""
    return ST.write_stats(read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "stored_readings"),
                          500)


WRITE_STATS_SQL = """
    WITH n AS (SELECT *, (row_number() OVER (ORDER BY arrival_id) - 1) // 500 + 1 AS batch_no FROM readings),
    rec AS (SELECT batch_no, count(*) AS received FROM n GROUP BY batch_no),
    firsts AS (
        SELECT ts, device, min(batch_no) AS batch_no FROM n
        WHERE ts IS NOT NULL AND device IS NOT NULL GROUP BY ts, device
    ),
    st AS (
        SELECT batch_no, count(*) AS stored FROM firsts f
        WHERE NOT EXISTS (SELECT 1 FROM stored_readings s WHERE s.ts = f.ts AND s.device = f.device)
        GROUP BY batch_no
    )
    SELECT r.batch_no, r.received, coalesce(st.stored, 0) AS stored,
           r.received - coalesce(st.stored, 0) AS conflicts,
           r.batch_no = (SELECT max(batch_no) FROM rec) AS is_last
    FROM rec r LEFT JOIN st ON r.batch_no = st.batch_no
"""


def stamp_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence numbers per device for replayed CSV readings, in time order."""
    return S.stamp_sequence(csv_readings(spark, data_dir), ["ts", "line_id"]).select("line_id", "device", "ts", "seq")


STAMP_SEQUENCE_SQL = f"""
    SELECT line_id, device, ts, row_number() OVER (PARTITION BY device ORDER BY ts, line_id) AS seq
    FROM ({_CSV_PARSED}) WHERE ts IS NOT NULL
"""


def known_device_readings(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Readings whose base device is a known profile.  The profile lookup is a
    fixed table of a few rows, so it is broadcast."""
    known = profiles.select(F.col("base_device").alias("_base"))
    return readings.join(F.broadcast(known), base_device("device") == F.col("_base"), "left_semi")


def head_sample(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The first ``n`` replay readings of each device with a known base, by line."""
    from ..operators.scans import add_blocks, block_row_number, drop_blocks

    readings = known_device_readings(csv_readings(spark, data_dir), read_table(spark, data_dir, "device_profiles"))
    d = add_blocks(readings, ["device"], F.col("line_id"))
    d = drop_blocks(block_row_number(d, ["device"], [F.col("line_id")], "position"))
    return d.filter(F.col("position") <= F.lit(n)).select("line_id", "device", "position", "ts", "temp")


HEAD_SAMPLE_SQL = f"""
    SELECT line_id, device, position, ts, temp FROM (
        SELECT *, row_number() OVER (PARTITION BY device ORDER BY line_id) AS position
        FROM ({_CSV_PARSED})
        WHERE regexp_replace(device, '-[0-9]+$', '') IN (SELECT base_device FROM device_profiles)
    ) WHERE position <= 10000
"""

CLEAN_COLUMNS = ["line_id", "ts", "device", "co", "humidity", "lpg", "smoke", "temp"]


def clean_readings_frame(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Readings of known base devices without temperature dropouts (temp
    exactly 0.0) and without a missing time or temperature."""
    return known_device_readings(readings, profiles).filter(
        F.col("ts").isNotNull() & F.col("temp").isNotNull() & (F.col("temp") != F.lit(0.0))
    ).select(*CLEAN_COLUMNS)


def clean_reading_counts(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows per cleaning outcome: unknown_device, dropout, missing_value, kept."""
    known = profiles.select(F.col("base_device").alias("_base"), F.lit(True).alias("_known"))
    flagged = readings.join(F.broadcast(known), base_device("device") == F.col("_base"), "left")
    outcome = (
        F.when(F.col("_known").isNull(), F.lit("unknown_device"))
        .when(F.col("ts").isNull() | F.col("temp").isNull(), F.lit("missing_value"))
        .when(F.col("temp") == F.lit(0.0), F.lit("dropout"))
        .otherwise(F.lit("kept"))
    )
    return flagged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings kept for training: known base devices, no dropouts.  The
    numbers of rows kept and left out are written to the run's folder."""
    readings, profiles = csv_readings(spark, data_dir), read_table(spark, data_dir, "device_profiles")
    clean_reading_counts(readings, profiles).write.mode("overwrite").parquet(os.path.join(new_run_dir(spark, "clean_readings"), "counts"))
    return clean_readings_frame(readings, profiles)


CLEAN_READINGS_SQL = f"""
    SELECT line_id, ts, device, co, humidity, lpg, smoke, temp FROM ({_CSV_PARSED})
    WHERE regexp_replace(device, '-[0-9]+$', '') IN (SELECT base_device FROM device_profiles)
      AND ts IS NOT NULL AND temp IS NOT NULL AND temp <> 0.0
"""


def readings_ingest_store(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the telemetry messages into the store and return the appended rows.

    Payloads that are not JSON objects, or lack a time or device, go to a
    quarantine table.  The sequence and latency audit runs over every decoded
    delivery before deduplication.  The messages are then read as a stream
    and stored through the checkpointed first-wins store: the earliest
    arrival (``received_at_ms``, ``msg_id``) of each new key is appended to
    the date-partitioned store, with write statistics per micro-batch, and a
    stopped load resumes from its checkpoint without duplicates.  Called again
    with the same ``folder``, the job appends only what is new."""
    from ..operators import quality as Q
    from ..streaming import common as SC
    from ..streaming import ingest as SI

    run = folder or new_run_dir(spark, "readings_ingest_store")
    messages = read_table(spark, data_dir, "sensor_messages")
    stored = read_table(spark, data_dir, "stored_readings")
    decoded = M.decode_readings(messages)
    M.rejected_messages(messages).write.mode("overwrite").parquet(os.path.join(run, "quarantine"))
    S.seq_integrity(S.seq_classify(decoded, ["received_at_ms", "msg_id"], id_col="msg_id")) \
        .write.mode("overwrite").parquet(os.path.join(run, "sequence_audit"))
    Q.transport_latency(decoded).write.mode("overwrite").parquet(os.path.join(run, "latency_audit"))

    stream = M.decode_readings(SC.table_stream(spark, data_dir, "sensor_messages")).filter(M.has_key())
    store_path, stats = os.path.join(run, "store"), os.path.join(run, "write_stats")
    SI.stream_store(stream, stored, store_path, stats, os.path.join(run, "checkpoint"),
                    ["received_at_ms", "msg_id"])
    return SI.read_stream_store(spark, store_path, stats).select(*READING_COLUMNS)


READINGS_INGEST_STORE_SQL = f"""
    WITH d AS ({DECODED_READINGS}),
    w AS (
        SELECT *, row_number() OVER (PARTITION BY ts, device ORDER BY received_at_ms, msg_id) AS rn
        FROM d WHERE ts IS NOT NULL AND device IS NOT NULL AND device <> ''
    )
    SELECT ts, device, co, humidity, light, lpg, motion, smoke, temp, seq, sent_at_ms FROM w
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_readings s WHERE s.ts = w.ts AND s.device = w.device)
"""


def backfill_rows(readings: DataFrame) -> DataFrame:
    """Parsed replay readings as store rows: storable ones only (finite time,
    non-empty device), numbered per device by (ts, file_name, line_no)."""
    ok = readings.filter(
        seconds_to_timestamp(F.col("ts")).isNotNull() & F.col("device").isNotNull() & (F.col("device") != F.lit(""))
    )
    numbered = S.stamp_sequence(ok, ["ts", "file_name", "line_no"])
    return numbered.select(
        seconds_to_timestamp(F.col("ts")).alias("ts"), "device", "co", "humidity", "light", "lpg", "motion",
        "smoke", "temp", "seq", F.lit(None).cast("long").alias("sent_at_ms"), "file_name", "line_no",
    )


def csv_backfill_store(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Backfill the store from the replay CSV lines and return the appended rows.

    Rejected lines (no time or device) are counted into a table beside the
    store.  Appending is first-wins by (ts, device) in file and line order, so
    repeated lines store once.  Called again with the same ``folder``, the job
    appends only what is new, and replaces a load that broke off."""
    from ..streaming import ingest as SI

    run = folder or new_run_dir(spark, "csv_backfill_store")
    lines = read_table(spark, data_dir, "csv_lines")
    parsed = C.csv_readings(lines)
    rejected = parsed.filter(
        seconds_to_timestamp(F.col("ts")).isNull() | F.col("device").isNull() | (F.col("device") == F.lit(""))
    )
    (C.rejected_line_counts(lines).unionByName(
        rejected.agg(F.lit("rejected").alias("outcome"), F.count(F.lit(1)).alias("lines")))
     .write.mode("overwrite").parquet(os.path.join(run, "line_counts")))
    rows = backfill_rows(parsed)
    store_path, stats = os.path.join(run, "store"), os.path.join(run, "write_stats")
    load = SI.finished_loads(spark, stats).count()
    SI.store_batch(spark, rows, load, read_table(spark, data_dir, "stored_readings"), store_path, stats, ["file_name", "line_no"])
    return SI.read_stream_store(spark, store_path, stats).select(*READING_COLUMNS)


CSV_BACKFILL_STORE_SQL = f"""
    WITH p AS (
        SELECT * FROM ({_CSV_PARSED})
        WHERE ts IS NOT NULL AND abs(ts) < 1e13 AND device IS NOT NULL AND device <> ''
    ), n AS (
        SELECT *, row_number() OVER (PARTITION BY device ORDER BY ts, file_name, line_no) AS seq,
               make_timestamp(round(ts * 1e6)::BIGINT) AT TIME ZONE 'UTC' AS tstamp
        FROM p
    ), w AS (
        SELECT *, row_number() OVER (PARTITION BY tstamp, device ORDER BY file_name, line_no) AS rn FROM n
    )
    SELECT tstamp AS ts, device, co, humidity, light, lpg, motion, smoke, temp, seq,
           NULL::BIGINT AS sent_at_ms
    FROM w
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_readings s WHERE s.ts = w.tstamp AND s.device = w.device)
"""
