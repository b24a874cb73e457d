"""Ingest, store, audit and profile jobs against their DuckDB statements."""

import pytest

from helpers import assert_same_rows, duckdb_frame, sf_dir
from sensorlake.plans import ingest as I
from sensorlake.plans import quality as Q

CASES = [
    (I.csv_readings, I.CSV_READINGS_SQL),
    (I.decode_readings, I.DECODED_READINGS_SQL),
    (I.decode_events, I.DECODED_EVENTS_SQL),
    (I.idempotent_append, I.IDEMPOTENT_APPEND_SQL),
    (I.range_scan, I.RANGE_SCAN_SQL),
    (I.write_stats, I.WRITE_STATS_SQL),
    (I.stamp_sequence, I.STAMP_SEQUENCE_SQL),
    (I.head_sample, I.HEAD_SAMPLE_SQL),
    (I.clean_readings, I.CLEAN_READINGS_SQL),
    (I.readings_ingest_store, I.READINGS_INGEST_STORE_SQL),
    (I.csv_backfill_store, I.CSV_BACKFILL_STORE_SQL),
    (Q.seq_classify, Q.SEQ_CLASSIFY_SQL),
    (Q.seq_integrity, Q.SEQ_INTEGRITY_SQL),
    (Q.seq_integrity_by_device, Q.SEQ_INTEGRITY_BY_DEVICE_SQL),
    (Q.transport_latency, Q.TRANSPORT_LATENCY_SQL),
    (Q.dropout_report, Q.DROPOUT_REPORT_SQL),
    (Q.late_arrival_report, Q.LATE_ARRIVAL_REPORT_SQL),
    (Q.device_status, Q.DEVICE_STATUS_SQL),
    (Q.sensor_profile, Q.SENSOR_PROFILE_SQL),
    (Q.threshold_calibration, Q.THRESHOLD_CALIBRATION_SQL),
    (Q.device_labels, Q.DEVICE_LABELS_SQL),
    (Q.device_one_hot, Q.DEVICE_ONE_HOT_SQL),
    (Q.silence_gaps, Q.SILENCE_GAPS_SQL),
    (Q.conflicting_copies, Q.CONFLICTING_COPIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    data = sf_dir(scale)
    assert_same_rows(job(spark, data), duckdb_frame(sql, data), tol=1e-9)
