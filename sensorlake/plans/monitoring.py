"""Monitoring jobs over the ``readings`` table and the store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import monitoring as M
from ..operators import rules as R
from ..operators import windows as W
from ..schemas import READING_COLUMNS
from ..session import new_run_dir
from ..sources import store as ST
from ..sources.tables import read_table
from .ingest import READINGS_INGEST_STORE_SQL, readings_ingest_store
from .rules import RULE_EVENTS_SQL


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule detections at most 60 s apart joined into incidents."""
    return M.alert_incidents(R.rule_events(read_table(spark, data_dir, "readings"), W.WindowSpec("tumbling", 10.0)))


ALERT_INCIDENTS_SQL = f"""
    WITH events AS ({RULE_EVENTS_SQL}), timed AS (
        SELECT device, event_type, coalesce(window_start, round(ts * 1e6)::BIGINT // 1000) AS s,
               coalesce(window_end, round(ts * 1e6)::BIGINT // 1000) AS e, coalesce(co, avg_temp) AS peak
        FROM events WHERE event_type <> 'WINDOW_METRICS'
    ), spans AS (
        SELECT device, event_type, s, e, count(*) AS n, max(peak) AS peak FROM timed GROUP BY ALL
    ), marked AS (
        SELECT *, coalesce(s > 60000 + max(e) OVER (PARTITION BY device, event_type ORDER BY s, e
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
        FROM spans
    ), numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY device, event_type ORDER BY s, e) AS incident FROM marked
    )
    SELECT device, event_type, min(s) AS start_ms, max(e) AS end_ms, sum(n)::BIGINT AS events, max(peak) AS peak
    FROM numbered GROUP BY device, event_type, incident
"""


def rising_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings over 0.5 °C warmer than their device was within the last 10 s."""
    return R.rising_temp(read_table(spark, data_dir, "readings"))


RISING_TEMP_SQL = """
    SELECT arrival_id, device, epoch_us(ts) / 1e6 AS ts, temp, low, 'RATE_OF_CHANGE' AS event_type
    FROM (SELECT *, min(temp) OVER (PARTITION BY device ORDER BY epoch_us(ts)
                                    RANGE BETWEEN 10000000 PRECEDING AND 1 PRECEDING) AS low
          FROM readings WHERE temp <> 0.0)
    WHERE temp - low > 0.5
"""


def watermark_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late readings and damaged 10 s windows for each candidate watermark delay."""
    return M.watermark_choice(read_table(spark, data_dir, "readings"))


WATERMARK_CHOICE_SQL = """
    WITH arrived AS (
        SELECT device, epoch_us(ts) // 10000000 AS w,
               max(epoch_us(ts)) OVER (ORDER BY received_at_ms, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - (epoch_us(ts) // 10000000 + 1) * 10000000 AS behind
        FROM readings
    ), windows AS (
        SELECT delay_s, device, w, count(*) AS n, count(*) FILTER (behind >= delay_s * 1000000::BIGINT) AS late
        FROM arrived, (SELECT unnest([0, 1, 10, 60, 600, 3600, 21600]) AS delay_s) GROUP BY ALL
    )
    SELECT delay_s, sum(n)::BIGINT AS readings, sum(late)::BIGINT AS late, sum(late) / sum(n) AS late_share, count(*) AS windows,
           count(*) FILTER (late > 0) AS damaged_windows, count(*) FILTER (late = n) AS lost_windows
    FROM windows GROUP BY delay_s
"""


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered readings against the store, by day and device."""
    return M.store_reconciliation(read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "stored_readings"))


STORE_RECONCILIATION_SQL = """
    WITH sent AS (
        SELECT ts, device, {'a': co, 'b': humidity, 'c': light, 'd': lpg, 'e': motion, 'f': smoke, 'g': temp} AS v, true AS here
        FROM readings QUALIFY row_number() OVER (PARTITION BY ts, device ORDER BY arrival_id) = 1
    ), kept AS (
        SELECT ts, device, {'a': co, 'b': humidity, 'c': light, 'd': lpg, 'e': motion, 'f': smoke, 'g': temp} AS v, true AS here
        FROM stored_readings
    )
    SELECT CAST(coalesce(s.ts, k.ts) AS DATE) AS date, coalesce(s.device, k.device) AS device,
           count(s.here) AS delivered, count(k.here) AS stored,
           count(*) FILTER (s.here AND k.here AND s.v IS NOT DISTINCT FROM k.v) AS matching,
           count(*) FILTER (s.here AND k.here AND s.v IS DISTINCT FROM k.v) AS differing,
           count(*) FILTER (k.here IS NULL) AS unstored, count(*) FILTER (s.here IS NULL) AS undelivered
    FROM sent s FULL JOIN kept k ON s.ts = k.ts AND s.device = k.device GROUP BY 1, 2
"""


def store_range_scan_partitioned(spark: SparkSession, data_dir: str, start: str = "2026-03-02 06:00:00+00:00",
                                 end: str = "2026-03-02 18:00:00+00:00", device: str | None = None) -> DataFrame:
    """A time range of the store after the ingest job, read from its date partitions."""
    path = os.path.join(new_run_dir(spark, "partitioned-store"), "store")
    columns = READING_COLUMNS
    ST.append_to_store(read_table(spark, data_dir, "stored_readings").select(*columns), path)
    ST.append_to_store(readings_ingest_store(spark, data_dir).select(*columns), path)
    return ST.ranked_range(ST.read_store(spark, path), F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"), device)


_COLUMNS = ", ".join(READING_COLUMNS)
STORE_RANGE_SQL = f"""
    WITH store AS (
        SELECT {_COLUMNS} FROM stored_readings UNION ALL SELECT {_COLUMNS} FROM ({READINGS_INGEST_STORE_SQL})
    )
    SELECT device, row_number() OVER (PARTITION BY device ORDER BY ts DESC) AS rank, * EXCLUDE (device)
    FROM store WHERE epoch_us(ts) >= 1772431200000000 AND epoch_us(ts) < 1772474400000000
"""
