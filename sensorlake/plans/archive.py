"""The rollup archive: minute, hour and day rollups kept in step with the reading store."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import seconds_to_timestamp, utc_date
from ..operators.archive import rollup_parts, rollups_of_parts
from ..schemas import READING_COLUMNS
from ..session import new_run_dir
from ..sources import csv_lines as C
from ..sources.tables import read_table
from ..streaming.ingest import finished_loads, log_load, read_stream_store, store_batch
from .ingest import _CSV_PARSED, backfill_rows

STORE_LOAD, CSV_LOAD = "stored readings", "replay lines"
LOAD_COLUMNS = "name string, load_batch long"


def begun_loads(spark: SparkSession, folder: str) -> dict[str, int]:
    """Numbers of all loads that were begun, by name."""
    try:
        return {r.name: r.load_batch for r in spark.read.schema(LOAD_COLUMNS).parquet(folder).collect()}  # one row a load
    except AnalysisException:
        return {}


def update_parts(spark: SparkSession, store: str, stats: str, parts: str, parts_log: str) -> None:
    """Write the rollup parts of every finished load that has none yet.  Only
    that load's own rows are read, and a step that broke off is written anew."""
    done = {r.batch_no for r in finished_loads(spark, parts_log).collect()}
    for load in finished_loads(spark, stats).orderBy("batch_no").collect():
        if load.batch_no not in done:
            rows = read_stream_store(spark, store, stats).filter(F.col("load_batch") == F.lit(load.batch_no))
            rollup_parts(rows).write.mode("overwrite").parquet(os.path.join(parts, f"load_batch={load.batch_no}"))
            log_load(spark, parts_log, load.batch_no, load.stored, load.stored)


def rollup_archive(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the stored readings, each day's deliveries and the replay lines
    into one lasting store, and return its minute, hour and day rollups.

    After every load, the rollup table gains parts for the periods that the
    load added readings to, be they new, late or backfilled.  Called again with
    the same ``folder``, the job finishes a load that broke off and goes on
    with days not loaded before.  Pass only days that are over: a day is loaded
    once.  Rejected replay lines are counted beside the store."""
    folder = folder or new_run_dir(spark, "rollup_archive")
    store, stats, parts, parts_log, begun = (os.path.join(folder, name) for name in ("store", "stats", "parts", "parts_log", "loads"))
    readings = read_table(spark, data_dir, "readings").withColumn("load_date", utc_date(F.timestamp_millis("received_at_ms")))
    # One row per calendar day.
    days = [str(r.load_date) for r in readings.select("load_date").distinct().orderBy("load_date").collect()]
    numbers, finished = begun_loads(spark, begun), {r.batch_no for r in finished_loads(spark, stats).collect()}
    wanted = [name for name in (STORE_LOAD, *days, CSV_LOAD) if numbers.get(name) not in finished]
    # A load that broke off is the latest one begun; it comes first, under its own number.
    wanted.sort(key=lambda name: name not in numbers)
    incoming = os.path.join(new_run_dir(spark, "daily_readings"), "readings")
    if set(wanted) & set(days):
        # Dealt to days once; each load then reads its own day only.
        readings.filter(F.col("load_date").cast("string").isin(wanted)).write.partitionBy("load_date").parquet(incoming)

    for name in wanted:
        if name not in numbers:
            numbers[name] = len(numbers)
            spark.createDataFrame([(name, numbers[name])], LOAD_COLUMNS).coalesce(1).write.mode("append").parquet(begun)
        if name == STORE_LOAD:
            rows, order = read_table(spark, data_dir, "stored_readings"), ["ts"]
        elif name == CSV_LOAD:
            lines = read_table(spark, data_dir, "csv_lines")
            parsed = C.csv_readings(lines)
            rejected = parsed.filter(seconds_to_timestamp(F.col("ts")).isNull() | (F.coalesce("device", F.lit("")) == F.lit("")))
            (C.rejected_line_counts(lines).unionByName(rejected.agg(F.lit("rejected").alias("outcome"), F.count(F.lit(1)).alias("lines")))
             .write.mode("overwrite").parquet(os.path.join(folder, "line_counts")))
            rows, order = backfill_rows(parsed), ["file_name", "line_no"]
        else:
            rows = spark.read.schema(readings.schema).parquet(incoming).filter(F.col("load_date") == F.lit(name).cast("date"))
            order = ["arrival_id"]
        store_batch(spark, rows, numbers[name], rows.select(*READING_COLUMNS).limit(0), store, stats, order)
        update_parts(spark, store, stats, parts, parts_log)
    update_parts(spark, store, stats, parts, parts_log)

    # One row a load: small beside the parts.
    complete = finished_loads(spark, parts_log).select(F.col("batch_no").alias("load_batch"))
    return rollups_of_parts(spark.read.parquet(parts).join(F.broadcast(complete), "load_batch", "left_semi"))


_VALUES = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in ("temp", "humidity", "co", "lpg", "smoke"))

ROLLUP_ARCHIVE_SQL = f"""
    WITH csv AS (
        SELECT *, make_timestamp(round(ts * 1e6)::BIGINT) AT TIME ZONE 'UTC' AS tstamp FROM ({_CSV_PARSED})
        WHERE ts IS NOT NULL AND abs(ts) < 1e13 AND device IS NOT NULL AND device <> ''
    ), delivered AS (
        SELECT 0 AS load, '' AS file, 0 AS place, ts, device, temp, humidity, co, lpg, smoke FROM stored_readings
        UNION ALL
        SELECT 1 + received_at_ms // 86400000, '', arrival_id, ts, device, temp, humidity, co, lpg, smoke FROM readings
        UNION ALL
        SELECT 1000000000, file_name, line_no, tstamp, device, temp, humidity, co, lpg, smoke FROM csv
    ), store AS (
        SELECT load, epoch_ms(ts) AS ms, device, {_VALUES} FROM delivered WHERE ts IS NOT NULL AND device IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ts, device ORDER BY load, file, place) = 1
    )
    SELECT resolution, device, ms // len * len AS window_start, ms // len * len + len AS window_end,
           avg(temp) AS avg_temp, max(temp) AS max_temp, min(temp) AS min_temp, avg(humidity) AS avg_humidity, avg(co) AS avg_co,
           avg(lpg) AS avg_lpg, avg(smoke) AS avg_smoke, count(*) AS sample_count, count(DISTINCT load) AS loads
    FROM store, (VALUES ('minute', 60000), ('hour', 3600000), ('day', 86400000)) p(resolution, len)
    GROUP BY resolution, device, ms // len, len
"""
