"""Daily loads into one lasting store."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import floor_div
from ..session import new_run_dir
from ..sources import messages as M
from ..sources.tables import read_table
from ..streaming.ingest import finished_loads, store_batch
from .ingest import DECODED_READINGS

ARRIVAL = ["received_at_ms", "msg_id"]


def _load_date() -> Column:
    return F.date_from_unix_date(floor_div(F.col("received_at_ms"), 86_400_000).cast("int"))


def daily_store_loads(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the telemetry messages day by day into one store, then every day
    once more, and report what each load added.

    The store begins with the stored readings.  Each load writes partitions of
    its own, so a load that broke off is simply run again: called with the same
    ``folder``, the job skips finished loads and replaces a broken one."""
    folder = folder or new_run_dir(spark, "daily_store_loads")
    store, stats = os.path.join(folder, "store"), os.path.join(folder, "stats")
    messages = read_table(spark, data_dir, "sensor_messages")
    # One row per calendar day.
    days = messages.groupBy(_load_date().alias("day")).agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect()
    # Decoded once; each load then reads its own day only.
    incoming = os.path.join(new_run_dir(spark, "daily_messages"), "readings")
    readings = M.decode_readings(messages).filter(M.has_key()).withColumn("load_date", _load_date())
    readings.write.partitionBy("load_date").parquet(incoming)
    loads = [(i, *load) for i, load in enumerate(((p, d.day, d.n) for p in (1, 2) for d in days), 1)]

    first = read_table(spark, data_dir, "stored_readings")
    finished = {r.batch_no for r in finished_loads(spark, stats).collect()}
    if 0 not in finished:
        store_batch(spark, first, 0, first.limit(0), store, stats, ["ts"])
    for n, _, day, _ in loads:
        if n not in finished:
            rows = spark.read.schema(readings.schema).parquet(incoming).filter(F.col("load_date") == F.lit(day))
            store_batch(spark, rows.drop("load_date"), n, first.limit(0), store, stats, ARRIVAL)

    report = spark.createDataFrame(loads, "batch_no BIGINT, pass_no INT, load_date DATE, messages BIGINT")
    done = finished_loads(spark, stats)
    # One row per load, so one ordered scan is enough.
    rows_after = F.sum("stored").over(Window.orderBy("batch_no"))
    return done.withColumn("store_rows", rows_after).join(F.broadcast(report), "batch_no").select(
        "pass_no", "load_date", F.col("messages").alias("received"), (F.col("messages") - F.col("received")).alias("rejected"),
        "stored", "conflicts", "store_rows")


DAILY_STORE_LOADS_SQL = f"""
    WITH m AS (SELECT msg_id, DATE '1970-01-01' + (received_at_ms // 86400000)::INT AS load_date FROM sensor_messages),
    ok AS (
        SELECT d.ts, d.device, m.load_date FROM ({DECODED_READINGS}) d JOIN m USING (msg_id)
        WHERE d.ts IS NOT NULL AND d.device IS NOT NULL AND d.device <> ''
    ), firsts AS (
        SELECT ts, device, min(load_date) AS load_date FROM ok
        WHERE NOT EXISTS (SELECT 1 FROM stored_readings s WHERE s.ts = ok.ts AND s.device = ok.device)
        GROUP BY ts, device
    ), loads AS (
        SELECT pass_no, load_date, count(*) AS received,
               count(*) - (SELECT count(*) FROM ok WHERE ok.load_date = m.load_date) AS rejected,
               CASE WHEN pass_no = 1 THEN (SELECT count(*) FROM firsts f WHERE f.load_date = m.load_date) ELSE 0 END AS stored
        FROM m, (VALUES (1), (2)) p(pass_no) GROUP BY pass_no, load_date
    )
    SELECT pass_no, load_date, received, rejected, stored, received - rejected - stored AS conflicts,
           ((SELECT count(*) FROM stored_readings) + sum(stored) OVER (ORDER BY pass_no, load_date))::BIGINT AS store_rows
    FROM loads
"""
