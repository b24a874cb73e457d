"""Streaming decode and store of telemetry."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import READING_COLUMNS, STORED_READING
from ..sources import messages as M
from ..sources import store as ST
from ..functions.numeric import utc_date
from .common import run_to_end


def stream_decode_readings(messages: DataFrame, out_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Decode a stream of telemetry messages into typed readings; payloads
    that are not JSON objects go to the quarantine output with their id and
    text.  Two file-sink queries over the same source, each exactly once."""
    decoded = M.decode_readings(messages)
    bad = M.undecodable_messages(messages).select("msg_id", "payload")
    q1 = (decoded.writeStream.format("parquet").option("path", out_path)
          .option("checkpointLocation", os.path.join(checkpoint, "decoded")).trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", os.path.join(checkpoint, "quarantine")).trigger(availableNow=True).start())
    run_to_end(q1)
    run_to_end(q2)


def _store_keys(spark: SparkSession, initial: DataFrame, store_path: str, before_batch: int,
                dates: list) -> DataFrame:
    """Stored keys on the given dates: the initial store's and those written
    by earlier micro-batches.  The date filter prunes the stream's
    date-partitioned output (and a date-partitioned initial store) to the
    partitions the batch can collide with."""
    on_dates = F.col("date").isin(dates)
    if "date" in initial.columns:
        keys = initial.filter(on_dates).select(*ST.KEY, "date")
    else:
        keys = initial.select(*ST.KEY, utc_date("ts").alias("date")).filter(on_dates)
    try:
        written = _stored(spark, store_path)
    except AnalysisException:
        # Nothing stored yet: the first micro-batch checks the initial store only.
        return keys
    return keys.unionByName(
        written.filter(on_dates & (F.col("load_batch") < F.lit(before_batch))).select(*ST.KEY, "date"))


def log_load(spark: SparkSession, stats_path: str, batch_id: int, received: int, stored: int) -> None:
    """Note a finished load and its figures."""
    spark.createDataFrame(
        [(int(batch_id), int(received), int(stored), int(received - stored))],
        "batch_no BIGINT, received BIGINT, stored BIGINT, conflicts BIGINT",
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(stats_path, f"batch_id={batch_id}"))


def finished_loads(spark: SparkSession, stats_path: str) -> DataFrame:
    """Number and figures of every load that was written to its end."""
    try:
        return spark.read.parquet(stats_path).select("batch_no", "received", "stored", "conflicts")
    except AnalysisException:
        # Nothing has been loaded yet.
        return spark.createDataFrame([], "batch_no BIGINT, received BIGINT, stored BIGINT, conflicts BIGINT")


def store_batch(spark: SparkSession, batch: DataFrame, batch_id: int, initial: DataFrame, store_path: str,
                stats_path: str, order_cols: list[str]) -> None:
    """Append one micro-batch to the store first-wins and record its stats.

    New keys are those absent from the initial store and from the rows that
    earlier batches wrote.  The batch writes only its own partitions
    (``date``, ``load_batch``) with dynamic overwrite, so a batch replayed
    after a failure rewrites the same rows instead of adding copies.  Readers see
    it once its stats are there.  Its files hold ranges of device and time, and
    a small batch has one file a day."""
    batch = batch.persist()
    received = batch.count()
    winners = ST.first_wins(batch, order_cols)
    # The event dates of one micro-batch: a few calendar days at most.
    dates = [r[0] for r in winners.select("date").distinct().collect()]
    keys = _store_keys(spark, initial, store_path, batch_id, dates)
    new_rows = winners.join(keys, on=["date", *ST.KEY], how="left_anti").cache()
    stored = new_rows.count()
    (new_rows.select(*READING_COLUMNS, "date").withColumn("load_batch", F.lit(batch_id).cast("long"))
     .repartitionByRange("date", "device", "ts").sortWithinPartitions("date", "device", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "load_batch").parquet(store_path))
    new_rows.unpersist()
    batch.unpersist()
    log_load(spark, stats_path, batch_id, received, stored)


def stream_store(readings: DataFrame, initial: DataFrame, store_path: str, stats_path: str, checkpoint: str,
                 order_cols: list[str] | None = None) -> None:
    """Continuously append a reading stream to the store, first-wins by
    ``(ts, device)``, with no watermark (late rows are stored too)."""
    order_cols = order_cols or ["arrival_id"]
    spark = readings.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        store_batch(spark, batch, batch_id, initial, store_path, stats_path, order_cols)

    q = (readings.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def _stored(spark: SparkSession, store_path: str) -> DataFrame:
    schema = T.StructType([*STORED_READING.fields, T.StructField("date", T.DateType()),
                           T.StructField("load_batch", T.LongType())])
    return spark.read.schema(schema).parquet(store_path)


def read_stream_store(spark: SparkSession, store_path: str, stats_path: str) -> DataFrame:
    """The stored rows of all finished loads."""
    # One row a load: small beside what they stored.
    finished = finished_loads(spark, stats_path).select(F.col("batch_no").alias("load_batch"))
    return _stored(spark, store_path).join(F.broadcast(finished), "load_batch", "left_semi")
