"""Continuous jobs from raw telemetry messages to events and alerts.

Each job keeps its state in one folder.  Called again with the same folder, it
goes on where it stopped, with the messages that have landed since.  While more
messages are to come, pass ``ended=False``: windows that may still grow stay open.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import WINDOW_METRICS
from ..functions.devices import device_list
from ..session import new_run_dir
from ..sources import messages as M
from ..sources.tables import read_table
from ..streaming import alerts as SA
from ..streaming import common as SC
from ..streaming import rules as SR
from .forecast import trained_forecaster
from .streams import event_messages, file_sink, write_metrics


def _readings(messages: DataFrame) -> DataFrame:
    return M.decode_readings(messages).filter(M.has_key())


def _telemetry(spark: SparkSession, data_dir: str, folder: str, files_per_batch: int) -> DataFrame:
    """The readings of the message stream, end marker included.  Messages
    without a reading go to the folder's quarantine."""
    messages = SC.table_stream(spark, data_dir, "sensor_messages", files_per_batch)
    file_sink(M.rejected_messages(messages), os.path.join(folder, "quarantine"), os.path.join(folder, "quarantine-checkpoint"))
    return SC.with_end_marker(_readings(messages), spark, os.path.join(folder, "end"))


def _delay(spark: SparkSession, data_dir: str, seconds: float | None) -> float:
    """The given watermark delay, or one by which no message is late."""
    return SC.largest_lateness(spark, data_dir, "sensor_messages", _readings, F.col("ts")) if seconds is None else seconds


def _count_late(spark: SparkSession, data_dir: str, folder: str, rollups: DataFrame) -> None:
    """Readings decoded, used in windows, and lost to the watermark."""
    decoded = _readings(read_table(spark, data_dir, "sensor_messages")).count()
    used = rollups.agg(F.coalesce(F.sum("sample_count"), F.lit(0))).first()[0]
    write_metrics(spark, folder, {"decoded": decoded, "used": used, "late": decoded - used})


def stream_event_messages(spark: SparkSession, data_dir: str, delay_seconds: float | None = None,
                          files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None, ended: bool = True) -> DataFrame:
    """Run the rule set over the telemetry messages and publish every event as
    one JSON message: a table of events, and text files with a message a line."""
    folder = folder or new_run_dir(spark, "stream_event_messages")
    delay = _delay(spark, data_dir, delay_seconds)
    readings = _telemetry(spark, data_dir, folder, files_per_batch).withColumnRenamed("msg_id", "arrival_id")
    events = event_messages(SR.stream_rule_events(readings, delay))
    table, checkpoint = os.path.join(folder, "events"), os.path.join(folder, "checkpoint")
    file_sink(events, table, checkpoint)
    if ended:
        SC.write_end_marker(spark, os.path.join(folder, "end"))
        file_sink(events, table, checkpoint)
    lines = SC.folder_stream(spark, table, events.schema, files_per_batch).select("payload")
    file_sink(lines, os.path.join(folder, "messages"), os.path.join(folder, "messages-checkpoint"), "text")
    found = spark.read.schema(events.schema).parquet(table)
    if ended:
        _count_late(spark, data_dir, folder, found.filter(F.col("event_type") == F.lit(WINDOW_METRICS)))
    return found


def telemetry_alerts_job(spark: SparkSession, data_dir: str, delay_seconds: float | None = None,
                         files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None, ended: bool = True) -> DataFrame:
    """Turn the telemetry messages into predictive alerts: every detection with
    the forecast from its device's last four rollups."""
    _, model, _ = trained_forecaster(spark, data_dir)
    devices = device_list(read_table(spark, data_dir, "device_profiles"))
    folder = folder or new_run_dir(spark, "telemetry_alerts_job")
    delay = _delay(spark, data_dir, delay_seconds)
    readings = _telemetry(spark, data_dir, folder, files_per_batch)
    SA.write_alerts(readings, devices, model, folder, delay)
    if ended:
        SC.write_end_marker(spark, os.path.join(folder, "end"))
        SA.write_alerts(readings, devices, model, folder, delay)
        _count_late(spark, data_dir, folder, spark.read.parquet(os.path.join(folder, "windows")))
    return spark.read.schema(SA.ALERTS).parquet(os.path.join(folder, "alerts")).drop("batch_no")
