"""Predictive alerts straight from a reading stream.

The watermark closes each window with its rollup and the high-CO readings that
fell into it, so a micro-batch holds everything up to its watermark and nothing
beyond.  Ordinary batch operators then attach the histories.  What the next
micro-batch needs, the last rollups of each device, is a small table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CO_HIGH, HIGH_CO, LAG_WINDOWS, WINDOW_METRICS, WINDOW_SECONDS
from ..functions.numeric import ts_floor_ms
from ..operators import alerts as AL
from ..operators import rules as R
from ..operators.features import HISTORY_FIELDS, asof_history
from .common import run_to_end
from .rules import stream_rollups

ALERTS = (
    "event_type STRING, device STRING, window_start BIGINT, msg_id BIGINT, window_end BIGINT, event_time_ms BIGINT, "
    "history_size INT, actual_avg_temp DOUBLE, forecast_next_avg_temp DOUBLE, forecast_available BOOLEAN, message STRING"
)


def windows_with_detections(readings: DataFrame, delay_seconds: float, co_high: float = CO_HIGH,
                            size: float = WINDOW_SECONDS) -> DataFrame:
    """Closed tumbling windows of a reading stream: the rollup and, in
    ``high_co``, message and time of each reading above the CO threshold."""
    high = F.when(F.col("co") > F.lit(co_high), F.struct("msg_id", ts_floor_ms("ts").alias("at")))
    return stream_rollups(readings, delay_seconds, "tumbling", size, None, F.collect_list(high).alias("high_co"))


def _events(windows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Rollups, detections and the rollups of earlier micro-batches, each with
    an id and its time as ``window_end``; ``closes`` is the window's own end."""
    tagged = R.tag_rollups(windows, R.default_window_rules()).select(
        "event_type", "device", "window_start", F.col("window_end").alias("closes"), "window_end", *HISTORY_FIELDS)
    high = windows.select("device", F.inline("high_co")).select(
        F.lit(HIGH_CO).alias("event_type"), "device", F.col("msg_id").alias("source_id"), F.col("at").alias("window_end"))
    events = tagged.unionByName(high, allowMissingColumns=True)
    if earlier is not None:
        events = events.unionByName(earlier, allowMissingColumns=True)
    return events.withColumn("msg_id", F.monotonically_increasing_id()).withColumn("ts", F.lit(None).cast("double"))


def _alerts(events: DataFrame, devices: list[str], model, lag: int) -> DataFrame:
    found = AL.forecast_detections(asof_history(events, lag), devices, model, lag)
    text = AL.alert_text(F.col("device"), F.col("event_type"), F.col("avg_temp"), F.col("forecast"), F.col("history_ready"))
    return found.select(
        "event_type", "device", "window_start", F.col("source_id").alias("msg_id"), F.col("closes").alias("window_end"),
        F.col("detection_time_ms").alias("event_time_ms"), F.size("history").alias("history_size"),
        F.col("avg_temp").alias("actual_avg_temp"), F.col("forecast").alias("forecast_next_avg_temp"),
        F.col("forecast").isNotNull().alias("forecast_available"), text.alias("message"),
    )


def write_alerts(readings: DataFrame, devices: list[str], model, folder: str, delay_seconds: float,
                 lag: int = LAG_WINDOWS) -> None:
    """Process what a reading stream holds now.  ``folder`` keeps the
    checkpoint, the tables ``windows`` and ``alerts``, written per micro-batch,
    and the histories; a later call with the same folder goes on from there.
    A micro-batch that is run again after a failure replaces what it wrote."""
    spark = readings.sparkSession

    def stored(rows: DataFrame, *place: str) -> DataFrame:
        path = os.path.join(folder, *place)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def each(batch: DataFrame, n: int) -> None:
        windows = stored(batch, "windows", f"batch_no={n}")
        # Two histories take turns, so the one that a repeated micro-batch needs is still there.
        earlier = spark.read.parquet(os.path.join(folder, "history", str((n - 1) % 2))) if n else None
        events = stored(_events(windows, earlier), "events", str(n % 2))
        stored(_alerts(events, devices, model, lag), "alerts", f"batch_no={n}")
        latest = Window.partitionBy("device").orderBy(F.desc("window_end"))
        rollups = events.filter(F.col("event_type") == F.lit(WINDOW_METRICS)).select("event_type", "device", "window_end", *HISTORY_FIELDS)
        stored(rollups.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") <= lag).drop("_n"), "history", str(n % 2))

    query = (windows_with_detections(readings, delay_seconds).writeStream.foreachBatch(each)
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    run_to_end(query)
