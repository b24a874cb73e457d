"""Streaming jobs over a data folder.

Each job reads its table as a file stream (every file present is processed,
``availableNow``), writes through a checkpointed sink in a new run folder
below the session's work folder, and returns the sink's final contents.
Window streams append an end-of-input marker so the last windows close.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CO_HIGH, HUMIDITY_LOW, SUSTAINED_TEMP, TEMP_HIGH, WINDOW_METRICS
from ..functions.devices import device_list
from ..functions.numeric import floor_div
from ..operators import rules as R
from ..operators import windows as W
from ..schemas import ALERT_COLUMNS, EVENT_COLUMNS, READING_COLUMNS
from ..operators.joins import written
from ..session import new_run_dir
from ..sources import messages as M
from ..sources.tables import read_table
from ..streaming import common as SC
from ..streaming import events as SE
from ..streaming import ingest as SI
from ..streaming import keyed as SK
from ..streaming import rules as SR
from ..streaming import steps as SS
from .rules import COUNT_ROLLUPS_SQL, SLIDING_ROLLUPS_SQL


def file_sink(df: DataFrame, path: str, checkpoint: str, kind: str = "parquet") -> list[dict]:
    """Write what a stream holds now as files, each row exactly once."""
    q = (df.writeStream.format(kind).option("path", path).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    return SC.run_to_end(q)


def write_metrics(spark: SparkSession, run: str, metrics: dict) -> None:
    """Figures of a run, as one JSON line."""
    spark.createDataFrame([(json.dumps(metrics),)], "metrics STRING").coalesce(1).write.mode("overwrite").text(
        os.path.join(run, "metrics"))


def stream_decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the telemetry message stream; undecodable payloads are
    quarantined beside the output."""
    run = new_run_dir(spark, "stream_decode_readings")
    out = os.path.join(run, "readings")
    SI.stream_decode_readings(SC.table_stream(spark, data_dir, "sensor_messages"), out,
                              os.path.join(run, "quarantine"), os.path.join(run, "checkpoint"))
    return spark.read.parquet(out)


def stream_store(spark: SparkSession, data_dir: str, files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None) -> DataFrame:
    """Store the reading stream first-wins by (ts, device); returns every row
    the stream appended.  Per-batch stats are written beside the store.  Called
    again with the same ``folder``, it appends what is new."""
    run = folder or new_run_dir(spark, "stream_store")
    store, stats = os.path.join(run, "store"), os.path.join(run, "stats")
    SI.stream_store(SC.table_stream(spark, data_dir, "readings", files_per_batch), read_table(spark, data_dir, "stored_readings"),
                    store, stats, os.path.join(run, "checkpoint"))
    return SI.read_stream_store(spark, store, stats).select(*READING_COLUMNS)


def _closed_file_sink(df: DataFrame, run: str, out: str, time_col: str = "ts", time_type: str = "timestamp") -> list[dict]:
    """Run a stream that has an end marker over all its data, then land the
    marker and resume from the checkpoint, which closes the last windows."""
    checkpoint = os.path.join(run, "checkpoint")
    progress = file_sink(df, out, checkpoint)
    SC.write_end_marker(df.sparkSession, os.path.join(run, "end"), time_col, time_type)
    return progress + file_sink(df, out, checkpoint)


def _marked_readings(spark: SparkSession, data_dir: str, run: str, files_per_batch: int) -> DataFrame:
    return SC.with_end_marker(SC.table_stream(spark, data_dir, "readings", files_per_batch), spark, os.path.join(run, "end"))


def _covering_delay(spark: SparkSession, data_dir: str, delay_seconds: float | None) -> float:
    """The given delay, or else one by which no row of the table is late."""
    if delay_seconds is not None:
        return delay_seconds
    return SC.largest_lateness(spark, data_dir, "readings", lambda d: d, F.col("ts"))


def stream_rules(spark: SparkSession, data_dir: str, delay_seconds: float | None = None, step: float | None = None,
                 files_per_batch: int = SC.FILES_PER_BATCH) -> DataFrame:
    """The rule set over the reading stream with 10 s windows: tumbling, or
    one every ``step`` seconds.  The watermark delay covers the table's
    lateness unless it is given.  The run's metrics hold the readings'
    places in windows and how many of them were lost to the watermark."""
    run = new_run_dir(spark, "stream_rules")
    out = os.path.join(run, "events")
    delay = _covering_delay(spark, data_dir, delay_seconds)
    events = SR.stream_rule_events(_marked_readings(spark, data_dir, run, files_per_batch), delay, "hopping" if step else "tumbling", 10.0, step)
    _closed_file_sink(events, run, out)
    found = spark.read.parquet(out)
    # Spark's own figure counts partial aggregates, not readings.
    places = read_table(spark, data_dir, "readings").count() * round(10.0 / (step or 10.0))
    used = found.filter(F.col("event_type") == WINDOW_METRICS).agg(F.coalesce(F.sum("sample_count"), F.lit(0))).first()[0]
    write_metrics(spark, run, {"window_places": places, "late": places - used})
    return found


def stream_rules_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule set over the reading stream with 10 s windows every 5 s."""
    return stream_rules(spark, data_dir, step=5.0)


def _readings_in_steps(spark: SparkSession, data_dir: str, job: str, step: SS.Step, delay_seconds: float | None, files_per_batch: int,
                       folder: str | None, ended: bool) -> DataFrame:
    """The results of a step over the reading stream.  ``folder`` keeps its
    state for a later call; pass ``ended=False`` while more readings are to come.
    The metrics of an ended run tell how many readings came too late."""
    folder = folder or new_run_dir(spark, job)
    delay = _covering_delay(spark, data_dir, delay_seconds)
    readings = SS.in_time_order(_marked_readings(spark, data_dir, folder, files_per_batch), delay)
    steps = SS.run_in_steps(readings, folder, step)
    if ended:
        SC.write_end_marker(spark, os.path.join(folder, "end"))
        SS.run_in_steps(readings, folder, step)
        SS.close_steps(steps, step)
        used = steps.log().agg(F.coalesce(F.sum("read"), F.lit(0))).first()[0]
        write_metrics(spark, folder, {"late": read_table(spark, data_dir, "readings").count() - used})
    return steps.results()


def stream_sliding_rollup(spark: SparkSession, data_dir: str, delay_seconds: float | None = None,
                          files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None, ended: bool = True) -> DataFrame:
    """One 10 s look-back rollup per reading over the reading stream."""
    return _readings_in_steps(spark, data_dir, "stream_sliding_rollup", SK.sliding_step(10.0), delay_seconds, files_per_batch, folder, ended)


def stream_session_rollup(spark: SparkSession, data_dir: str, delay_seconds: float | None = None,
                          files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None, ended: bool = True) -> DataFrame:
    """Session rollups (5 s gap, 60 s maximum) over the reading stream."""
    return _readings_in_steps(spark, data_dir, "stream_session_rollup", SK.session_step(5.0, 60.0), delay_seconds, files_per_batch, folder, ended)


def stream_rules_session(spark: SparkSession, data_dir: str, delay_seconds: float | None = None,
                         files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None, ended: bool = True,
                         window: W.WindowSpec = W.WindowSpec("session", gap=5.0, max_duration=60.0)) -> DataFrame:
    """The rule set over the reading stream with session windows, or with
    sliding or count windows."""
    found = _readings_in_steps(spark, data_dir, "stream_rules_session", SR.rules_step({window.kind: window}), delay_seconds, files_per_batch, folder, ended)
    return found.select(*EVENT_COLUMNS)


LIVE_WINDOWS = {
    "session": W.WindowSpec("session", gap=5.0, max_duration=60.0),
    "sliding": W.WindowSpec("sliding", 10.0),
    "count": W.WindowSpec("count", 100),
}


def stream_rules_window_types(spark: SparkSession, data_dir: str, delay_seconds: float | None = None,
                              files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None, ended: bool = True) -> DataFrame:
    """The rule set over the reading stream under session, sliding and count
    windows, each event with its window type and the reading that fired it.
    The readings are read once for all windows."""
    found = _readings_in_steps(spark, data_dir, "stream_rules_window_types", SR.rules_step(LIVE_WINDOWS), delay_seconds, files_per_batch, folder, ended)
    return found.select(
        "window_type", "event_type", "device", "trigger_id", "window_start", "window_end",
        *[c for c in EVENT_COLUMNS if c not in ("event_type", "device", "window_start", "window_end")])


STREAM_SESSION_ROLLUP_SQL = """
    WITH marked AS (
        SELECT *, epoch_us(ts) AS us,
               CASE WHEN lag(epoch_us(ts)) OVER (PARTITION BY device ORDER BY epoch_us(ts)) IS NULL
                      OR epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY device ORDER BY epoch_us(ts)) > 5000000
                    THEN 1 ELSE 0 END AS new_session
        FROM readings
    ), numbered AS (
        SELECT *, sum(new_session) OVER (PARTITION BY device ORDER BY us
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
        FROM marked
    ), pieces AS (
        SELECT *, (us - min(us) OVER (PARTITION BY device, sid)) // 60000000 AS piece FROM numbered
    )
    SELECT device, avg(temp) AS avg_temp, max(temp) AS max_temp, min(temp) AS min_temp,
           avg(humidity) AS avg_humidity, avg(co) AS avg_co, avg(lpg) AS avg_lpg,
           avg(smoke) AS avg_smoke, count(*) AS sample_count,
           min(us) // 1000 AS window_start, (max(us) + 5000000) // 1000 AS window_end,
           'WINDOW_METRICS' AS event_type
    FROM pieces GROUP BY device, sid, piece
"""

_MEANS = "avg_temp, max_temp, min_temp, avg_humidity, avg_co, avg_lpg, avg_smoke, sample_count"

STREAM_RULES_WINDOW_TYPES_SQL = f"""
    WITH numbered AS (
        SELECT arrival_id, device, row_number() OVER (PARTITION BY device ORDER BY ts, arrival_id) AS end_n FROM readings
    ), r AS (
        SELECT 'session' AS window_type, NULL::BIGINT AS trigger_id, device, window_start, window_end, {_MEANS}
        FROM ({STREAM_SESSION_ROLLUP_SQL})
        UNION ALL
        SELECT 'sliding', arrival_id, device, window_start, window_end, {_MEANS} FROM ({SLIDING_ROLLUPS_SQL})
        UNION ALL
        SELECT 'count', arrival_id, device, window_start, window_end, {_MEANS}
        FROM ({COUNT_ROLLUPS_SQL}) JOIN numbered USING (device, end_n)
    ), fired AS (
        SELECT 'WINDOW_METRICS' AS event_type, * FROM r
        UNION ALL SELECT 'SUSTAINED_HIGH_TEMP', * FROM r WHERE avg_temp > {SUSTAINED_TEMP}
        UNION ALL SELECT 'HEAT_DRYING', * FROM r WHERE avg_temp > {TEMP_HIGH} AND avg_humidity < {HUMIDITY_LOW}
    )
    SELECT window_type, event_type, device, trigger_id, window_start, window_end, {_MEANS},
           NULL::DOUBLE AS co, NULL::DOUBLE AS temp, NULL::DOUBLE AS ts
    FROM fired
    UNION ALL
    SELECT NULL, 'HIGH_CO', device, arrival_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           co, temp, epoch_us(ts) / 1e6
    FROM readings WHERE co > {CO_HIGH}
"""


def stream_count_rollup(spark: SparkSession, data_dir: str, delay_seconds: float | None = None,
                        files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None, ended: bool = True) -> DataFrame:
    """Count rollups of 100 readings per device over the reading stream."""
    return _readings_in_steps(spark, data_dir, "stream_count_rollup", SK.count_step(100), delay_seconds, files_per_batch, folder, ended)


def stream_seq_integrity(spark: SparkSession, data_dir: str, files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None) -> DataFrame:
    """Running sequence audit totals over the reading stream."""
    readings = SC.table_stream(spark, data_dir, "readings", files_per_batch)
    parts = SS.run_in_steps(readings, folder or new_run_dir(spark, "stream_seq_integrity"), SK.sequence_step()).results()
    return parts.agg(
        F.count_distinct("device").alias("devices"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("received", "missing", "gaps", "duplicates", "out_of_order")],
    )


def stream_counters(spark: SparkSession, data_dir: str, files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None) -> DataFrame:
    """Running latency, event-type and history-depth counters."""
    folder = folder or new_run_dir(spark, "stream_counters")
    readings = SC.table_stream(spark, data_dir, "readings", files_per_batch)
    events = M.decode_events(SC.table_stream(spark, data_dir, "event_messages", files_per_batch))
    SE.stream_counters(readings, events, os.path.join(folder, "counters"), os.path.join(folder, "checkpoint"))
    return SE.counters_table(spark, os.path.join(folder, "counters"))


def stream_alerts(spark: SparkSession, data_dir: str, delay_seconds: float | None = None,
                  files_per_batch: int = SC.FILES_PER_BATCH, folder: str | None = None, ended: bool = True) -> DataFrame:
    """Predictive alerts over the event message stream with the trained forest.
    ``folder`` keeps each device's history for a later call; pass
    ``ended=False`` while more messages are to come.  The watermark delay covers
    the table's lateness unless it is given."""
    from .forecast import trained_forecaster

    _, model, card = trained_forecaster(spark, data_dir)
    devices = device_list(read_table(spark, data_dir, "device_profiles"))
    folder = folder or new_run_dir(spark, "stream_alerts")
    decoded = M.decode_events(SC.table_stream(spark, data_dir, "event_messages", files_per_batch))
    if delay_seconds is None:
        delay_seconds = SC.largest_lateness(spark, data_dir, "event_messages", M.decode_events, F.timestamp_millis(SE.event_time_ms()))
    events = SE.events_in_order(SC.with_end_marker(decoded, spark, os.path.join(folder, "end"), "event_ts_ms", "bigint"), delay_seconds)
    step = SE.alert_step(devices, model, 4, card["version"])
    steps = SS.run_in_steps(events, folder, step)
    if ended:
        SC.write_end_marker(spark, os.path.join(folder, "end"), "event_ts_ms", "bigint")
        SS.run_in_steps(events, folder, step)
    return steps.results().select("msg_id", *ALERT_COLUMNS)


def event_messages(events: DataFrame) -> DataFrame:
    """Rule events with their time and their JSON message."""
    is_co = F.col("event_type") == F.lit("HIGH_CO")
    read_at = floor_div(F.round(F.col("ts") * F.lit(1e6)).cast("long"), 1000)
    return events.select(
        "event_type", "device", F.when(is_co, read_at).otherwise(F.col("window_end")).alias("event_time_ms"),
        "window_start", "window_end", "avg_temp", "sample_count", "co", M.event_payload(events).alias("payload"))


def rules_to_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule set over all readings and publish every event as one JSON
    message, written as JSON lines to an events folder."""
    readings = read_table(spark, data_dir, "readings")
    events = R.rule_events(readings, W.WindowSpec("tumbling", 10.0))
    published = written(event_messages(events).drop("avg_temp", "sample_count", "co"), "rule-events")
    published.select("payload").write.text(os.path.join(new_run_dir(spark, "rules_to_event_messages"), "events"))
    return published
