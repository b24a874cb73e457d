"""Reports for running the telemetry jobs: incidents, watermark delays and the state of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import HIGH_CO, ROWS_PER_BLOCK, WINDOW_METRICS, WINDOW_SECONDS
from ..functions.numeric import floor_div, utc_date
from .scans import add_blocks, block_running_max, block_running_sum, order_blocks

MEASURES = ["co", "humidity", "light", "lpg", "motion", "smoke", "temp"]
CANDIDATE_DELAYS = [0, 1, 10, 60, 600, 3600, 21600]


def alert_incidents(events: DataFrame, gap: float = 60.0, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Detections of one device and type joined while each starts at most
    ``gap`` seconds after the latest end so far: one row per incident."""
    at = floor_div(F.round(F.col("ts") * F.lit(1e6)).cast("long"), 1000)
    is_co = F.col("event_type") == F.lit(HIGH_CO)
    keys = ["device", "event_type"]
    # Detections of equal times are one row, which leaves no ties in the order.
    spans = events.filter(F.col("event_type") != F.lit(WINDOW_METRICS)).select(
        *keys, F.when(is_co, at).otherwise(F.col("window_start")).alias("start"), F.when(is_co, at).otherwise(F.col("window_end")).alias("end"),
        F.when(is_co, F.col("co")).otherwise(F.col("avg_temp")).alias("peak"),
    ).groupBy(*keys, "start", "end").agg(F.count("*").alias("events"), F.max("peak").alias("peak"))
    order = [F.col("start"), F.col("end")]
    d = block_running_max(add_blocks(spans, keys, F.col("start"), rows_per_block), keys, order, "end", "before")
    opens = F.coalesce(F.col("start") > F.col("before") + F.lit(round(gap * 1000)), F.lit(True))
    d = block_running_sum(d.withColumn("opens", opens.cast("long")), keys, order, "opens", "incident")
    return d.groupBy(*keys, "incident").agg(
        F.min("start").alias("start_ms"), F.max("end").alias("end_ms"), F.sum("events").alias("events"), F.max("peak").alias("peak"),
    ).drop("incident")


def watermark_choice(readings: DataFrame, delays: list[int] = CANDIDATE_DELAYS, size: float = WINDOW_SECONDS,
                     rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For each watermark delay in seconds, the readings that a stream with
    tumbling windows would drop as late, and the windows that this damages or loses."""
    us, size_us = F.unix_micros("ts"), round(size * 1e6)
    rows = readings.select("device", "received_at_ms", "arrival_id", us.alias("us"), floor_div(us, size_us).alias("window"))
    order = [F.col("received_at_ms"), F.col("arrival_id")]
    seen = block_running_max(order_blocks(rows, ["received_at_ms", "arrival_id"], rows_per_block), [], order, "us", "latest")
    behind = F.col("latest") - (F.col("window") + 1) * F.lit(size_us)
    late = [F.count_if(behind >= F.lit(s * 1_000_000)).alias(f"late_{s}") for s in delays]
    windows = seen.groupBy("device", "window").agg(F.count("*").alias("n"), *late)
    total = windows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("readings"), F.count("*").alias("windows"),
        F.array(*[F.struct(F.lit(s).alias("delay_s"), F.coalesce(F.sum(f"late_{s}"), F.lit(0)).alias("late"),
                           F.count_if(F.col(f"late_{s}") > 0).alias("damaged_windows"),
                           F.count_if(F.col(f"late_{s}") == F.col("n")).alias("lost_windows")) for s in delays]).alias("found"))
    return total.select("readings", "windows", F.inline("found")).select(
        "delay_s", "readings", "late", F.try_divide("late", "readings").alias("late_share"), "windows", "damaged_windows", "lost_windows")


def store_reconciliation(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Per UTC date and device, how the delivered keys ``(ts, device)`` compare
    with the stored ones.  The first delivery stands for a repeated key."""
    values = F.struct(*MEASURES)
    delivered = readings.groupBy("ts", "device").agg(F.min_by(values, "arrival_id").alias("sent"))
    both = delivered.join(stored.select("ts", "device", values.alias("kept")), ["ts", "device"], "full_outer")
    sent, kept = F.col("sent").isNotNull(), F.col("kept").isNotNull()
    same = F.col("sent").eqNullSafe(F.col("kept"))
    return both.groupBy(utc_date("ts").alias("date"), "device").agg(
        F.count_if(sent).alias("delivered"), F.count_if(kept).alias("stored"), F.count_if(sent & kept & same).alias("matching"),
        F.count_if(sent & kept & ~same).alias("differing"), F.count_if(~kept).alias("unstored"), F.count_if(~sent).alias("undelivered"))
