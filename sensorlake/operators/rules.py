"""Detection rules over readings and rollups.

A rule is a tag and a ``Column`` predicate.  The rule set computes its
rollups once, tags each rollup with every rule it fires (``explode`` of the
matching tags) and appends the per-reading ``HIGH_CO`` detections with
``unionByName``: one aggregation shared by all window rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    CO_HIGH, HEAT_DRYING, HIGH_CO, HUMIDITY_LOW, RATE_OF_CHANGE, SUSTAINED_HIGH_TEMP, SUSTAINED_TEMP,
    TEMP_HIGH, TEMP_RISE, WINDOW_METRICS, WINDOW_SECONDS,
)
from ..functions.numeric import ts_seconds
from ..schemas import EVENT_COLUMNS, ROLLUP_COLUMNS
from .windows import WindowSpec, over_frames


def high_co(readings: DataFrame, threshold: float = CO_HIGH) -> DataFrame:
    """One ``HIGH_CO`` event per reading with ``co > threshold`` (strict; no
    debounce, so repeated deliveries fire again)."""
    return readings.filter(F.col("co") > F.lit(threshold)).select(
        "arrival_id", "device", "co", "temp", ts_seconds("ts").alias("ts"),
        F.lit(HIGH_CO).alias("event_type"),
    )


def rising_temp(readings: DataFrame, size: float = WINDOW_SECONDS, rise: float = TEMP_RISE) -> DataFrame:
    """One event per reading more than ``rise`` °C warmer than its device's
    lowest temperature in the ``size`` seconds before it.  Dropouts (no
    temperature, or exactly 0.0) are ignored."""
    known = readings.filter(F.col("temp") != F.lit(0.0))
    lows = over_frames(known, round(size * 1e6), -1, ["arrival_id", "device", "ts", "temp"], [("low", "min", "temp")])
    return lows.filter(F.col("temp") - F.col("low") > F.lit(rise)).select(
        "arrival_id", "device", ts_seconds("ts").alias("ts"), "temp", "low", F.lit(RATE_OF_CHANGE).alias("event_type"))


def sustained_predicate(threshold: float = SUSTAINED_TEMP) -> Column:
    return F.col("avg_temp") > F.lit(threshold)


def heat_drying_predicate(temp_high: float = TEMP_HIGH, humidity_low: float = HUMIDITY_LOW) -> Column:
    return (F.col("avg_temp") > F.lit(temp_high)) & (F.col("avg_humidity") < F.lit(humidity_low))


def sustained_high_temp(rollups: DataFrame, threshold: float = SUSTAINED_TEMP) -> DataFrame:
    """Rollups whose window mean temperature is above ``threshold``."""
    return rollups.filter(sustained_predicate(threshold)).withColumn("event_type", F.lit(SUSTAINED_HIGH_TEMP))


def heat_drying(rollups: DataFrame, temp_high: float = TEMP_HIGH, humidity_low: float = HUMIDITY_LOW) -> DataFrame:
    """Rollups both hotter than ``temp_high`` and drier than ``humidity_low``."""
    return rollups.filter(heat_drying_predicate(temp_high, humidity_low)).withColumn(
        "event_type", F.lit(HEAT_DRYING)
    )


def default_window_rules(sustained_temp: float = SUSTAINED_TEMP, temp_high: float = TEMP_HIGH,
                         humidity_low: float = HUMIDITY_LOW) -> list[tuple[str, Column]]:
    """The window rules of the default rule set: every rollup is published,
    then the two heat rules."""
    return [
        (WINDOW_METRICS, F.lit(True)),
        (SUSTAINED_HIGH_TEMP, sustained_predicate(sustained_temp)),
        (HEAT_DRYING, heat_drying_predicate(temp_high, humidity_low)),
    ]


def tag_rollups(rollups: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One copy of each rollup per window rule it fires, tagged by the rule."""
    tags = F.filter(
        F.array(*[F.when(pred, F.lit(tag)) for tag, pred in rules]), lambda t: t.isNotNull()
    )
    return rollups.drop("event_type").withColumn("event_type", F.explode(tags))


def rule_events(readings: DataFrame, window: WindowSpec = WindowSpec(), co_high: float = CO_HIGH,
                sustained_temp: float = SUSTAINED_TEMP, temp_high: float = TEMP_HIGH,
                humidity_low: float = HUMIDITY_LOW, rows_per_block: int | None = None) -> DataFrame:
    """Rollups tagged ``WINDOW_METRICS``, a copy per heat rule fired and the
    ``HIGH_CO`` rows, merged as UNION ALL in one event shape."""
    kwargs = {} if rows_per_block is None else {"rows_per_block": rows_per_block}
    rollups = window.apply(readings, **kwargs).select(*ROLLUP_COLUMNS)
    tagged = tag_rollups(rollups, default_window_rules(sustained_temp, temp_high, humidity_low))
    detections = high_co(readings, co_high).drop("arrival_id")
    return tagged.unionByName(detections, allowMissingColumns=True).select(*EVENT_COLUMNS)


def route_events(events: DataFrame) -> DataFrame:
    """``history`` for rollups (type exactly ``WINDOW_METRICS``), ``alert`` for
    every other type, unknown and null included."""
    return events.withColumn(
        "route",
        F.when(F.col("event_type").eqNullSafe(F.lit(WINDOW_METRICS)), F.lit("history")).otherwise(F.lit("alert")),
    )


def window_rule_hit_rate(rollups: DataFrame, sustained_temp: float = SUSTAINED_TEMP, temp_high: float = TEMP_HIGH,
                         humidity_low: float = HUMIDITY_LOW) -> DataFrame:
    """Per device and over all devices: rollup windows, how many fire the
    sustained-heat and the heat-and-drying rules, and their shares, for
    calibrating the window thresholds.  A window without a mean does not
    fire.  ``is_total`` marks the overall row."""
    sustained = F.coalesce(sustained_predicate(sustained_temp), F.lit(False))
    drying = F.coalesce(heat_drying_predicate(temp_high, humidity_low), F.lit(False))
    grouped = rollups.rollup("device").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(sustained).alias("sustained_high_temp"),
        F.count_if(drying).alias("heat_drying"),
    )
    return grouped.select(
        "device", (F.col("_g") == F.lit(1)).alias("is_total"), "windows", "sustained_high_temp", "heat_drying",
        (F.col("sustained_high_temp") / F.col("windows")).alias("sustained_share"),
        (F.col("heat_drying") / F.col("windows")).alias("heat_drying_share"),
    )
