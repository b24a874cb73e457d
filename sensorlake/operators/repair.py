"""Repair of faulty readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ROWS_PER_BLOCK
from .scans import add_blocks, block_running_max, drop_blocks


def is_sound(temp: Column) -> Column:
    """Whether a temperature was measured: present, a number and not the exact 0.0 of a dropout."""
    return F.coalesce(~F.isnan(temp) & (temp != F.lit(0.0)), F.lit(False))


def _nearest(rows: DataFrame, forwards: bool, name: str, rows_per_block: int) -> DataFrame:
    """Time and temperature of the device's nearest sound reading up to each
    reading, or from it on.  Seen from a reading, the latest of the sound ones
    before it is the nearest, so it is a running maximum."""
    place = F.col("_us") if forwards else -F.col("_us")
    known = rows.withColumns({"_place": place, "_known": F.when(F.col("_sound"), F.struct(place.alias("place"), "temp"))})
    d = add_blocks(known, ["device"], F.col("_place"), rows_per_block)
    # Sound readings of the same moment come first.
    order = [F.col("_place"), F.col("_sound").desc()]
    return drop_blocks(block_running_max(d, ["device"], order, "_known", name, inclusive=True)).drop("_place", "_known")


def interpolate_dropouts(readings: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``ts``, ``device``, ``temp`` and ``repaired`` of every reading.

    A missing, NaN or exactly zero temperature gives way to the value at its
    time on the straight line between the device's nearest sound readings
    before and after it, or to null if one of the two is missing."""
    rows = readings.select("ts", "device", "temp", F.unix_micros("ts").alias("_us"), is_sound(F.col("temp")).alias("_sound"))
    d = _nearest(_nearest(rows, True, "_before", rows_per_block), False, "_after", rows_per_block)
    low, high = F.col("_before.temp"), F.col("_after.temp")
    start, end = F.col("_before.place"), -F.col("_after.place")
    line = F.when(end == start, low).otherwise(low + (high - low) * F.try_divide(F.col("_us") - start, end - start))
    # Rounding may lead a hair outside the two readings.
    between = F.when(low.isNotNull() & high.isNotNull(), F.least(F.greatest(line, F.least(low, high)), F.greatest(low, high)))
    temp = F.when(F.col("_sound"), F.col("temp")).otherwise(between)
    return d.select("ts", "device", temp.alias("temp"), (~F.col("_sound") & between.isNotNull()).alias("repaired"))
