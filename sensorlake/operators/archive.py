"""Rollups of stored readings by minute, hour and day, kept as parts.

A part is what one load added to one period: sums, counts, extremes.  Parts of
a period merge into its rollup, so a load writes only the periods it touches
and never rereads the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import floor_div

PERIODS_MS = {"minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
MEANS = ["temp", "humidity", "co", "lpg", "smoke"]


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    sums = [f"{how}_{c}" for c in MEANS for how in ("sum", "count")]
    return parts.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in (*sums, "sample_count")], F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
        F.count(F.lit(1)).alias("parts"))


def rollup_parts(rows: DataFrame) -> DataFrame:
    """One part for each resolution, device and period that ``rows`` touch.
    Missing and NaN values don't count.  Hours and days come from the minutes."""
    value = {c: F.when(~F.isnan(c), F.col(c)) for c in MEANS}
    minutes = rows.groupBy("device", floor_div(F.unix_micros("ts"), PERIODS_MS["minute"] * 1000).alias("minute")).agg(
        *[x for c in MEANS for x in (F.sum(value[c]).alias(f"sum_{c}"), F.count(value[c]).alias(f"count_{c}"))],
        F.max(value["temp"]).alias("max_temp"), F.min(value["temp"]).alias("min_temp"), F.count(F.lit(1)).alias("sample_count"))
    start = F.col("minute") * F.lit(PERIODS_MS["minute"])
    periods = F.array(*[F.struct(F.lit(name).alias("resolution"), (start - F.pmod(start, F.lit(ms))).alias("window_start")) for name, ms in PERIODS_MS.items()])
    return _merged(minutes.select("*", F.inline(periods)), "resolution", "device", "window_start").drop("parts")


def rollups_of_parts(parts: DataFrame) -> DataFrame:
    """The rollup of every period, with the number of loads that added to it."""
    length = F.element_at(F.create_map(*[F.lit(x) for pair in PERIODS_MS.items() for x in pair]), F.col("resolution"))
    mean = lambda c: F.try_divide(f"sum_{c}", f"count_{c}").alias(f"avg_{c}")
    return _merged(parts, "resolution", "device", "window_start").select(
        "resolution", "device", "window_start", (F.col("window_start") + length).alias("window_end"), mean("temp"), "max_temp", "min_temp",
        *[mean(c) for c in MEANS[1:]], "sample_count", F.col("parts").alias("loads"))
