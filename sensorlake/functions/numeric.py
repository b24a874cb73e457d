"""Time and rounding expressions.

All time arithmetic is integral on epoch microseconds or milliseconds, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column | int) -> Column:
    """Integral division rounding toward negative infinity."""
    b = F.lit(b) if isinstance(b, int) else b
    return F.call_function("div", a - F.pmod(a, b), b)


def ts_micros(ts: Column | str) -> Column:
    return F.unix_micros(col_of(ts))


def ts_seconds(ts: Column | str) -> Column:
    """Event time as fractional epoch seconds (microsecond fraction)."""
    return F.unix_micros(col_of(ts)) / F.lit(1e6)


def ts_floor_ms(ts: Column | str) -> Column:
    """Event time as whole epoch milliseconds, rounded down."""
    return floor_div(F.unix_micros(col_of(ts)), 1000)


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """Fractional epoch seconds to a timestamp, rounded to the nearest
    microsecond.  Null, NaN and out-of-range values give null."""
    s = col_of(seconds)
    return F.when(
        F.abs(s) < F.lit(1e13), F.timestamp_micros(F.round(s * F.lit(1e6)).cast("long"))
    )


def round_half_up(x: Column | str, decimals: int) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d``: halves go up, in double arithmetic."""
    scale = float(10 ** decimals)
    return F.floor(col_of(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def to_epoch_ms(value: Column | str) -> Column:
    """Mixed epoch values to milliseconds: below 1e12 means seconds.
    Rounded half up to a whole millisecond. Null stays null."""
    v = col_of(value).cast("double")
    ms = F.when(v < F.lit(1e12), v * F.lit(1000.0)).otherwise(v)
    return F.floor(ms + F.lit(0.5)).cast("long")


def second_bucket_ms(ms: Column | str) -> Column:
    """Milliseconds rounded to the nearest second, halves up, still in ms."""
    return (F.floor(col_of(ms) / F.lit(1000.0) + F.lit(0.5)) * F.lit(1000)).cast("long")


def utc_clock(ms: Column | str) -> Column:
    """``HH:mm:ss`` of an epoch millisecond value in UTC."""
    secs = floor_div(col_of(ms).cast("long"), 1000)
    day = F.pmod(secs, F.lit(86400))
    return F.when(
        secs.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            (day / 3600).cast("int"),
            (F.pmod(day, F.lit(3600)) / 60).cast("int"),
            F.pmod(day, F.lit(60)).cast("int"),
        ),
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(col_of(ts)), 86_400_000_000).cast("int"))
