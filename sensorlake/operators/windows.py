"""Windowed rollups of readings per device.

Every rollup returns the same row: ``device``, the seven measure aggregates
(``avg_temp``, ``max_temp``, ``min_temp``, ``avg_humidity``, ``avg_co``,
``avg_lpg``, ``avg_smoke``), ``sample_count`` (rows), ``window_start`` and
``window_end`` in epoch milliseconds and ``event_type`` ``WINDOW_METRICS``.
Aggregates ignore nulls; ``sample_count`` counts every row.

Tumbling and hopping windows are epoch-aligned ``[start, start + size)``
buckets computed with integer arithmetic on epoch microseconds, then a plain
``groupBy(device, start)``: partial aggregation happens before the shuffle
and the key spreads a busy device over many windows.  Sliding windows run over
short slices of time.  Session and count windows are ordered scans; they use the
block helpers of ``sensorlake.operators.scans`` so no device is gathered into
one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ROWS_PER_BLOCK, WINDOW_METRICS, WINDOW_SECONDS
from ..functions.numeric import floor_div
from ..schemas import ROLLUP_COLUMNS
from .scans import ROWS_PER_TASK, add_blocks, block_previous, block_row_number, block_running_max, drop_blocks, spread


def _us(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def rollup_aggregate_pairs() -> list[tuple[str, Column]]:
    """Names and expressions of the seven measure aggregates and the row count."""
    return [
        ("avg_temp", F.avg("temp")),
        ("max_temp", F.max("temp")),
        ("min_temp", F.min("temp")),
        ("avg_humidity", F.avg("humidity")),
        ("avg_co", F.avg("co")),
        ("avg_lpg", F.avg("lpg")),
        ("avg_smoke", F.avg("smoke")),
        ("sample_count", F.count(F.lit(1))),
    ]


def rollup_aggregates() -> list[Column]:
    """The seven measure aggregates and the row count of a rollup."""
    return [expr.alias(name) for name, expr in rollup_aggregate_pairs()]


def _finish(df: DataFrame, extra_first: list[str] | None = None) -> DataFrame:
    cols = [*(extra_first or []), *ROLLUP_COLUMNS]
    return df.withColumn("event_type", F.lit(WINDOW_METRICS)).select(*cols)


def rollup_tumbling(readings: DataFrame, size: float = WINDOW_SECONDS, time_col: str = "ts") -> DataFrame:
    """Fixed, non-overlapping event-time windows of ``size`` seconds."""
    size_us = _us(size)
    us = F.unix_micros(F.col(time_col))
    start_us = us - F.pmod(us, F.lit(size_us))
    return _finish(
        readings.groupBy("device", start_us.alias("_start_us"))
        .agg(*rollup_aggregates())
        .withColumn("window_start", floor_div(F.col("_start_us"), 1000))
        .withColumn("window_end", F.col("window_start") + F.lit(size_us // 1000))
    )


def rollup_arrival_time(readings: DataFrame, size: float = WINDOW_SECONDS) -> DataFrame:
    """Tumbling windows placed by receive time (``received_at_ms``) instead of
    event time, as a processing-time rule engine windows them."""
    size_ms = int(round(size * 1000))
    ms = F.col("received_at_ms")
    start = ms - F.pmod(ms, F.lit(size_ms))
    return _finish(
        readings.filter(ms.isNotNull())
        .groupBy("device", start.alias("window_start"))
        .agg(*rollup_aggregates())
        .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
    )


def rollup_hopping(readings: DataFrame, size: float = WINDOW_SECONDS, step: float | None = 5.0) -> DataFrame:
    """Windows ``[k*step, k*step + size)`` for every integer k.

    Each reading is expanded to the windows that contain it (``size / step``
    copies at most, none when it falls between windows with ``step > size``),
    then grouped by device and window start."""
    if step is None or step <= 0:
        raise ValueError("hopping windows need a positive step")
    size_us, step_us = _us(size), _us(step)
    us = F.unix_micros("ts")
    k_hi = floor_div(us, step_us)
    k_lo = floor_div(us - F.lit(size_us), step_us) + F.lit(1)
    ks = F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi))
    expanded = readings.withColumn("_k", F.explode(ks))
    return _finish(
        expanded.groupBy("device", "_k")
        .agg(*rollup_aggregates())
        .withColumn("window_start", floor_div(F.col("_k") * F.lit(step_us), 1000))
        .withColumn("window_end", floor_div(F.col("_k") * F.lit(step_us) + F.lit(size_us), 1000))
    )


def over_frames(readings: DataFrame, before_us: int, after_us: int, keep: list[str],
                measures: list[tuple[str, str, str]], wanted: Column | None = None, rows_per_block: int = ROWS_PER_TASK) -> DataFrame:
    """Aggregates of each reading's frame: its device's readings from
    ``before_us`` before it to ``after_us`` after it, both ends included.

    ``measures`` are triples of a name, an aggregate (``sum``, ``count``,
    ``min`` or ``max``) and a column.  ``keep`` are the columns to return
    beside them; together they identify a reading.  Readings for which
    ``wanted`` does not hold are in the frames of others, but have none.

    Time is cut into slices as long as a frame, so a frame is always the end
    of one slice and the beginning of the next.  Running aggregates from both
    sides of a slice give these two parts, and cost the same however many
    readings a frame holds.  A task sorts about ``rows_per_block`` records."""
    length = before_us + after_us
    if length <= 0:
        raise ValueError("frames need a length")
    # A record at each end of the frame, and one at the reading unless its frame ends there.
    places = [(-before_us, "from", False), (after_us, "to", after_us == 0)] + [(0, "at", True)] * (after_us != 0)
    us = F.unix_micros("ts")
    records = lambda ends: F.array(*[F.struct((us + F.lit(by)).alias("us"), F.lit(kind).alias("kind"), F.lit(holds).alias("holds")) for by, kind, holds in ends])
    ends = records(places) if wanted is None else F.when(wanted, records(places)).otherwise(records([(0, "at", True)]))
    d = readings.withColumn("_end", F.explode(ends)).withColumn("_slice", floor_div(F.col("_end.us"), length))
    rows = readings.count()
    d = spread(d, ["device", "_slice"], rows * len(places), rows_per_block)
    order, first = F.col("_end.us"), Window.unboundedPreceding
    slices = Window.partitionBy("device", "_slice")
    before, after = slices.orderBy(order).rangeBetween(first, 0), slices.orderBy(order.desc()).rangeBetween(first, 0)
    part = lambda how, c, frame: getattr(F, how)(F.when(F.col("_end.holds"), F.col(c))).over(frame)
    parts = d.select(*keep, "_end", *[
        F.when(F.col("_end.kind") == "to", part(how, c, before)).otherwise(part(how, c, after)).alias(f"_{name}") for name, how, c in measures])
    merged = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
    found = spread(parts.filter(F.col("_end.kind") != "at"), keep, rows * 2, rows_per_block)
    return found.groupBy(*keep).agg(*[merged[how](f"_{name}").alias(name) for name, how, _ in measures])


def rollup_sliding(readings: DataFrame, size: float = WINDOW_SECONDS, delay: float = 0.0, rows_per_block: int = ROWS_PER_TASK,
                   wanted: Column | None = None) -> DataFrame:
    """One rollup per reading (for which ``wanted`` holds) over the device's
    readings with ``ts`` in ``[ts - size, ts + delay]`` (both ends inclusive;
    equal times share a frame).  ``arrival_id`` identifies a reading."""
    size_us, delay_us = _us(size), _us(delay)
    means = ["temp", "humidity", "co", "lpg", "smoke"]
    rows = readings.filter(F.col("ts").isNotNull()).withColumns({"_us": F.unix_micros("ts"), "_one": F.lit(1)})
    rolled = over_frames(rows, size_us, delay_us, ["arrival_id", "device", "_us"], [
        *[(f"{how}_{c}", how, c) for c in means for how in ("sum", "count")],
        ("max_temp", "max", "temp"), ("min_temp", "min", "temp"), ("sample_count", "count", "_one")], wanted, rows_per_block)
    return _finish(
        rolled.withColumns({f"avg_{c}": F.try_divide(f"sum_{c}", f"count_{c}") for c in means})
        .withColumn("window_start", floor_div(F.col("_us") - F.lit(size_us), 1000))
        .withColumn("window_end", floor_div(F.col("_us") + F.lit(delay_us), 1000)),
        extra_first=["arrival_id"],
    )


def rollup_session(readings: DataFrame, gap: float = 5.0, max_duration: float | None = None,
                   rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Bursts of readings separated by more than ``gap`` seconds of silence
    (a gap of exactly ``gap`` continues the session), optionally cut into
    pieces of ``max_duration`` measured from the session's first reading.

    ``window_start`` is the first reading of the piece and ``window_end`` its
    last reading plus ``gap``."""
    gap_us = _us(gap)
    order = [F.col("_us")]
    d = readings.filter(F.col("ts").isNotNull()).withColumn("_us", F.unix_micros("ts"))
    d = add_blocks(d, ["device"], F.col("_us"), rows_per_block)
    d = block_previous(d, ["device"], order, "_us", "_prev_us")
    d = d.withColumn(
        "_start_mark",
        F.when(F.col("_prev_us").isNull() | ((F.col("_us") - F.col("_prev_us")) > F.lit(gap_us)), F.col("_us")),
    )
    d = block_running_max(d, ["device"], order, "_start_mark", "_session", inclusive=True)
    d = drop_blocks(d)
    if max_duration is not None:
        piece = floor_div(F.col("_us") - F.col("_session"), _us(max_duration))
    else:
        piece = F.lit(0).cast("long")
    grouped = d.groupBy("device", "_session", piece.alias("_piece")).agg(
        *rollup_aggregates(), F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us")
    )
    return _finish(
        grouped.withColumn("window_start", floor_div(F.col("_first_us"), 1000))
        .withColumn("window_end", floor_div(F.col("_last_us") + F.lit(gap_us), 1000))
    )


def rollup_count(readings: DataFrame, size: int = 100, step: int | None = None,
                 order_col: str = "arrival_id", rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Windows of ``size`` readings per device, one ending at every ``step``-th
    reading; only full windows.  Readings are numbered per device by
    ``(ts, order_col)``."""
    order = [F.col("ts"), F.col(order_col)]
    d = add_blocks(readings, ["device"], F.unix_micros("ts"), rows_per_block)
    return count_windows(drop_blocks(block_row_number(d, ["device"], order, "_n")), size, step)


def count_windows(numbered: DataFrame, size: int, step: int | None = None, last_id: str | None = None) -> DataFrame:
    """The count windows of readings that have their device's number ``_n``.
    ``last_id`` names a column for the ``arrival_id`` of a window's last reading.

    Each row is copied to the windows that hold it (``ceil(size / step)`` at
    most) and the copies are grouped by ``(device, end_n)``, which spreads a busy
    device over many groups instead of framing it in one task."""
    step = size if step is None else step
    if size < 1 or step < 1:
        raise ValueError("count windows need size >= 1 and step >= 1")
    # Window ends e with e >= size, (e - size) % step == 0 and n <= e <= n + size - 1.
    lo = F.greatest(F.col("_n"), F.lit(size))
    first_end = lo + F.pmod(F.lit(size) - lo, F.lit(step))
    last_end = F.col("_n") + F.lit(size - 1)
    ends = F.when(first_end <= last_end, F.sequence(first_end, last_end, F.lit(step).cast("long")))
    expanded = numbered.withColumn("end_n", F.explode(ends))
    ids = [] if last_id is None else [last_id]
    grouped = expanded.groupBy("device", "end_n").agg(
        *rollup_aggregates(), F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        *[F.max_by("arrival_id", "_n").alias(name) for name in ids]
    ).filter(F.col("sample_count") == F.lit(size))
    return _finish(
        grouped.withColumn("window_start", floor_div(F.unix_micros("_first"), 1000))
        .withColumn("window_end", floor_div(F.unix_micros("_last"), 1000)),
        extra_first=["end_n", *ids],
    ).select("device", "end_n", *[c for c in ROLLUP_COLUMNS if c != "device"], *ids)


def training_windows(clean: DataFrame, size: float = WINDOW_SECONDS) -> DataFrame:
    """Event-time buckets ``floor(ts / size)`` of cleaned readings with ``ts``
    as fractional epoch seconds.  Same aggregates as a rollup, no tag."""
    size_ms = int(round(size * 1000))
    bucket = F.floor(F.col("ts") / F.lit(float(size))).cast("long")
    return (
        clean.groupBy("device", bucket.alias("_bucket"))
        .agg(*rollup_aggregates())
        .withColumn("window_start", F.col("_bucket") * F.lit(size_ms))
        .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
        .select(*[c for c in ROLLUP_COLUMNS if c != "event_type"])
    )


@dataclass(frozen=True)
class WindowSpec:
    """A rollup window: ``kind`` is tumbling, hopping, sliding, session or count.

    ``size`` is seconds (messages for count windows); ``step`` is the hop for
    hopping and count windows; ``delay`` the look-ahead of sliding windows;
    ``gap`` and ``max_duration`` shape session windows."""

    kind: str = "tumbling"
    size: float = WINDOW_SECONDS
    step: float | None = None
    delay: float = 0.0
    gap: float = 5.0
    max_duration: float | None = None

    def apply(self, readings: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
        if self.kind == "tumbling":
            return rollup_tumbling(readings, self.size)
        if self.kind == "hopping":
            if self.step is None:
                raise ValueError("hopping windows need a step")
            return rollup_hopping(readings, self.size, self.step)
        if self.kind == "sliding":
            return rollup_sliding(readings, self.size, self.delay).drop("arrival_id")
        if self.kind == "session":
            return rollup_session(readings, self.gap, self.max_duration, rows_per_block)
        if self.kind == "count":
            step = None if self.step is None else int(self.step)
            return rollup_count(readings, int(self.size), step, rows_per_block=rows_per_block).drop("end_n")
        raise ValueError(f"unknown window type: {self.kind}")
