"""Forecaster inputs: rollup histories, lag features, samples and splits.

A device's history is its last ``lag`` rollups.  Rather than framing each
device in one window task, rollups are numbered per device with the blocked
scan, every rollup is copied to the ``lag`` positions whose history holds it,
and the copies are grouped by ``(device, position)``: a shuffle keyed by a
value that spreads a busy device evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LAG_WINDOWS, ROWS_PER_BLOCK, WINDOW_METRICS
from ..functions.devices import base_device, one_hot_columns
from ..schemas import HISTORY, HISTORY_ELEMENT
from .joins import join_summary, written
from .scans import add_blocks, block_row_number, block_running_sum, drop_blocks

HISTORY_FIELDS = [f.name for f in HISTORY_ELEMENT.fields]


def history_element() -> Column:
    return F.struct(*[F.col(c).cast("double").alias(c) for c in HISTORY_FIELDS])


def _sorted_history(items: Column) -> Column:
    """Elements ``struct(_pos, avg_temp, ...)`` sorted by ``_pos``, without ``_pos``."""
    return F.transform(F.array_sort(items), lambda x: F.struct(*[x[c].alias(c) for c in HISTORY_FIELDS]))


def rollup_history(rollups: DataFrame, lag: int = LAG_WINDOWS, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For each rollup: the device's last ``lag`` rollups up to and including
    it in ``(window_end, msg_id)`` order, oldest first; ``full`` when there
    are ``lag`` of them."""
    r = rollups.filter(F.col("device").isNotNull() & F.col("window_end").isNotNull())
    d = add_blocks(r, ["device"], F.col("window_end"), rows_per_block)
    d = drop_blocks(block_row_number(d, ["device"], [F.col("window_end"), F.col("msg_id")], "_n"))
    copies = d.select(
        "device", "msg_id", "window_end", "_n", history_element().alias("_e"),
        F.explode(F.sequence(F.col("_n"), F.col("_n") + F.lit(lag - 1))).alias("_target"),
    )
    grouped = copies.groupBy("device", "_target").agg(
        F.collect_list(F.struct(F.col("_n").alias("_pos"), *[F.col(f"_e.{c}").alias(c) for c in HISTORY_FIELDS]))
        .alias("_items"),
        F.max_by("msg_id", "_n").alias("msg_id"),
        F.max_by("window_end", "_n").alias("window_end"),
        F.max("_n").alias("_last"),
    ).filter(F.col("_last") == F.col("_target"))
    return grouped.select(
        "msg_id", "device", "window_end", _sorted_history(F.col("_items")).alias("history"),
    ).withColumn("full", F.size("history") == F.lit(lag))


def detection_time_ms(ts_col: str = "ts") -> Column:
    """A detection's time: its window end, else its reading time in ms."""
    return F.coalesce(F.col("window_end"), F.floor(F.col(ts_col) * F.lit(1000.0)).cast("long"))


def asof_history(events: DataFrame, lag: int = LAG_WINDOWS, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Each detection (every event that is not a ``WINDOW_METRICS`` rollup)
    with the last ``lag`` rollups of its device whose window ended by the
    detection's time, its own window included; oldest first.

    Rollups and detections are merged into one time-ordered scan per device
    (rollups first on ties) whose running rollup count gives each detection
    the number ``c`` of rollups it has seen; it then joins rollups
    ``c - lag + 1 .. c`` by ``(device, number)``."""
    is_rollup = F.col("event_type").eqNullSafe(F.lit(WINDOW_METRICS))
    detections = events.filter(~is_rollup).withColumn("detection_time_ms", detection_time_ms())
    # Rollups and detections come from one pass over the events.
    scan = events.select(
        "device", "msg_id", is_rollup.alias("_r"),
        F.when(is_rollup, F.col("window_end")).otherwise(detection_time_ms()).alias("_t"),
        F.when(is_rollup, history_element()).alias("_e"),
    ).filter(F.col("device").isNotNull() & F.col("_t").isNotNull()).select(
        "device", "_t", F.when(F.col("_r"), F.lit(0)).otherwise(F.lit(1)).alias("_kind"), "msg_id",
        F.when(F.col("_r"), F.lit(1)).otherwise(F.lit(0)).alias("_one"), "_e",
    )
    d = add_blocks(scan, ["device"], F.col("_t"), rows_per_block)
    d = drop_blocks(block_running_sum(d, ["device"], [F.col("_t"), F.col("_kind"), F.col("msg_id")], "_one", "_c"))
    # The numbered scan feeds both sides of the history join; writing it
    # once keeps the events to one pass for the scan.
    d = written(d, "asof_scan")
    numbered = d.filter(F.col("_kind") == 0).select("device", F.col("_c").alias("_n"), "_e")
    wants = d.filter((F.col("_kind") == 1) & (F.col("_c") > 0)).select(
        "msg_id", "device",
        F.explode(F.sequence(F.greatest(F.col("_c") - F.lit(lag - 1), F.lit(1)), F.col("_c"))).alias("_n"),
    )
    found = wants.join(numbered, ["device", "_n"]).groupBy("msg_id").agg(
        F.collect_list(F.struct(F.col("_n").alias("_pos"), *[F.col(f"_e.{c}").alias(c) for c in HISTORY_FIELDS]))
        .alias("_items"))
    empty = F.array().cast(HISTORY)
    out = detections.join(found, "msg_id", "left")
    history = F.coalesce(_sorted_history(F.col("_items")), empty)
    return out.select(
        *[c for c in detections.columns if c != "_items"],
        history.alias("history"),
    ).withColumn("history_ready", F.size("history") == F.lit(lag))


def history_is_complete(history: Column, lag: int = LAG_WINDOWS) -> Column:
    """True when the history has ``lag`` non-null elements with no null field."""
    return (F.size(history) == F.lit(lag)) & F.forall(
        history,
        lambda e: e.isNotNull() & e["avg_temp"].isNotNull() & e["avg_humidity"].isNotNull()
        & e["avg_co"].isNotNull() & e["max_temp"].isNotNull(),
    )


def lag_feature_columns(history: Column, base: Column, devices: list[str], lag: int = LAG_WINDOWS) -> list[Column]:
    """The forecaster features of a ``lag``-long history (index 0 the oldest):
    ``t*``, ``h*``, ``c*`` lags of mean temperature, humidity and CO, the
    newest max temperature, mean, population deviation and trend of the mean
    temperature, and the base device one-hot code."""
    # get() is null past the end, so short histories give null features.
    elems = [F.get(history, F.lit(i)) for i in range(lag)]
    temps = [e["avg_temp"] for e in elems]
    cols = [t.alias(f"t{i}") for i, t in enumerate(temps)]
    cols += [e["avg_humidity"].alias(f"h{i}") for i, e in enumerate(elems)]
    cols += [e["avg_co"].alias(f"c{i}") for i, e in enumerate(elems)]
    total = temps[0]
    for t in temps[1:]:
        total = total + t
    mean = total / F.lit(float(lag))
    sq = (temps[0] - mean) * (temps[0] - mean)
    for t in temps[1:]:
        sq = sq + (t - mean) * (t - mean)
    cols += [
        elems[lag - 1]["max_temp"].alias("max_temp_last"),
        mean.alias("temp_mean"),
        F.sqrt(sq / F.lit(float(lag))).alias("temp_std"),
        (temps[lag - 1] - temps[0]).alias("temp_trend"),
    ]
    cols += one_hot_columns(base, devices)
    return cols


def lag_features(requests: DataFrame, devices: list[str], lag: int = LAG_WINDOWS) -> DataFrame:
    """Features of every request whose history is complete."""
    ok = requests.filter(history_is_complete(F.col("history"), lag))
    return ok.select("request_id", *lag_feature_columns(F.col("history"), base_device("device"), devices, lag))


def training_samples(windows: DataFrame, devices: list[str], lag: int = LAG_WINDOWS,
                     rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """One sample per window ``w_i`` with ``i >= lag`` in each device's
    ``window_start`` order: the features of ``w_{i-lag} .. w_{i-1}`` and the
    label ``w_i.avg_temp``.  A device with n windows gives ``max(n - lag, 0)``.

    Every window is copied to the ``lag + 1`` samples that read it and the
    copies are grouped by ``(device, sample)``."""
    d = add_blocks(windows, ["device"], F.col("window_start"), rows_per_block)
    d = drop_blocks(block_row_number(d, ["device"], [F.col("window_start")], "_n"))
    copies = d.select(
        "device", "_n", "window_start", "avg_temp", history_element().alias("_e"),
        F.explode(F.sequence(F.col("_n"), F.col("_n") + F.lit(lag))).alias("_i"),
    )
    grouped = copies.filter(F.col("_i") > F.lit(lag)).groupBy("device", "_i").agg(
        F.collect_list(F.when(F.col("_n") < F.col("_i"), F.struct(
            F.col("_n").alias("_pos"), *[F.col(f"_e.{c}").alias(c) for c in HISTORY_FIELDS]))).alias("_items"),
        F.max(F.when(F.col("_n") == F.col("_i"), F.col("avg_temp"))).alias("label"),
        F.max(F.when(F.col("_n") == F.col("_i"), F.col("window_start"))).alias("target_start"),
        F.count_if(F.col("_n") == F.col("_i")).alias("_has_label"),
    ).filter(F.col("_has_label") == 1)
    hist = _sorted_history(F.col("_items"))
    return grouped.select(
        "device", "target_start",
        *lag_feature_columns(hist, base_device("device"), devices, lag),
        "label",
    )


def chrono_split(samples: DataFrame, train: float = 0.70, val: float = 0.15,
                 rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per device in ``target_start`` order (0-based position r of n):
    ``train`` if r < int(n*train), ``validation`` if r < int(n*(train+val)),
    else ``test``; shares in double arithmetic."""
    d = add_blocks(samples, ["device"], F.col("target_start"), rows_per_block)
    d = drop_blocks(block_row_number(d, ["device"], [F.col("target_start")], "_r"))
    sizes = d.groupBy("device").agg(F.max("_r").alias("_size"))
    r = F.col("_r") - F.lit(1)
    n = F.col("_size").cast("double")
    val_end = round(train + val, 12)
    split = (
        F.when(r < F.floor(n * F.lit(train)), F.lit("train"))
        .when(r < F.floor(n * F.lit(val_end)), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return join_summary(d, sizes, ["device"], name="split_sizes").withColumn("split", split).drop("_r", "_size")
