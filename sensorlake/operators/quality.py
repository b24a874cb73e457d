"""Data-quality and profile reports over readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ROWS_PER_BLOCK
from ..functions.numeric import floor_div, round_half_up
from ..schemas import MEASURES
from .joins import join_summary, written
from .scans import (
    BLOCK, ROWS_PER_TASK, add_blocks, block_previous, block_running_sum, double_position, drop_blocks, order_blocks, spread,
)


def transport_latency(readings: DataFrame) -> DataFrame:
    """Count, mean (2 decimals, halves up) and max of ``received_at_ms -
    sent_at_ms`` over every delivery with a send time.  The max never goes
    below 0; no rows gives 0, 0.0, 0."""
    lat = (F.col("received_at_ms") - F.col("sent_at_ms")).alias("_lat")
    return readings.filter(F.col("sent_at_ms").isNotNull() & F.col("received_at_ms").isNotNull()) \
        .select(lat).agg(
            F.count(F.lit(1)).alias("count"),
            F.coalesce(round_half_up(F.avg("_lat"), 2), F.lit(0.0)).alias("mean_ms"),
            F.coalesce(F.greatest(F.max("_lat"), F.lit(0)), F.lit(0)).cast("long").alias("max_ms"),
        )


def dropout_report(readings: DataFrame) -> DataFrame:
    """Per device: rows, temperature dropouts (exactly 0.0), missing
    temperatures and the dropout share."""
    return readings.groupBy("device").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("temp") == F.lit(0.0)).alias("dropouts"),
        F.count_if(F.col("temp").isNull()).alias("null_temp"),
    ).withColumn("dropout_share", F.col("dropouts") / F.col("readings"))


def late_arrival_report(readings: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Per device: rows, rows received more than ``delay_ms`` after their
    event time, and the worst lateness."""
    lateness = F.col("received_at_ms") - floor_div(F.unix_micros("ts"), 1000)
    return readings.select("device", lateness.alias("_late")).groupBy("device").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("_late") > F.lit(delay_ms)).alias("late"),
        F.max("_late").alias("max_lateness_ms"),
    )


def device_status(readings: DataFrame, silence_s: float = 60.0, as_of=None) -> DataFrame:
    """Latest reading per device (largest ts, then largest arrival_id), its
    row count and ``live`` / ``silent`` against ``as_of`` (default: the
    latest ts of all readings)."""
    latest = readings.groupBy("device").agg(
        F.max_by(F.struct("ts", "temp", "humidity", "co"), F.struct("ts", "arrival_id")).alias("_l"),
        F.count(F.lit(1)).alias("readings"),
    )
    if as_of is None:
        # The reference instant is a one-row aggregate joined on a constant key.
        ref = readings.agg(F.max("ts").alias("_as_of")).withColumn("_k", F.lit(0))
        latest = latest.withColumn("_k", F.lit(0)).join(F.broadcast(ref), "_k")
    else:
        latest = latest.withColumn("_as_of", F.lit(as_of).cast("timestamp"))
    silence_us = int(round(silence_s * 1e6))
    live = F.unix_micros("_l.ts") >= F.unix_micros("_as_of") - F.lit(silence_us)
    return latest.select(
        "device", F.col("_l.ts").alias("last_ts"), F.col("_l.temp").alias("last_temp"),
        F.col("_l.humidity").alias("last_humidity"), F.col("_l.co").alias("last_co"), "readings",
        F.when(live, F.lit("live")).otherwise(F.lit("silent")).alias("status"),
    )


def long_measures(readings: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """``(device, measure, value)`` rows, one per reading and measure."""
    measures = measures or MEASURES
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return readings.select("device", F.inline(pairs))


def exact_quantiles(values: DataFrame, keys: list[str], value: str, quantiles: list[float],
                    rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Continuous quantiles (linear interpolation at position ``q * (n - 1)``)
    of non-null ``value`` per group, exactly and without holding a group in
    one task.

    The values are first reduced to distinct values with counts (a partial
    aggregation, so repeated readings collapse before any shuffle).  A
    running sum of the counts in value order (a blocked scan) gives each
    distinct value the ranks it covers.  Each group's few wanted ranks are
    then brought to its counted values (a measured summary, broadcast when
    small) and only the values covering a wanted rank are kept.  No group's
    values are held in one task.  Returns the keys and one column ``q_<i>``
    per quantile."""
    return quantiles_from_counts(value_counts(values, keys, value), keys, quantiles, rows_per_block)


def value_counts(values: DataFrame, keys: list[str], value: str, name: str = "value_counts") -> DataFrame:
    """``(keys, _v, _c)``: each distinct non-null ``value`` per group with its
    count, written once to the work folder.  The later steps read the counts
    several times (block sizes, running sum, group sizes); writing them keeps
    the readings to a single scan."""
    v = values.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    return written(v.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")), name)


def quantiles_from_counts(counts: DataFrame, keys: list[str], quantiles: list[float],
                          rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``exact_quantiles`` over value counts from ``value_counts``."""
    c = add_blocks(counts, keys, double_position(F.col("_v")), rows_per_block)
    c = spread(c, [*keys, BLOCK], counts.count(), ROWS_PER_TASK)
    c = drop_blocks(block_running_sum(c, keys, [F.col("_v")], "_c", "_cum"))
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    targets = []
    for i, q in enumerate(quantiles):
        pos = F.lit(float(q)) * (F.col("_n") - F.lit(1)).cast("double")
        lo = F.floor(pos).cast("long")
        hi = F.ceil(pos).cast("long")
        targets.append(F.struct(F.lit(i).alias("_qi"), (lo + 1).alias("_rank"), F.lit("lo").alias("_side"),
                                (pos - lo).alias("_frac")))
        targets.append(F.struct(F.lit(i).alias("_qi"), (hi + 1).alias("_rank"), F.lit("hi").alias("_side"),
                                (pos - lo).alias("_frac")))
    wanted = sizes.select(*keys, F.array(*targets).alias("_targets"))
    first = F.col("_cum") - F.col("_c") + F.lit(1)
    covered = join_summary(c, wanted, keys, name="quantile_ranks").select(
        *keys, "_v",
        F.explode(F.filter("_targets", lambda t: (t["_rank"] >= first) & (t["_rank"] <= F.col("_cum")))).alias("_t"),
    )
    per_q = covered.groupBy(*keys, F.col("_t._qi").alias("_qi")).agg(
        F.max(F.when(F.col("_t._side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_t._side") == "hi", F.col("_v"))).alias("_hi"),
        F.max("_t._frac").alias("_frac"),
    ).withColumn("_q", F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
    return per_q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(f"q_{i}") for i in range(len(quantiles))]
    )


def _with_overall(long: DataFrame) -> DataFrame:
    """Per-device rows plus a copy of every row in the overall group.

    ``_group`` is a non-null group key (the overall rows are told apart by
    ``is_overall``), so joins and the blocked scans can split every group."""
    return long.select(
        F.inline(F.array(
            F.struct(F.col("device").alias("_group"), F.lit(False).alias("is_overall"), "measure", "value"),
            F.struct(F.lit("").alias("_group"), F.lit(True).alias("is_overall"), "measure", "value"),
        ))
    )


def _group_device() -> Column:
    return F.when(F.col("is_overall"), F.lit(None).cast("string")).otherwise(F.col("_group")).alias("device")


def sensor_profile(readings: DataFrame, rows_per_block: int = ROWS_PER_TASK) -> DataFrame:
    """Per device and measure, and over all devices: n, min, max, mean and the
    exact median and 95th percentile (continuous, linear interpolation).  A task
    counts or sorts about ``ROWS_PER_TASK`` values."""
    values = readings.count() * len(MEASURES)
    # The readings are reduced to value counts per device once; the overall rows are made from these.
    counts = spread(long_measures(readings), ["device", "measure", "value"], values, ROWS_PER_TASK).groupBy("device", "measure", "value").agg(F.count("value").alias("n"))
    groups = _with_overall(counts.withColumn("value", F.struct("value", "n")))
    keys = ["_group", "is_overall", "measure"]
    groups = groups.select(*keys, F.col("value.value").alias("_v"), F.col("value.n").alias("_c"))
    groups = spread(groups, [*keys, "_v"], 2 * values, ROWS_PER_TASK)
    groups = written(groups.groupBy(*keys, "_v").agg(F.sum("_c").alias("_c")), "profile_counts")
    n = F.sum("_c")
    stats = groups.groupBy(*keys).agg(n.alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max"), F.try_divide(F.sum(F.col("_v") * F.col("_c")), n).alias("mean"))
    q = quantiles_from_counts(groups.filter(F.col("_v").isNotNull()), keys, [0.5, 0.95], rows_per_block)
    return stats.join(q, on=keys, how="left").select(
        _group_device(), "is_overall", "measure", "n", "min", "max", "mean",
        F.col("q_0").alias("median"), F.col("q_1").alias("p95"))


def sensor_profile_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``sensor_profile`` with ``percentile_approx`` medians and 95th
    percentiles: one pass of mergeable sketches, for full-scale data.  The
    rank error is at most ``n / accuracy``."""
    long = _with_overall(long_measures(readings))
    keys = ["_group", "is_overall", "measure"]
    return long.groupBy(*keys).agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
        F.percentile_approx("value", 0.95, accuracy).alias("p95"),
    ).select(_group_device(), "is_overall", "measure", "n", "min", "max", "mean", "median", "p95")


def threshold_calibration(readings: DataFrame, measure: str = "co",
                          quantiles: list[float] | None = None,
                          rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Candidate thresholds at per-device quantiles of ``measure`` and the
    share of all non-null readings (every device) strictly above each.

    Instead of comparing every candidate with every reading, the readings are
    reduced to distinct values with counts, unioned with the candidates, and
    one running sum in value order (a blocked scan, values before candidates
    on ties) gives each candidate the number of values at or below it."""
    quantiles = quantiles or [0.5, 0.9, 0.95, 0.99]
    per_device = value_counts(readings.select("device", F.col(measure).alias("value")), ["device"], "value")
    cands = quantiles_from_counts(per_device, ["device"], quantiles, rows_per_block)
    cand_rows = cands.select(
        "device",
        F.inline(F.array(*[F.struct(F.lit(float(q)).alias("quantile"), F.col(f"q_{i}").alias("candidate"))
                           for i, q in enumerate(quantiles)])),
    )
    # Count of values <= each candidate: union value counts and candidates in
    # one value-ordered scan, cut into ranges of values.
    counts = per_device.groupBy(F.col("_v").alias("value")).agg(F.sum("_c").alias("_c"))
    total = counts.agg(F.sum("_c").alias("_total")).withColumn("_k", F.lit(0))
    events = counts.select("value", "_c", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("device"),
                           F.lit(None).cast("double").alias("quantile")).unionByName(
        cand_rows.select(F.col("candidate").alias("value"), F.lit(0).cast("long").alias("_c"), F.lit(1).alias("_kind"),
                         "device", "quantile"))
    order = ["value", "_kind"]
    scanned = block_running_sum(order_blocks(events, order, rows_per_block), [], [F.col(c) for c in order], "_c", "_at_or_below")
    fired = drop_blocks(scanned).filter(F.col("_kind") == 1).withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return fired.select(
        "device", "quantile", F.col("value").alias("candidate"),
        ((F.col("_total") - F.col("_at_or_below")) / F.col("_total")).alias("fire_share"),
    )


def silence_gaps(readings: DataFrame, gap_s: float = 30.0, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per device: event-time silences between consecutive readings (ordered
    by ``ts``, then ``arrival_id``) longer than ``gap_s`` seconds.

    Returns the reading count, first and last event time, the number of
    silences over the limit, the longest step between readings and the total
    length of the silences, in seconds.  Repeated deliveries of one instant
    give steps of zero.  The previous reading comes from a blocked ordered
    scan, so a busy device is spread over many tasks."""
    gap_us = int(round(gap_s * 1e6))
    d = readings.filter(F.col("ts").isNotNull()).select("device", "arrival_id", "ts", F.unix_micros("ts").alias("_us"))
    order = [F.col("_us"), F.col("arrival_id")]
    d = add_blocks(d, ["device"], F.col("_us"), rows_per_block)
    d = drop_blocks(block_previous(d, ["device"], order, "_us", "_prev_us"))
    step = F.col("_us") - F.col("_prev_us")
    over = step > F.lit(gap_us)
    return d.groupBy("device").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(over).alias("silences"),
        (F.max(step) / F.lit(1e6)).alias("longest_step_s"),
        (F.coalesce(F.sum(F.when(over, step)), F.lit(0)) / F.lit(1e6)).alias("silent_s"),
    )


# Measured fields whose values decide whether two deliveries of one key agree.
COPY_FIELDS = ["co", "humidity", "light", "lpg", "motion", "smoke", "temp"]


def conflicting_copies(readings: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per device: how the first-wins store treats repeated deliveries.

    For every ``(ts, device)`` key the first delivery (smallest
    ``arrival_id``) is stored.  Reported: delivered rows, distinct keys, keys
    delivered more than once, extra copies, and the copies (and keys) whose
    measured fields differ from the stored copy, which the store drops
    silently.  Nulls compare equal to nulls.

    Three aggregations, each partial before its shuffle: by key and content
    (identical copies collapse at once), by key, then by device.  No join,
    and no key's copies are gathered in one task."""
    fields = fields or COPY_FIELDS
    by_content = readings.filter(F.col("ts").isNotNull()).groupBy("device", "ts", *fields).agg(
        F.count(F.lit(1)).alias("_n"), F.min("arrival_id").alias("_first"))
    by_key = by_content.groupBy("device", "ts").agg(
        F.sum("_n").alias("_copies"), F.min_by("_n", "_first").alias("_agree"))
    differing = F.col("_copies") - F.col("_agree")
    return by_key.groupBy("device").agg(
        F.sum("_copies").alias("delivered"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_copies") > F.lit(1)).alias("repeated_keys"),
        F.sum(F.col("_copies") - F.lit(1)).alias("extra_copies"),
        F.count_if(differing > F.lit(0)).alias("conflicting_keys"),
        F.sum(differing).alias("conflicting_copies"),
    )
