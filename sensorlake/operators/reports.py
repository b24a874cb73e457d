"""Reports over decoded rule events and the alert log: counters, feeds,
lookups and forecast checks that a dashboard shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import LAG_WINDOWS, ROWS_PER_BLOCK, SNAPSHOT_CAPACITY, WINDOW_METRICS
from ..functions.numeric import round_half_up, utc_clock
from .joins import join_summary
from .quality import exact_quantiles
from .scans import add_blocks, block_previous, drop_blocks


def _is_rollup() -> Column:
    return F.col("event_type").eqNullSafe(F.lit(WINDOW_METRICS))


def _one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast join
    on a constant key; the right side has exactly one row)."""
    return df.withColumn("_k", F.lit(0)).join(F.broadcast(one_row.withColumn("_k", F.lit(0))), "_k").drop("_k")


def event_counts(events: DataFrame) -> DataFrame:
    """Events per type (null is its own group) and a total row, in one
    aggregation with ``rollup``."""
    return events.rollup("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.grouping("event_type").alias("_g")
    ).select("event_type", (F.col("_g") == 1).alias("is_total"), "events")


def buffer_depth(events: DataFrame, lag: int = LAG_WINDOWS) -> DataFrame:
    """Rollups a device's forecast history holds: rollups seen, capped at ``lag``."""
    return events.filter(_is_rollup() & F.col("device").isNotNull()).groupBy("device").agg(
        F.least(F.count(F.lit(1)), F.lit(lag)).cast("int").alias("depth")
    )


def feed_totals(events: DataFrame, alerts: DataFrame, capacity: int = SNAPSHOT_CAPACITY) -> DataFrame:
    """Dashboard totals over events and alerts; two partial aggregates summed."""
    zero = F.lit(0).cast("long")
    ev = events.agg(F.count(F.lit(1)).alias("events"), zero.alias("alerts"), zero.alias("alerts_with_forecast"))
    al = alerts.agg(
        zero.alias("events"), F.count(F.lit(1)).alias("alerts"),
        F.count("forecast_next_avg_temp").alias("alerts_with_forecast"),
    )
    totals = ev.unionByName(al).agg(*[F.sum(c).cast("long").alias(c) for c in ("events", "alerts", "alerts_with_forecast")])
    devices = alerts.agg(F.count_distinct("device").alias("devices_with_alert"))
    return _one_row_join(totals, devices).select(
        "events", "alerts", "alerts_with_forecast",
        F.least("events", F.lit(capacity)).cast("long").alias("events_retained"),
        F.least("alerts", F.lit(capacity)).cast("long").alias("alerts_retained"),
        "devices_with_alert",
    )


def event_rate(events: DataFrame, span_ms: int = 5000, as_of: int | None = None) -> DataFrame:
    """Events received in ``[as_of - span, as_of]`` and per second.  ``as_of``
    defaults to the latest receive time."""
    if as_of is None:
        ref = events.agg(F.max("received_at_ms").alias("as_of"))
    else:
        ref = events.sparkSession.range(1).select(F.lit(as_of).cast("long").alias("as_of"))
    within = _one_row_join(events.select("received_at_ms"), ref).filter(
        F.col("received_at_ms").between(F.col("as_of") - F.lit(span_ms), F.col("as_of"))
    ).agg(F.count(F.lit(1)).alias("events"))
    return _one_row_join(ref, within).select(
        "as_of", "events", (F.col("events") / F.lit(span_ms / 1000.0)).alias("per_second")
    )


UNKNOWN_MEANING = "Detected event."
UNKNOWN_SEVERITY = "notable"


def event_severity(events: DataFrame, types: DataFrame) -> DataFrame:
    """Label, meaning and severity from the event type lookup (a fixed table
    of a few rows, broadcast).  An unknown type is its own label."""
    lookup = types.select(F.col("event_type").alias("_t"), "label", "meaning", "severity")
    joined = events.join(F.broadcast(lookup), F.col("event_type") == F.col("_t"), "left")
    return joined.select(
        "msg_id", "event_type",
        F.coalesce("label", "event_type").alias("label"),
        F.coalesce("meaning", F.lit(UNKNOWN_MEANING)).alias("meaning"),
        F.coalesce("severity", F.lit(UNKNOWN_SEVERITY)).alias("severity"),
    )


def event_mix(events: DataFrame) -> DataFrame:
    """Share of each event type per device and over all devices.  The shares
    divide aggregated counts (a few rows per device), never raw events."""
    per = events.groupBy("device", "event_type").agg(F.count(F.lit(1)).alias("events"))
    per = per.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("device")))
    overall = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    overall = _one_row_join(overall, events.agg(F.count(F.lit(1)).alias("_all"))).withColumn(
        "share", F.col("events") / F.col("_all"))
    return per.select("device", F.lit(False).alias("is_overall"), "event_type", "events", "share").unionByName(
        overall.select(F.lit(None).cast("string").alias("device"), F.lit(True).alias("is_overall"), "event_type",
                       "events", "share"))


def _last_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The last ``n`` rows in ``order`` with ``position`` 1 the oldest kept.
    ``orderBy().limit()`` plans a bounded top-k; numbering its ``n`` rows is a
    bounded step."""
    top = df.orderBy(*[c.desc() for c in order]).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_events(events: DataFrame, limit: int = 50, capacity: int = SNAPSHOT_CAPACITY) -> DataFrame:
    """The most recent decoded events by arrival (msg_id), oldest first."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    n = min(limit, capacity)
    return _last_n(events, [F.col("msg_id")], n).select("position", "msg_id", "device", "event_type", "received_at_ms")


def recent_alerts(alerts: DataFrame, limit: int = 50, capacity: int = SNAPSHOT_CAPACITY) -> DataFrame:
    """The most recent archived alerts by (ts, alert_id), oldest first."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    n = min(limit, capacity)
    return _last_n(alerts, [F.col("ts"), F.col("alert_id")], n).select(
        "position", "alert_id", "ts", "device", "event_type", "forecast_next_avg_temp", "message")


def forecast_history(alerts: DataFrame, limit: int = 100, capacity: int = SNAPSHOT_CAPACITY) -> DataFrame:
    """Per device its last ``min(limit, capacity)`` alerts as forecast points,
    rank 1 the newest.  A row-number filter per device plans a window group
    limit, which trims each device to ``n`` rows before the shuffle."""
    n = min(limit, capacity)
    w = Window.partitionBy("device").orderBy(F.col("ts").desc(), F.col("alert_id").desc())
    return alerts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= F.lit(n)).select(
        "device", "rank", "alert_id", "ts", "actual_avg_temp", "forecast_next_avg_temp", "forecast_available",
        "model_version")


def event_feed(events: DataFrame, hide_routine: bool = False, size: int = 60) -> DataFrame:
    """The dashboard feed: the last ``size`` events by arrival, newest first,
    with display time, temperature (1 decimal, °C) and CO (4 decimals)."""
    if hide_routine:
        events = events.filter(~_is_rollup())
    top = events.orderBy(F.col("msg_id").desc()).limit(size)
    temp = round_half_up(F.coalesce("avg_temp", "temp"), 1)
    co = round_half_up(F.coalesce("avg_co", "co"), 4)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("msg_id").desc())).cast("int").alias("rank"),
        "msg_id", "device", "event_type",
        F.coalesce(F.col("window_end"), F.round(F.col("ts") * F.lit(1000.0)).cast("long")).alias("time_ms"),
        F.when(temp.isNotNull(), F.format_string("%.1f°C", temp)).alias("temp_text"),
        F.when(co.isNotNull(), F.format_string("%.4f", co)).alias("co_text"),
    )


def device_list(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Distinct devices of events and alerts, sorted, flagged when they have a rollup."""
    ev = events.filter(F.col("device").isNotNull()).select("device", _is_rollup().alias("_r"))
    al = alerts.filter(F.col("device").isNotNull()).select("device", F.lit(False).alias("_r"))
    return ev.unionByName(al).groupBy("device").agg(F.bool_or("_r").alias("has_rollup")).orderBy("device")


def window_audit(events: DataFrame, size_ms: int = 10_000, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Width, step from the previous window, contiguity, merged windows and
    breaks of each device's rollup windows in (window_start, msg_id) order."""
    rollups = events.filter(
        _is_rollup() & F.col("device").isNotNull() & F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    ).select("msg_id", "device", "window_start", "window_end")
    order = [F.col("window_start"), F.col("msg_id")]
    d = add_blocks(rollups, ["device"], F.col("window_start"), rows_per_block)
    d = block_previous(d, ["device"], order, "window_start", "_prev_start")
    d = drop_blocks(block_previous(d, ["device"], order, "window_end", "_prev_end"))
    return d.select(
        "msg_id", "device", "window_start", "window_end",
        (F.col("window_end") - F.col("window_start")).alias("width_ms"),
        (F.col("window_start") - F.col("_prev_start")).alias("step_ms"),
        (F.col("window_start") == F.col("_prev_end")).alias("contiguous"),
        ((F.col("window_end") - F.col("window_start")) > F.lit(size_ms)).alias("merged"),
        (F.col("window_start") > F.col("_prev_end")).alias("gap_before"),
    )


def _mixed_ms(value: Column) -> Column:
    v = value.cast("double")
    return F.when(v < F.lit(1e12), v * F.lit(1000.0)).otherwise(v)


def _bucket(ms: Column) -> Column:
    return (F.floor(ms / F.lit(1000.0) + F.lit(0.5)) * F.lit(1000)).cast("long")


def normalize_time(alerts: DataFrame) -> DataFrame:
    """Mixed epoch seconds or milliseconds to second-rounded milliseconds and
    an ``HH:mm:ss`` UTC clock label."""
    ts_bucket = _bucket(_mixed_ms(F.col("ts")))
    return alerts.select(
        "alert_id", ts_bucket.alias("ts_bucket_ms"), _bucket(_mixed_ms(F.col("window_end"))).alias("end_bucket_ms"),
        utc_clock(ts_bucket).alias("clock"),
    )


def forecast_delta(alerts: DataFrame) -> DataFrame:
    """Forecast minus actual, its direction and a signed label such as ``+0.5°C``."""
    both = alerts.filter(F.col("actual_avg_temp").isNotNull() & F.col("forecast_next_avg_temp").isNotNull())
    delta = F.col("forecast_next_avg_temp") - F.col("actual_avg_temp")
    d = both.select("alert_id", delta.alias("delta"))
    sign = F.when(F.col("delta") > F.lit(0.0), F.lit("+")).otherwise(F.lit(""))
    return d.select(
        "alert_id", "delta",
        F.when(F.col("delta") > F.lit(0.05), F.lit("up")).when(F.col("delta") < F.lit(-0.05), F.lit("down"))
        .otherwise(F.lit("flat")).alias("direction"),
        F.concat(sign, F.format_string("%.1f", round_half_up(F.col("delta"), 1)), F.lit("°C")).alias("label"),
    )


def alert_latency(alerts: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Delay from detection to alert per event type: count, mean, max and the
    exact median (linear interpolation)."""
    lat = alerts.select(
        "event_type",
        (F.round(F.col("ts") * F.lit(1000.0)).cast("long") - F.col("decision_time_ms")).alias("latency_ms"),
    )
    stats = lat.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.avg("latency_ms").alias("mean_ms"), F.max("latency_ms").alias("max_ms"),
    )
    keyed = lat.withColumn("_g", F.coalesce("event_type", F.lit("")) ).withColumn("_null", F.col("event_type").isNull())
    med = exact_quantiles(keyed.withColumn("_v", F.col("latency_ms").cast("double")), ["_g", "_null"], "_v", [0.5],
                          rows_per_block)
    stats = stats.withColumn("_g", F.coalesce("event_type", F.lit(""))).withColumn("_null", F.col("event_type").isNull())
    return stats.join(med, ["_g", "_null"], "left").select(
        "event_type", "alerts", "mean_ms", "max_ms", F.col("q_0").alias("p50_ms"))


def actual_vs_forecast(events: DataFrame, alerts: DataFrame, span_ms: int = 480_000) -> DataFrame:
    """Observed window means beside the forecasts made for those windows, per
    device and second, over each device's last ``span_ms``.

    Actuals sit at their window end; a forecast sits one window width after
    its alert's window end, or at the alert time without a window.  The last
    value per series and point wins."""
    actual = events.filter(_is_rollup() & F.col("device").isNotNull() & F.col("window_end").isNotNull()).select(
        "device", _bucket(F.col("window_end").cast("double")).alias("t_ms"), "avg_temp", "msg_id")
    actual = actual.groupBy("device", "t_ms").agg(F.max_by("avg_temp", "msg_id").alias("actual"))
    at = F.when(
        F.col("window_end").isNotNull() & F.col("window_start").isNotNull(),
        (F.col("window_end") + (F.col("window_end") - F.col("window_start"))).cast("double"),
    ).otherwise(F.col("ts") * F.lit(1000.0))
    fc = alerts.filter(F.col("forecast_next_avg_temp").isNotNull()).select(
        "device", _bucket(at).alias("t_ms"), "forecast_next_avg_temp", "alert_id"
    ).filter(F.col("t_ms").isNotNull())
    fc = fc.groupBy("device", "t_ms").agg(F.max_by("forecast_next_avg_temp", "alert_id").alias("forecast"))
    merged = actual.join(fc, ["device", "t_ms"], "full")
    latest = merged.groupBy("device").agg(F.max("t_ms").alias("_max_t"))
    return join_summary(merged, latest, ["device"], name="latest_points").filter(F.col("t_ms") >= F.col("_max_t") - F.lit(span_ms)).select(
        "device", "t_ms", "actual", "forecast")


def forecast_error_report(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Per device: error of archived forecasts against the rollup observed for
    the forecast window (window start = the alert's window end; the earliest
    delivered rollup when there are several)."""
    rollups = events.filter(_is_rollup() & F.col("device").isNotNull() & F.col("window_start").isNotNull()).groupBy(
        "device", "window_start").agg(F.min_by("avg_temp", "msg_id").alias("observed"))
    fc = alerts.filter(F.col("forecast_next_avg_temp").isNotNull() & F.col("window_end").isNotNull()).select(
        "device", F.col("window_end").alias("window_start"), "forecast_next_avg_temp")
    err = (F.col("forecast_next_avg_temp") - F.col("observed"))
    return fc.join(rollups, ["device", "window_start"]).groupBy("device").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )


def event_emit_delay(events: DataFrame, window_s: float = 10.0) -> DataFrame:
    """Per event type (null type included): how long after the moment it
    describes each event was received.

    The moment is the window end for rollup-shaped events and the reading
    time for row events.  Reported: events with a moment, mean delay (2
    decimals, halves up), max delay, and how many arrived more than one
    window width after their moment, all in milliseconds."""
    moment = F.coalesce(F.col("window_end"), F.round(F.col("ts") * F.lit(1000.0)).cast("long"))
    delay = (F.col("received_at_ms") - moment).alias("_d")
    d = events.select("event_type", delay).filter(F.col("_d").isNotNull())
    return d.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        round_half_up(F.avg("_d"), 2).alias("mean_delay_ms"),
        F.max("_d").alias("max_delay_ms"),
        F.count_if(F.col("_d") > F.lit(int(round(window_s * 1000)))).alias("over_window"),
    )


def alert_outcomes(alerts: DataFrame) -> DataFrame:
    """Per event type and in total: how many alerts carried a forecast and
    why the others did not (history buffer not full, or scoring failed).

    ``is_total`` marks the overall row, so a null event type stays its own
    group."""
    no_forecast = ~F.coalesce(F.col("forecast_available"), F.lit(False))
    not_full = no_forecast & F.coalesce(F.col("message").contains("buffer not full yet"), F.lit(False))
    grouped = alerts.rollup("event_type").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(~no_forecast).alias("with_forecast"),
        F.count_if(not_full).alias("buffer_not_full"),
        F.count_if(no_forecast & ~not_full).alias("unavailable"),
    )
    return grouped.select(
        "event_type", (F.col("_g") == F.lit(1)).alias("is_total"), "alerts", "with_forecast", "buffer_not_full",
        "unavailable", (F.col("with_forecast") / F.col("alerts")).alias("forecast_share"),
    )
