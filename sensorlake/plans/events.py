"""Jobs over rule-engine event messages and the alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as RP
from ..operators import rules as R
from ..sources import messages as M
from ..sources.tables import read_table
from .ingest import DECODED_EVENTS


def decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_events(read_table(spark, data_dir, "event_messages"))


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_log")


_EV = f"({DECODED_EVENTS})"


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every decoded event to rollup history or to alerting."""
    return R.route_events(decoded_events(spark, data_dir)).select("msg_id", "device", "event_type", "route")


ROUTE_EVENTS_SQL = f"""
    SELECT msg_id, device, event_type,
           CASE WHEN event_type IS NOT DISTINCT FROM 'WINDOW_METRICS' THEN 'history' ELSE 'alert' END AS route
    FROM {_EV}
"""


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events per type and in total."""
    return RP.event_counts(decoded_events(spark, data_dir))


EVENT_COUNTS_SQL = f"""
    SELECT event_type, false AS is_total, count(*) AS events FROM {_EV} GROUP BY event_type
    UNION ALL SELECT NULL, true, count(*) FROM {_EV}
"""


def buffer_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollups held in each device's forecast history, capped at 4."""
    return RP.buffer_depth(decoded_events(spark, data_dir), 4)


BUFFER_DEPTH_SQL = f"""
    SELECT device, least(count(*), 4)::INTEGER AS depth FROM {_EV}
    WHERE event_type = 'WINDOW_METRICS' AND device IS NOT NULL GROUP BY device
"""


def feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard totals of events and alerts, with the retained counts."""
    return RP.feed_totals(decoded_events(spark, data_dir), _alerts(spark, data_dir), 200)


FEED_TOTALS_SQL = f"""
    SELECT e.events, a.alerts, a.alerts_with_forecast, least(e.events, 200) AS events_retained,
           least(a.alerts, 200) AS alerts_retained, a.devices_with_alert
    FROM (SELECT count(*) AS events FROM {_EV}) e,
         (SELECT count(*) AS alerts, count(forecast_next_avg_temp) AS alerts_with_forecast,
                 count(DISTINCT device) AS devices_with_alert FROM alert_log) a
"""


def event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per second over the 5 s before the latest receive time."""
    return RP.event_rate(decoded_events(spark, data_dir), 5000)


EVENT_RATE_SQL = f"""
    WITH e AS {_EV}, m AS (SELECT max(received_at_ms) AS as_of FROM e)
    SELECT m.as_of, count(e.msg_id) AS events, count(e.msg_id) / 5.0 AS per_second
    FROM m LEFT JOIN e ON e.received_at_ms BETWEEN m.as_of - 5000 AND m.as_of
    GROUP BY m.as_of
"""


def event_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, meaning and severity of each decoded event."""
    return RP.event_severity(decoded_events(spark, data_dir), read_table(spark, data_dir, "event_types"))


EVENT_SEVERITY_SQL = f"""
    SELECT e.msg_id, e.event_type, coalesce(t.label, e.event_type) AS label,
           coalesce(t.meaning, 'Detected event.') AS meaning, coalesce(t.severity, 'notable') AS severity
    FROM {_EV} e LEFT JOIN event_types t ON t.event_type = e.event_type
"""


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each event type per device and overall."""
    return RP.event_mix(decoded_events(spark, data_dir))


EVENT_MIX_SQL = f"""
    WITH e AS {_EV}
    SELECT device, false AS is_overall, event_type, count(*) AS events,
           count(*) / sum(count(*)) OVER (PARTITION BY device) AS share
    FROM e GROUP BY device, event_type
    UNION ALL
    SELECT NULL, true, event_type, count(*), count(*) / (SELECT count(*) FROM e) FROM e GROUP BY event_type
"""


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most recent decoded events, oldest first."""
    return RP.recent_events(decoded_events(spark, data_dir), 50, 200)


RECENT_EVENTS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY msg_id) AS INTEGER) AS position, msg_id, device, event_type,
           received_at_ms
    FROM (SELECT * FROM {_EV} ORDER BY msg_id DESC LIMIT 50)
"""


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most recent archived alerts, oldest first."""
    return RP.recent_alerts(_alerts(spark, data_dir), 50, 200)


RECENT_ALERTS_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY ts, alert_id) AS INTEGER) AS position, alert_id, ts, device,
           event_type, forecast_next_avg_temp, message
    FROM (SELECT * FROM alert_log ORDER BY ts DESC, alert_id DESC LIMIT 50)
"""


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's last 100 alerts as forecast points, newest first."""
    return RP.forecast_history(_alerts(spark, data_dir), 100, 200)


FORECAST_HISTORY_SQL = """
    SELECT device, rank, alert_id, ts, actual_avg_temp, forecast_next_avg_temp, forecast_available, model_version
    FROM (SELECT *, CAST(row_number() OVER (PARTITION BY device ORDER BY ts DESC, alert_id DESC) AS INTEGER) AS rank
          FROM alert_log)
    WHERE rank <= 100
"""


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard event feed: last 60 events, newest first."""
    return RP.event_feed(decoded_events(spark, data_dir), False, 60)


EVENT_FEED_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY msg_id DESC) AS INTEGER) AS rank, msg_id, device, event_type,
           coalesce(window_end, round(ts * 1000)::BIGINT) AS time_ms,
           printf('%.1f°C', floor(coalesce(avg_temp, temp) * 10 + 0.5) / 10) AS temp_text,
           printf('%.4f', floor(coalesce(avg_co, co) * 10000 + 0.5) / 10000) AS co_text
    FROM (SELECT * FROM {_EV} ORDER BY msg_id DESC LIMIT 60)
"""


def device_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted devices seen in events or alerts, flagged when they have a rollup."""
    return RP.device_list(decoded_events(spark, data_dir), _alerts(spark, data_dir))


DEVICE_LIST_SQL = f"""
    SELECT device, bool_or(r) AS has_rollup FROM (
        SELECT device, event_type IS NOT DISTINCT FROM 'WINDOW_METRICS' AS r FROM {_EV} WHERE device IS NOT NULL
        UNION ALL SELECT device, false FROM alert_log WHERE device IS NOT NULL
    ) GROUP BY device ORDER BY device
"""


def window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularity of each device's emitted rollup windows."""
    return RP.window_audit(decoded_events(spark, data_dir), 10_000)


WINDOW_AUDIT_SQL = f"""
    WITH r AS (
        SELECT msg_id, device, window_start, window_end,
               lag(window_start) OVER (PARTITION BY device ORDER BY window_start, msg_id) AS ps,
               lag(window_end) OVER (PARTITION BY device ORDER BY window_start, msg_id) AS pe
        FROM {_EV}
        WHERE event_type = 'WINDOW_METRICS' AND device IS NOT NULL AND window_start IS NOT NULL
          AND window_end IS NOT NULL
    )
    SELECT msg_id, device, window_start, window_end, window_end - window_start AS width_ms,
           window_start - ps AS step_ms, window_start = pe AS contiguous,
           window_end - window_start > 10000 AS merged, window_start > pe AS gap_before
    FROM r
"""


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-rounded millisecond times and a clock label for every alert."""
    return RP.normalize_time(_alerts(spark, data_dir))


NORMALIZE_TIME_SQL = """
    WITH b AS (
        SELECT alert_id,
               (floor(CASE WHEN ts < 1e12 THEN ts * 1000 ELSE ts END / 1000 + 0.5) * 1000)::BIGINT AS ts_bucket_ms,
               (floor(CASE WHEN window_end < 1e12 THEN window_end * 1000.0 ELSE window_end END / 1000 + 0.5)
                * 1000)::BIGINT AS end_bucket_ms
        FROM alert_log
    )
    SELECT alert_id, ts_bucket_ms, end_bucket_ms,
           CASE WHEN ts_bucket_ms IS NOT NULL THEN
               printf('%02d:%02d:%02d', (ts_bucket_ms // 1000 % 86400) // 3600,
                      (ts_bucket_ms // 1000 % 3600) // 60, ts_bucket_ms // 1000 % 60) END AS clock
    FROM b
"""


def forecast_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast minus actual of each archived alert, with direction and label."""
    return RP.forecast_delta(_alerts(spark, data_dir))


FORECAST_DELTA_SQL = """
    WITH d AS (
        SELECT alert_id, forecast_next_avg_temp - actual_avg_temp AS delta FROM alert_log
        WHERE actual_avg_temp IS NOT NULL AND forecast_next_avg_temp IS NOT NULL
    )
    SELECT alert_id, delta,
           CASE WHEN delta > 0.05 THEN 'up' WHEN delta < -0.05 THEN 'down' ELSE 'flat' END AS direction,
           (CASE WHEN delta > 0 THEN '+' ELSE '' END) || printf('%.1f', floor(delta * 10 + 0.5) / 10) || '°C'
               AS label
    FROM d
"""


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection-to-alert delay per event type from the archived alerts."""
    return RP.alert_latency(_alerts(spark, data_dir))


ALERT_LATENCY_SQL = """
    SELECT event_type, count(*) AS alerts, avg(l) AS mean_ms, max(l) AS max_ms,
           quantile_cont(l, 0.5) AS p50_ms
    FROM (SELECT event_type, round(ts * 1000)::BIGINT - decision_time_ms AS l FROM alert_log)
    GROUP BY event_type
"""


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed window means beside their forecasts over each device's last 8 minutes."""
    return RP.actual_vs_forecast(decoded_events(spark, data_dir), _alerts(spark, data_dir), 480_000)


ACTUAL_VS_FORECAST_SQL = f"""
    WITH a AS (
        SELECT device, (floor(window_end / 1000.0 + 0.5) * 1000)::BIGINT AS t_ms,
               arg_max(avg_temp, msg_id) AS actual
        FROM {_EV}
        WHERE event_type = 'WINDOW_METRICS' AND device IS NOT NULL AND window_end IS NOT NULL
        GROUP BY ALL
    ), f AS (
        SELECT device, t_ms, arg_max(forecast_next_avg_temp, alert_id) AS forecast FROM (
            SELECT device, alert_id, forecast_next_avg_temp,
                   (floor(CASE WHEN window_end IS NOT NULL AND window_start IS NOT NULL
                               THEN (2 * window_end - window_start)::DOUBLE ELSE ts * 1000 END / 1000 + 0.5)
                    * 1000)::BIGINT AS t_ms
            FROM alert_log WHERE forecast_next_avg_temp IS NOT NULL
        ) WHERE t_ms IS NOT NULL GROUP BY ALL
    ), m AS (
        SELECT coalesce(a.device, f.device) AS device, coalesce(a.t_ms, f.t_ms) AS t_ms, a.actual, f.forecast
        FROM a FULL OUTER JOIN f ON a.device = f.device AND a.t_ms = f.t_ms
    )
    SELECT device, t_ms, actual, forecast FROM (
        SELECT *, max(t_ms) OVER (PARTITION BY device) AS mt FROM m
    ) WHERE t_ms >= mt - 480000
"""


def forecast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, error of archived forecasts against the observed next window."""
    return RP.forecast_error_report(_alerts(spark, data_dir), decoded_events(spark, data_dir))


FORECAST_ERROR_REPORT_SQL = f"""
    WITH r AS (
        SELECT device, window_start, arg_min(avg_temp, msg_id) AS observed FROM {_EV}
        WHERE event_type = 'WINDOW_METRICS' AND device IS NOT NULL AND window_start IS NOT NULL
        GROUP BY ALL
    ), p AS (
        SELECT a.device, a.forecast_next_avg_temp - r.observed AS e
        FROM alert_log a JOIN r ON r.device = a.device AND r.window_start = a.window_end
        WHERE a.forecast_next_avg_temp IS NOT NULL AND a.window_end IS NOT NULL
    )
    SELECT device, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias
    FROM p GROUP BY device
"""


def event_emit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from the moment an event describes to its receipt, per event type."""
    return RP.event_emit_delay(decoded_events(spark, data_dir), 10.0)


EVENT_EMIT_DELAY_SQL = f"""
    SELECT event_type, count(*) AS events, floor(avg(d) * 100 + 0.5) / 100 AS mean_delay_ms,
           max(d) AS max_delay_ms, count(*) FILTER (WHERE d > 10000) AS over_window
    FROM (SELECT event_type, received_at_ms - coalesce(window_end, round(ts * 1000)::BIGINT) AS d FROM {_EV})
    WHERE d IS NOT NULL GROUP BY event_type
"""


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with a forecast and the reasons for those without, per event type and in total."""
    return RP.alert_outcomes(_alerts(spark, data_dir))


_ALERT_OUTCOME_COLUMNS = """
    count(*) AS alerts, count(*) FILTER (WHERE fa) AS with_forecast,
    count(*) FILTER (WHERE nf) AS buffer_not_full, count(*) FILTER (WHERE NOT fa AND NOT nf) AS unavailable,
    (count(*) FILTER (WHERE fa)) / count(*) AS forecast_share
"""

ALERT_OUTCOMES_SQL = f"""
    WITH a AS (
        SELECT event_type, coalesce(forecast_available, false) AS fa,
               NOT coalesce(forecast_available, false)
                   AND coalesce(contains(message, 'buffer not full yet'), false) AS nf
        FROM alert_log
    )
    SELECT event_type, false AS is_total, {_ALERT_OUTCOME_COLUMNS} FROM a GROUP BY event_type
    UNION ALL SELECT NULL, true, {_ALERT_OUTCOME_COLUMNS} FROM a
"""
