"""Event and alert-log reports against their DuckDB statements."""

import pytest

from helpers import assert_same_rows, duckdb_frame, sf_dir
from sensorlake.plans import events as E

CASES = [
    (E.route_events, E.ROUTE_EVENTS_SQL),
    (E.event_counts, E.EVENT_COUNTS_SQL),
    (E.buffer_depth, E.BUFFER_DEPTH_SQL),
    (E.feed_totals, E.FEED_TOTALS_SQL),
    (E.event_rate, E.EVENT_RATE_SQL),
    (E.event_severity, E.EVENT_SEVERITY_SQL),
    (E.event_mix, E.EVENT_MIX_SQL),
    (E.recent_events, E.RECENT_EVENTS_SQL),
    (E.recent_alerts, E.RECENT_ALERTS_SQL),
    (E.forecast_history, E.FORECAST_HISTORY_SQL),
    (E.event_feed, E.EVENT_FEED_SQL),
    (E.device_list, E.DEVICE_LIST_SQL),
    (E.window_audit, E.WINDOW_AUDIT_SQL),
    (E.normalize_time, E.NORMALIZE_TIME_SQL),
    (E.forecast_delta, E.FORECAST_DELTA_SQL),
    (E.alert_latency, E.ALERT_LATENCY_SQL),
    (E.actual_vs_forecast, E.ACTUAL_VS_FORECAST_SQL),
    (E.forecast_error_report, E.FORECAST_ERROR_REPORT_SQL),
    (E.event_emit_delay, E.EVENT_EMIT_DELAY_SQL),
    (E.alert_outcomes, E.ALERT_OUTCOMES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    data = sf_dir(scale)
    assert_same_rows(job(spark, data), duckdb_frame(sql, data), tol=1e-9)
