"""Forecasting jobs against their DuckDB statements (closed-form forecaster)."""

import pytest

from helpers import assert_same_rows, duckdb_frame, sf_dir
from sensorlake.plans import forecast as P

CASES = [
    (P.rollup_history, P.ROLLUP_HISTORY_SQL),
    (P.asof_history, P.ASOF_HISTORY_SQL),
    (P.lag_features, P.LAG_FEATURES_SQL),
    (P.training_windows, P.TRAINING_WINDOWS_SQL),
    (P.training_samples, P.TRAINING_SAMPLES_SQL),
    (P.chrono_split, P.CHRONO_SPLIT_SQL),
    (P.regression_metrics, P.REGRESSION_METRICS_SQL),
    (P.validate_requests, P.VALIDATE_REQUESTS_SQL),
    (P.trend_alerts, P.TREND_ALERTS_SQL),
    (P.alert_message, P.ALERT_MESSAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    data = sf_dir(scale)
    assert_same_rows(job(spark, data), duckdb_frame(sql, data), tol=1e-9)
