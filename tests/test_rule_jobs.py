"""Rollup and rule jobs against their DuckDB statements over the test tables."""

import pytest

from helpers import assert_same_rows, duckdb_frame, sf_dir
from sensorlake.plans import rules as P

CASES = [
    (P.rollup_tumbling, P.TUMBLING_ROLLUPS_SQL),
    (P.rollup_arrival_time, P.ARRIVAL_TIME_ROLLUPS_SQL),
    (P.rollup_hopping, P.HOPPING_ROLLUPS_SQL),
    (P.rollup_sliding, P.SLIDING_ROLLUPS_SQL),
    (P.rollup_session, P.SESSION_ROLLUPS_SQL),
    (P.rollup_count, P.COUNT_ROLLUPS_SQL),
    (P.sustained_high_temp, P.SUSTAINED_HIGH_TEMP_SQL),
    (P.heat_drying, P.HEAT_DRYING_SQL),
    (P.high_co, P.HIGH_CO_SQL),
    (P.rule_events, P.RULE_EVENTS_SQL),
    (P.co_rule_hit_rate, P.CO_RULE_HIT_RATE_SQL),
    (P.window_rule_hit_rate, P.WINDOW_RULE_HIT_RATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    data = sf_dir(scale)
    assert_same_rows(job(spark, data), duckdb_frame(sql, data), tol=1e-9)


@pytest.mark.parametrize("rows_per_block", [10_000_000, 50])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sliding_with_delay_matches_sql(spark, scale, rows_per_block):
    from sensorlake.operators import windows as W
    from sensorlake.sources.tables import read_table

    data = sf_dir(scale)
    got = W.rollup_sliding(read_table(spark, data, "readings"), 10.0, 2.5, rows_per_block)
    assert_same_rows(got, duckdb_frame(P.sliding_rollups_sql(10.0, 2.5), data), tol=1e-9)
