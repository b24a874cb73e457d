"""Monitoring jobs against their DuckDB statements, with whole and with split devices."""

import pytest

from helpers import assert_same_rows, duckdb_frame, sf_dir
from sensorlake.operators import monitoring as M
from sensorlake.operators import rules as R
from sensorlake.operators import windows as W
from sensorlake.plans import monitoring as P
from sensorlake.sources.tables import read_table

CASES = [
    (P.alert_incidents, P.ALERT_INCIDENTS_SQL),
    (P.rising_temp, P.RISING_TEMP_SQL),
    (P.watermark_choice, P.WATERMARK_CHOICE_SQL),
    (P.store_reconciliation, P.STORE_RECONCILIATION_SQL),
    (P.store_range_scan_partitioned, P.STORE_RANGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    data = sf_dir(scale)
    assert_same_rows(job(spark, data), duckdb_frame(sql, data))


def test_split_devices_give_the_same(spark):
    data = sf_dir("odd")
    readings = read_table(spark, data, "readings")
    events = R.rule_events(readings, W.WindowSpec("tumbling", 10.0))
    assert_same_rows(M.alert_incidents(events, rows_per_block=7), duckdb_frame(P.ALERT_INCIDENTS_SQL, data))
    assert_same_rows(M.watermark_choice(readings, rows_per_block=50), duckdb_frame(P.WATERMARK_CHOICE_SQL, data))
