"""Rule and rollup jobs over the ``readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CO_HIGH, HIGH_CO, HUMIDITY_LOW, SUSTAINED_TEMP, TEMP_HIGH
from ..operators import rules as R
from ..operators import windows as W
from ..sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


# Shared DuckDB text: rollup aggregates of a 10 s tumbling window.
_TUMBLING_10S = """
    SELECT device, avg(temp) AS avg_temp, max(temp) AS max_temp, min(temp) AS min_temp,
           avg(humidity) AS avg_humidity, avg(co) AS avg_co, avg(lpg) AS avg_lpg,
           avg(smoke) AS avg_smoke, count(*) AS sample_count,
           (epoch_us(ts) // 10000000) * 10000 AS window_start,
           (epoch_us(ts) // 10000000) * 10000 + 10000 AS window_end,
           'WINDOW_METRICS' AS event_type
    FROM readings
    GROUP BY device, epoch_us(ts) // 10000000
"""

_ROLLUP_SELECT = (
    "device, avg_temp, max_temp, min_temp, avg_humidity, avg_co, avg_lpg, avg_smoke, "
    "sample_count, window_start, window_end"
)


def rollup_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s tumbling rollups of every reading, per device."""
    return W.rollup_tumbling(_readings(spark, data_dir), 10.0)


TUMBLING_ROLLUPS_SQL = _TUMBLING_10S


def rollup_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s tumbling rollups placed by receive time."""
    return W.rollup_arrival_time(_readings(spark, data_dir), 10.0)


ARRIVAL_TIME_ROLLUPS_SQL = """
    SELECT device, avg(temp) AS avg_temp, max(temp) AS max_temp, min(temp) AS min_temp,
           avg(humidity) AS avg_humidity, avg(co) AS avg_co, avg(lpg) AS avg_lpg,
           avg(smoke) AS avg_smoke, count(*) AS sample_count,
           (received_at_ms // 10000) * 10000 AS window_start,
           (received_at_ms // 10000) * 10000 + 10000 AS window_end,
           'WINDOW_METRICS' AS event_type
    FROM readings
    GROUP BY device, received_at_ms // 10000
"""


def rollup_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s windows starting every 5 s, per device."""
    return W.rollup_hopping(_readings(spark, data_dir), 10.0, 5.0)


HOPPING_ROLLUPS_SQL = """
    WITH k AS (
        SELECT r.*, unnest(range(epoch_us(ts) // 5000000 - 1, epoch_us(ts) // 5000000 + 1)) AS k
        FROM readings r
    )
    SELECT device, avg(temp) AS avg_temp, max(temp) AS max_temp, min(temp) AS min_temp,
           avg(humidity) AS avg_humidity, avg(co) AS avg_co, avg(lpg) AS avg_lpg,
           avg(smoke) AS avg_smoke, count(*) AS sample_count,
           k * 5000 AS window_start, k * 5000 + 10000 AS window_end,
           'WINDOW_METRICS' AS event_type
    FROM k
    WHERE epoch_us(ts) >= k * 5000000 AND epoch_us(ts) < k * 5000000 + 10000000
    GROUP BY device, k
"""


def rollup_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 10 s look-back rollup per reading."""
    return W.rollup_sliding(_readings(spark, data_dir), 10.0, 0.0)


def sliding_rollups_sql(size_s: float, delay_s: float = 0.0) -> str:
    """The sliding rollup as a range-framed SQL window over
    ``[ts - size, ts + delay]``."""
    size_us, delay_us = int(round(size_s * 1e6)), int(round(delay_s * 1e6))
    return f"""
    SELECT arrival_id, device,
           avg(temp) OVER w AS avg_temp, max(temp) OVER w AS max_temp, min(temp) OVER w AS min_temp,
           avg(humidity) OVER w AS avg_humidity, avg(co) OVER w AS avg_co, avg(lpg) OVER w AS avg_lpg,
           avg(smoke) OVER w AS avg_smoke, count(*) OVER w AS sample_count,
           (epoch_us(ts) - {size_us}) // 1000 AS window_start,
           (epoch_us(ts) + {delay_us}) // 1000 AS window_end,
           'WINDOW_METRICS' AS event_type
    FROM readings
    WINDOW w AS (PARTITION BY device ORDER BY epoch_us(ts)
                 RANGE BETWEEN {size_us} PRECEDING AND {delay_us} FOLLOWING)
"""


SLIDING_ROLLUPS_SQL = sliding_rollups_sql(10.0, 0.0)


def rollup_sliding_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rollup per reading over the 10 s before it and the 2.5 s after it."""
    return W.rollup_sliding(_readings(spark, data_dir), 10.0, 2.5)


DELAYED_SLIDING_ROLLUPS_SQL = sliding_rollups_sql(10.0, 2.5)


def rollup_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions split by more than 5 s of silence, per device."""
    return W.rollup_session(_readings(spark, data_dir), 5.0, None)


SESSION_ROLLUPS_SQL = """
    WITH marked AS (
        SELECT *, epoch_us(ts) AS us,
               CASE WHEN lag(epoch_us(ts)) OVER (PARTITION BY device ORDER BY epoch_us(ts)) IS NULL
                      OR epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY device ORDER BY epoch_us(ts)) > 5000000
                    THEN 1 ELSE 0 END AS new_session
        FROM readings
    ), numbered AS (
        SELECT *, sum(new_session) OVER (PARTITION BY device ORDER BY us
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
        FROM marked
    )
    SELECT device, avg(temp) AS avg_temp, max(temp) AS max_temp, min(temp) AS min_temp,
           avg(humidity) AS avg_humidity, avg(co) AS avg_co, avg(lpg) AS avg_lpg,
           avg(smoke) AS avg_smoke, count(*) AS sample_count,
           min(us) // 1000 AS window_start, (max(us) + 5000000) // 1000 AS window_end,
           'WINDOW_METRICS' AS event_type
    FROM numbered GROUP BY device, sid
"""


def rollup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 100 readings per device, every 100 readings."""
    return W.rollup_count(_readings(spark, data_dir), 100, 100)


COUNT_ROLLUPS_SQL = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY device ORDER BY ts, arrival_id) AS n
        FROM readings
    ), ends AS (
        SELECT device, max(n) AS total FROM numbered GROUP BY device
    ), assigned AS (
        SELECT numbered.*, ((n - 1) // 100 + 1) * 100 AS end_n
        FROM numbered
    )
    SELECT a.device, a.end_n, avg(temp) AS avg_temp, max(temp) AS max_temp, min(temp) AS min_temp,
           avg(humidity) AS avg_humidity, avg(co) AS avg_co, avg(lpg) AS avg_lpg,
           avg(smoke) AS avg_smoke, count(*) AS sample_count,
           min(epoch_us(ts)) // 1000 AS window_start, max(epoch_us(ts)) // 1000 AS window_end,
           'WINDOW_METRICS' AS event_type
    FROM assigned a JOIN ends e ON a.device = e.device AND a.end_n <= e.total
    GROUP BY a.device, a.end_n
"""


def sustained_high_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s rollups whose mean temperature is above 25.0."""
    return R.sustained_high_temp(W.rollup_tumbling(_readings(spark, data_dir), 10.0), 25.0)


SUSTAINED_HIGH_TEMP_SQL = f"""
    SELECT {_ROLLUP_SELECT}, 'SUSTAINED_HIGH_TEMP' AS event_type
    FROM ({_TUMBLING_10S}) WHERE avg_temp > 25.0
"""


def heat_drying(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s rollups hotter than 28.0 and drier than 40.0."""
    return R.heat_drying(W.rollup_tumbling(_readings(spark, data_dir), 10.0), 28.0, 40.0)


HEAT_DRYING_SQL = f"""
    SELECT {_ROLLUP_SELECT}, 'HEAT_DRYING' AS event_type
    FROM ({_TUMBLING_10S}) WHERE avg_temp > 28.0 AND avg_humidity < 40.0
"""


def high_co(spark: SparkSession, data_dir: str) -> DataFrame:
    """One HIGH_CO event per reading with CO above 0.010."""
    return R.high_co(_readings(spark, data_dir), CO_HIGH)


HIGH_CO_SQL = """
    SELECT arrival_id, device, co, temp, epoch_us(ts) / 1e6 AS ts, 'HIGH_CO' AS event_type
    FROM readings WHERE co > 0.010
"""


def rule_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default rule set under a 10 s tumbling window, as one event set."""
    return R.rule_events(_readings(spark, data_dir), W.WindowSpec("tumbling", 10.0))


RULE_EVENTS_SQL = f"""
    WITH r AS ({_TUMBLING_10S})
    SELECT 'WINDOW_METRICS' AS event_type, {_ROLLUP_SELECT},
           NULL::DOUBLE AS co, NULL::DOUBLE AS temp, NULL::DOUBLE AS ts FROM r
    UNION ALL
    SELECT 'SUSTAINED_HIGH_TEMP', {_ROLLUP_SELECT}, NULL, NULL, NULL FROM r WHERE avg_temp > 25.0
    UNION ALL
    SELECT 'HEAT_DRYING', {_ROLLUP_SELECT}, NULL, NULL, NULL FROM r
    WHERE avg_temp > 28.0 AND avg_humidity < 40.0
    UNION ALL
    SELECT 'HIGH_CO', device, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           co, temp, epoch_us(ts) / 1e6
    FROM readings WHERE co > 0.010
"""


def co_rule_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the CO rule fires, among readings and in the event feed."""
    readings = _readings(spark, data_dir)
    events = R.rule_events(readings, W.WindowSpec("tumbling", 10.0))
    # Two partial totals, summed in one final aggregate.
    reading_side = readings.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("co") > F.lit(CO_HIGH)).alias("readings_fired"),
        F.lit(0).cast("long").alias("events"),
        F.lit(0).cast("long").alias("high_co_events"),
    )
    event_side = events.agg(
        F.lit(0).cast("long").alias("readings"),
        F.lit(0).cast("long").alias("readings_fired"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == F.lit(HIGH_CO)).alias("high_co_events"),
    )
    totals = reading_side.unionByName(event_side).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("readings", "readings_fired", "events", "high_co_events")]
    )
    return totals.select(
        "readings", "readings_fired",
        F.try_divide(F.col("readings_fired").cast("double"), F.col("readings")).alias("reading_share"),
        "events", "high_co_events",
        F.try_divide(F.col("high_co_events").cast("double"), F.col("events")).alias("feed_share"),
    )


CO_RULE_HIT_RATE_SQL = f"""
    WITH r AS ({_TUMBLING_10S}),
    ev AS (
        SELECT count(*) + (SELECT count(*) FROM r WHERE avg_temp > 25.0)
                        + (SELECT count(*) FROM r WHERE avg_temp > 28.0 AND avg_humidity < 40.0)
                        + (SELECT count(*) FROM readings WHERE co > 0.010) AS events,
               (SELECT count(*) FROM readings WHERE co > 0.010) AS high_co_events
        FROM r
    ), rd AS (
        SELECT count(*) AS readings, count(*) FILTER (WHERE co > 0.010) AS readings_fired FROM readings
    )
    SELECT readings, readings_fired,
           CASE WHEN readings = 0 THEN NULL ELSE readings_fired / readings END AS reading_share,
           events, high_co_events,
           CASE WHEN events = 0 THEN NULL ELSE high_co_events / events END AS feed_share
    FROM rd, ev
"""


def window_rule_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the window rules fire on 10 s tumbling rollups, per device and overall."""
    return R.window_rule_hit_rate(W.rollup_tumbling(_readings(spark, data_dir), 10.0))


_WINDOW_RULE_COLUMNS = """
    count(*) AS windows, count(*) FILTER (WHERE s) AS sustained_high_temp, count(*) FILTER (WHERE h) AS heat_drying,
    (count(*) FILTER (WHERE s)) / count(*) AS sustained_share, (count(*) FILTER (WHERE h)) / count(*) AS heat_drying_share
"""

WINDOW_RULE_HIT_RATE_SQL = f"""
    WITH f AS (
        SELECT device, coalesce(avg_temp > {SUSTAINED_TEMP}, false) AS s,
               coalesce(avg_temp > {TEMP_HIGH} AND avg_humidity < {HUMIDITY_LOW}, false) AS h
        FROM ({_TUMBLING_10S})
    )
    SELECT device, false AS is_total, {_WINDOW_RULE_COLUMNS} FROM f GROUP BY device
    UNION ALL SELECT NULL, true, {_WINDOW_RULE_COLUMNS} FROM f
"""
