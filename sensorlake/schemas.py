"""Fixed schemas of the telemetry data model.

Nothing is inferred: readers always pass one of these.
"""

from pyspark.sql import types as T

MEASURES = ["co", "humidity", "lpg", "smoke", "temp"]

# Columns of a stored reading, in store order.
READING_COLUMNS = [
    "ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp", "seq", "sent_at_ms",
]

# The JSON telemetry payload as published by a device.
TELEMETRY_JSON = T.StructType([
    T.StructField("ts", T.DoubleType()),
    T.StructField("device", T.StringType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("light", T.BooleanType()),
    T.StructField("lpg", T.DoubleType()),
    T.StructField("motion", T.BooleanType()),
    T.StructField("smoke", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("sent_at_ms", T.LongType()),
])

STORED_READING = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("device", T.StringType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("light", T.BooleanType()),
    T.StructField("lpg", T.DoubleType()),
    T.StructField("motion", T.BooleanType()),
    T.StructField("smoke", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("sent_at_ms", T.LongType()),
])

# Columns of a rollup event, in emission order.
ROLLUP_COLUMNS = [
    "device", "avg_temp", "max_temp", "min_temp", "avg_humidity", "avg_co", "avg_lpg", "avg_smoke",
    "sample_count", "window_start", "window_end", "event_type",
]

# Union of every event shape the rule set emits.
EVENT_COLUMNS = [
    "event_type", "device", "avg_temp", "max_temp", "min_temp", "avg_humidity", "avg_co", "avg_lpg",
    "avg_smoke", "sample_count", "window_start", "window_end", "co", "temp", "ts",
]

# One element of a forecast history.
HISTORY_ELEMENT = T.StructType([
    T.StructField("avg_temp", T.DoubleType()),
    T.StructField("avg_humidity", T.DoubleType()),
    T.StructField("avg_co", T.DoubleType()),
    T.StructField("max_temp", T.DoubleType()),
])
HISTORY = T.ArrayType(HISTORY_ELEMENT)

# Alert columns, in emission order.
ALERT_COLUMNS = [
    "ts", "device", "event_type", "actual_avg_temp", "forecast_next_avg_temp", "forecast_available",
    "model_version", "message", "window_start", "window_end", "decision_time_ms",
]

# The 19 forecaster features, in model order.
FEATURE_COLUMNS = [
    "t0", "t1", "t2", "t3", "h0", "h1", "h2", "h3", "c0", "c1", "c2", "c3",
    "max_temp_last", "temp_mean", "temp_std", "temp_trend", "dev_0", "dev_1", "dev_2",
]
