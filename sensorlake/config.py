"""Default parameters of the rules, windows and forecaster."""

# Detection thresholds (code defaults of the rule set).
CO_HIGH = 0.010
SUSTAINED_TEMP = 25.0
TEMP_HIGH = 28.0
HUMIDITY_LOW = 40.0
TEMP_RISE = 0.5

# Default rollup window: tumbling, 10 seconds.
WINDOW_SECONDS = 10.0

# Number of past rollups the forecaster reads.
LAG_WINDOWS = 4

# Retention of the live feeds (events and alerts kept for clients).
SNAPSHOT_CAPACITY = 200

# Event type tags.
WINDOW_METRICS = "WINDOW_METRICS"
HIGH_CO = "HIGH_CO"
SUSTAINED_HIGH_TEMP = "SUSTAINED_HIGH_TEMP"
HEAT_DRYING = "HEAT_DRYING"
RATE_OF_CHANGE = "RATE_OF_CHANGE"

# Forecaster hyper-parameters.
FOREST_TREES = 150
FOREST_MAX_DEPTH = 16
FOREST_MIN_LEAF = 25
FOREST_SEED = 42

# Forecast target and unit as reported with each prediction.
FORECAST_TARGET = "next_window_avg_temp"
FORECAST_UNIT = "°C"

# Rows one task may hold for a single device before an ordered scan splits
# that device into time blocks (see sensorlake.operators.scans).
ROWS_PER_BLOCK = 4_000_000
