"""Spark-native sensor telemetry analytics.

Loads and deduplicates device readings, audits them for loss, reordering and
latency, summarises them in tumbling, hopping, sliding, session and count
windows, detects threshold events, trains a next-window temperature
forecaster and joins its forecasts to those events to produce predictive
alerts and dashboard reports.  Every operator is a ``DataFrame -> DataFrame``
function; jobs over a folder of Parquet tables live in ``sensorlake.plans``.
"""

__version__ = "0.1.0"
