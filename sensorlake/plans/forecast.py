"""Forecasting jobs: histories, features, training, scoring and alerts.

The forest is trained once per data folder and session and saved with its
card under the session's work folder; later jobs in the same session load
it from there instead of training again.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import WINDOW_METRICS
from ..functions.devices import device_list
from ..operators import alerts as AL
from ..operators import features as FT
from ..operators import forecast as FC
from ..operators import windows as W
from ..schemas import ALERT_COLUMNS, FEATURE_COLUMNS
from ..session import new_run_dir
from ..sources import messages as M
from ..sources.tables import read_table
from .ingest import _CSV_PARSED, DECODED_EVENTS, clean_readings_frame, csv_readings

MODEL_VERSION = "rf-1"
TREND = FC.TrendForecaster(4)


def _devices(spark: SparkSession, data_dir: str) -> list[str]:
    return device_list(read_table(spark, data_dir, "device_profiles"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_events(read_table(spark, data_dir, "event_messages"))


def _rollup_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type").eqNullSafe(F.lit(WINDOW_METRICS)))


_EV = f"({DECODED_EVENTS})"
_HIST_STRUCT = "struct_pack(avg_temp := avg_temp, avg_humidity := avg_humidity, avg_co := avg_co, max_temp := max_temp)"
_HIST_TYPE = "STRUCT(avg_temp DOUBLE, avg_humidity DOUBLE, avg_co DOUBLE, max_temp DOUBLE)[]"


def rollup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rollup with its device's last four rollups, oldest first."""
    return FT.rollup_history(_rollup_events(_events(spark, data_dir)), 4)


ROLLUP_HISTORY_SQL = f"""
    SELECT msg_id, device, window_end,
           list({_HIST_STRUCT}) OVER w AS history,
           count(*) OVER w = 4 AS full
    FROM {_EV}
    WHERE event_type = 'WINDOW_METRICS' AND device IS NOT NULL AND window_end IS NOT NULL
    WINDOW w AS (PARTITION BY device ORDER BY window_end, msg_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def asof_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detection with the last four rollups its device had by then."""
    return FT.asof_history(_events(spark, data_dir), 4).select(
        "msg_id", "device", "event_type", "detection_time_ms", "history", "history_ready")


# DuckDB text: detections with their as-of rollup history.
_ASOF = f"""
    WITH e AS {_EV},
    r AS (SELECT * FROM e WHERE event_type = 'WINDOW_METRICS' AND device IS NOT NULL AND window_end IS NOT NULL),
    d AS (
        SELECT *, coalesce(window_end, floor(ts * 1000)::BIGINT) AS detection_time_ms
        FROM e WHERE event_type IS DISTINCT FROM 'WINDOW_METRICS'
    )
    SELECT d.*,
           coalesce((SELECT list({_HIST_STRUCT} ORDER BY x.window_end, x.msg_id) FROM (
                         SELECT * FROM r WHERE r.device = d.device AND r.window_end <= d.detection_time_ms
                         ORDER BY r.window_end DESC, r.msg_id DESC LIMIT 4) x),
                    []::{_HIST_TYPE}) AS history
    FROM d
"""

ASOF_HISTORY_SQL = f"""
    SELECT msg_id, device, event_type, detection_time_ms, history, len(history) = 4 AS history_ready
    FROM ({_ASOF})
"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 forecaster features of every complete forecast request."""
    return FT.lag_features(read_table(spark, data_dir, "prediction_requests"), _devices(spark, data_dir), 4)


def _one_hot_sql(base: str) -> str:
    parts = []
    for i in range(3):
        parts.append(
            f"CASE WHEN {base} = (SELECT base_device FROM (SELECT base_device, row_number() OVER "
            f"(ORDER BY base_device) - 1 AS i FROM device_profiles) WHERE i = {i}) THEN 1.0 ELSE 0.0 END AS dev_{i}")
    return ", ".join(parts)


def _features_sql(t: list[str], h: list[str], c: list[str], max_last: str) -> str:
    mean = f"(({t[0]} + {t[1]}) + {t[2]} + {t[3]}) / 4.0"
    sq = " + ".join(f"({x} - {mean}) * ({x} - {mean})" for x in t)
    return (
        ", ".join(f"{x} AS t{i}" for i, x in enumerate(t)) + ", "
        + ", ".join(f"{x} AS h{i}" for i, x in enumerate(h)) + ", "
        + ", ".join(f"{x} AS c{i}" for i, x in enumerate(c)) + ", "
        + f"{max_last} AS max_temp_last, {mean} AS temp_mean, sqrt(({sq}) / 4.0) AS temp_std, "
        + f"{t[3]} - {t[0]} AS temp_trend"
    )


LAG_FEATURES_SQL = f"""
    SELECT request_id,
           {_features_sql([f"history[{i}].avg_temp" for i in range(1, 5)],
                          [f"history[{i}].avg_humidity" for i in range(1, 5)],
                          [f"history[{i}].avg_co" for i in range(1, 5)], "history[4].max_temp")},
           {_one_hot_sql("regexp_replace(device, '-[0-9]+$', '')")}
    FROM prediction_requests
    WHERE len(history) = 4 AND list_bool_and(list_transform(history, lambda x: x IS NOT NULL
          AND x.avg_temp IS NOT NULL AND x.avg_humidity IS NOT NULL AND x.avg_co IS NOT NULL
          AND x.max_temp IS NOT NULL))
"""


def training_windows_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_readings_frame(csv_readings(spark, data_dir), read_table(spark, data_dir, "device_profiles"))
    return W.training_windows(clean, 10.0)


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s buckets of the cleaned replay readings, the forecaster's input."""
    return training_windows_frame(spark, data_dir)


_CLEAN = f"""
    SELECT * FROM ({_CSV_PARSED})
    WHERE regexp_replace(device, '-[0-9]+$', '') IN (SELECT base_device FROM device_profiles)
      AND ts IS NOT NULL AND temp IS NOT NULL AND temp <> 0.0
"""

_TRAINING_WINDOWS = f"""
    SELECT device, avg(temp) AS avg_temp, max(temp) AS max_temp, min(temp) AS min_temp,
           avg(humidity) AS avg_humidity, avg(co) AS avg_co, avg(lpg) AS avg_lpg, avg(smoke) AS avg_smoke,
           count(*) AS sample_count, floor(ts / 10.0)::BIGINT * 10000 AS window_start,
           floor(ts / 10.0)::BIGINT * 10000 + 10000 AS window_end
    FROM ({_CLEAN}) GROUP BY device, floor(ts / 10.0)::BIGINT
"""

TRAINING_WINDOWS_SQL = _TRAINING_WINDOWS


def training_samples_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.training_samples(training_windows_frame(spark, data_dir), _devices(spark, data_dir), 4)


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each full four-window history with the next window's mean temperature."""
    return training_samples_frame(spark, data_dir)


def _lagged(col: str, k: int) -> str:
    return f"lag({col}, {k}) OVER (PARTITION BY device ORDER BY window_start)"


_TRAINING_SAMPLES = f"""
    WITH w AS (
        SELECT *, row_number() OVER (PARTITION BY device ORDER BY window_start) AS i,
               {", ".join(f"{_lagged(c, k)} AS {c}_{k}" for c in ("avg_temp", "avg_humidity", "avg_co", "max_temp")
                          for k in range(1, 5))}
        FROM ({_TRAINING_WINDOWS})
    )
    SELECT device, window_start AS target_start,
           {_features_sql([f"avg_temp_{k}" for k in (4, 3, 2, 1)], [f"avg_humidity_{k}" for k in (4, 3, 2, 1)],
                          [f"avg_co_{k}" for k in (4, 3, 2, 1)], "max_temp_1")},
           {_one_hot_sql("regexp_replace(device, '-[0-9]+$', '')")},
           avg_temp AS label
    FROM w WHERE i > 4
"""

TRAINING_SAMPLES_SQL = _TRAINING_SAMPLES


def split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.chrono_split(training_samples_frame(spark, data_dir), 0.70, 0.15)


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's samples split in time order into train, validation, test."""
    return split_samples(spark, data_dir).select("device", "target_start", "split")


_SPLIT = f"""
    SELECT *, CASE WHEN r < floor(n * 0.70::DOUBLE) THEN 'train'
                   WHEN r < floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY device ORDER BY target_start) - 1 AS r,
                 count(*) OVER (PARTITION BY device) AS n
          FROM ({_TRAINING_SAMPLES}))
"""

CHRONO_SPLIT_SQL = f"SELECT device, target_start, split FROM ({_SPLIT})"


def forest_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test metrics of the trained forest, from its held-out
    samples (the figures on its model card)."""
    path, model, _ = trained_forecaster(spark, data_dir)
    held_out = spark.read.parquet(os.path.join(path, "samples")).filter(F.col("split") != F.lit("train"))
    return FC.regression_metrics(FC.score(held_out, model))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test metrics of the closed-form trend forecaster, the
    baseline a trained model is compared with; the metric code is the one
    that scores the forest (``forest_regression_metrics``)."""
    held_out = split_samples(spark, data_dir).filter(F.col("split") != F.lit("train"))
    return FC.regression_metrics(FC.score(held_out, TREND))


REGRESSION_METRICS_SQL = f"""
    WITH s AS (SELECT split, label, t3 + temp_trend / 3.0 AS prediction FROM ({_SPLIT})
               WHERE split <> 'train' AND label IS NOT NULL AND NOT isnan(label)
                 AND t3 + temp_trend / 3.0 IS NOT NULL AND NOT isnan(t3 + temp_trend / 3.0)),
    m AS (SELECT split, avg(label) AS mu FROM s GROUP BY split)
    SELECT s.split, round(avg(abs(label - prediction)), 4) AS mae,
           round(sqrt(avg((label - prediction) * (label - prediction))), 4) AS rmse,
           round(CASE WHEN sum((label - mu) * (label - mu)) <> 0
                      THEN 1 - sum((label - prediction) * (label - prediction)) / sum((label - mu) * (label - mu))
                 END, 4) AS r2,
           count(*) AS n
    FROM s JOIN m ON s.split = m.split GROUP BY s.split
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each forecast request would be rejected, or null when valid."""
    return AL.validate_requests(read_table(spark, data_dir, "prediction_requests"), _devices(spark, data_dir), 4).select(
        "request_id", "device", "reject_reason")


VALIDATE_REQUESTS_SQL = """
    SELECT request_id, device,
           CASE WHEN history IS NULL OR len(history) <> 4 THEN 'history_length'
                WHEN regexp_replace(device, '-[0-9]+$', '') NOT IN (SELECT base_device FROM device_profiles)
                     THEN 'unknown_device'
                WHEN NOT list_bool_and(list_transform(history, lambda x: x IS NOT NULL AND x.avg_temp IS NOT NULL
                     AND x.avg_humidity IS NOT NULL AND x.avg_co IS NOT NULL AND x.max_temp IS NOT NULL))
                     THEN 'null_field'
           END AS reject_reason
    FROM prediction_requests
"""


def trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per detection, forecast by the closed-form trend model.  The
    same plan as ``predictive_alerts`` with a forecaster whose values are
    fixed, so its whole data flow can be stated in SQL."""
    return AL.predictive_alerts(FT.asof_history(_events(spark, data_dir), 4), _devices(spark, data_dir), TREND, 4,
                                TREND.version)


TREND_ALERTS_SQL = f"""
    WITH a AS ({_ASOF}),
    f AS (
        SELECT *, len(history) = 4 AS ready,
               CASE WHEN len(history) = 4
                         AND regexp_replace(device, '-[0-9]+$', '') IN (SELECT base_device FROM device_profiles)
                         AND list_bool_and(list_transform(history, lambda x: x IS NOT NULL AND x.avg_temp IS NOT NULL
                             AND x.avg_humidity IS NOT NULL AND x.avg_co IS NOT NULL AND x.max_temp IS NOT NULL))
                    THEN history[4].avg_temp + (history[4].avg_temp - history[1].avg_temp) / 3.0 END AS forecast
        FROM a
    )
    SELECT msg_id, detection_time_ms / 1000.0 AS ts, device, event_type, avg_temp AS actual_avg_temp,
           forecast AS forecast_next_avg_temp, forecast IS NOT NULL AS forecast_available,
           CASE WHEN forecast IS NOT NULL THEN 'trend-1' END AS model_version,
           '[PREDICTIVE ALERT] device=' || coalesce(device, '') || ' rule=' || coalesce(event_type, '')
             || CASE WHEN avg_temp IS NOT NULL THEN printf(' (avg %.1f°C)', floor(avg_temp * 10 + 0.5) / 10)
                     ELSE '' END
             || CASE WHEN forecast IS NOT NULL
                     THEN printf(' | model=next %.1f°C | pre-emptive', floor(forecast * 10 + 0.5) / 10)
                     WHEN NOT ready THEN ' | model=unavailable (buffer not full yet)'
                     ELSE ' | model=unavailable (prediction unavailable)' END AS message,
           window_start, window_end, detection_time_ms AS decision_time_ms
    FROM f
"""



def forest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per detection with the trained forest's forecast."""
    _, model, card = trained_forecaster(spark, data_dir)
    return AL.predictive_alerts(FT.asof_history(_events(spark, data_dir), 4), _devices(spark, data_dir), model, 4,
                                card["version"])


def alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert text of every detection, with the closed-form trend forecast;
    ``predictive_alerts`` composes the same text with the forest's."""
    return trend_alerts(spark, data_dir).select("msg_id", "message")


ALERT_MESSAGE_SQL = f"SELECT msg_id, message FROM ({TREND_ALERTS_SQL})"


def predictive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per detection: a forecast when the history is full and
    scoring succeeds, otherwise the reason there is none."""
    return forest_alerts(spark, data_dir)


# Trained forests of this process, by session, data folder and parameters.
_MODELS: dict[tuple, tuple[str, object, dict]] = {}
_LOCK = threading.Lock()


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def trained_forecaster(spark: SparkSession, data_dir: str, **params):
    """Train (once per session, replay lines and parameters), evaluate, save with card and
    return ``(path, model, card)``.  A saved model is reloaded through the
    card checks."""
    # Files that changed make another model.
    lines = read_table(spark, data_dir, "csv_lines").select("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")
    files = lines.agg(F.count("*"), F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, tuple(files), tuple(sorted(params.items())))
    with _LOCK:
        if key in _MODELS:
            return _MODELS[key]
        devices = _devices(spark, data_dir)
        path = new_run_dir(spark, "forecaster")
        # The windows and the split samples are written beside the model: the
        # replay lines are parsed once, and the fit and its evaluation read a
        # stored table instead of re-deriving it from the lines.
        windows = _written(training_windows_frame(spark, data_dir), os.path.join(path, "training_windows"))
        samples = _written(FT.chrono_split(FT.training_samples(windows, devices, 4), 0.70, 0.15),
                           os.path.join(path, "samples")).cache()
        try:
            model = FC.train_forecaster(samples, **params)
            model._sensorlake_version = MODEL_VERSION
            held_out = samples.filter(F.col("split") != F.lit("train"))
            scored = FC.score(held_out, model).select("split", "label", "prediction").cache()
            metrics_rows = FC.regression_metrics(scored).collect()
            scored.unpersist()
        finally:
            samples.unpersist()
        metrics = {r["split"]: {"mae": r["mae"], "rmse": r["rmse"], "r2": r["r2"], "n": r["n"]} for r in metrics_rows}
        card = FC.save_with_card(model, path, devices, metrics, MODEL_VERSION)
        # The saved card is read back and checked; the fitted model in memory
        # is the one just saved, so the trees are not read back here.
        FC.check_card(FC.read_card(spark, path))
        _MODELS[key] = (path, model, card)
        return _MODELS[key]


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained forest's predictions on the validation and test samples."""
    path, model, _ = trained_forecaster(spark, data_dir)
    held_out = spark.read.parquet(os.path.join(path, "samples")).filter(F.col("split") != F.lit("train"))
    return FC.score(held_out, model).select("device", "target_start", "split", "label", "prediction")


def forecaster_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forecaster from the replay CSV and report held-out metrics.

    Writes the kept/dropped reading counts, the model and its card."""
    path, model, card = trained_forecaster(spark, data_dir)
    from .ingest import clean_reading_counts

    clean_reading_counts(csv_readings(spark, data_dir), read_table(spark, data_dir, "device_profiles")) \
        .write.mode("overwrite").parquet(os.path.join(path, "cleaning_counts"))
    rows = [(split, int(m["n"]), m["mae"], m["rmse"], m["r2"]) for split, m in sorted(card["metrics"].items())]
    return spark.createDataFrame(rows, "split STRING, n BIGINT, mae DOUBLE, rmse DOUBLE, r2 DOUBLE")


def model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forecaster's card, after reloading it through the checks."""
    path, _, _ = trained_forecaster(spark, data_dir)
    FC.load_forecaster(spark, path)
    card = FC.read_card(spark, path)
    row = (card["version"], card["task"], card["target"], int(card["n_features"]), int(card["lag"]),
           float(card["window_seconds"]), int(card["params"]["num_trees"]), int(card["params"]["max_depth"]),
           int(card["params"]["min_instances_per_node"]), int(card["params"]["seed"]),
           ",".join(card["features"]), ",".join(card["devices"]), path)
    return spark.createDataFrame([row], (
        "version STRING, task STRING, target STRING, n_features INT, lag INT, window_seconds DOUBLE, "
        "num_trees INT, max_depth INT, min_leaf INT, seed INT, features STRING, devices STRING, path STRING"))


def score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the trained forest for every valid forecast request.
    Rejected requests are written with their reason beside the model."""
    path, model, card = trained_forecaster(spark, data_dir)
    devices = _devices(spark, data_dir)
    checked = AL.validate_requests(read_table(spark, data_dir, "prediction_requests"), devices, 4)
    checked.filter(F.col("reject_reason").isNotNull()).select("request_id", "device", "reject_reason") \
        .write.mode("overwrite").parquet(os.path.join(new_run_dir(spark, "score_forecasts"), "rejected"))
    valid = checked.filter(F.col("reject_reason").isNull())
    feats = valid.select("request_id", "device", *FT.lag_feature_columns(F.col("history"),
                                                                            F.regexp_replace("device", r"-[0-9]+$", ""),
                                                                            devices, 4))
    return FC.score(feats, model).select(
        "request_id", "prediction", F.lit("next_window_avg_temp").alias("target"), F.lit("°C").alias("unit"),
        "device", F.lit(card["version"]).alias("model_version"))


def event_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-engine event messages to predictive alerts with the trained forest.

    Payloads that hold no event are counted; the alerts are written as a table and
    read back."""
    _, model, card = trained_forecaster(spark, data_dir)
    run = new_run_dir(spark, "event_alerts_job")
    messages = read_table(spark, data_dir, "event_messages")
    messages.agg(F.count_if(~M.holds_event(F.col("payload"))).alias("undecodable")) \
        .write.mode("overwrite").parquet(os.path.join(run, "undecodable_count"))
    events = M.decode_events(messages)
    alerts = AL.predictive_alerts(FT.asof_history(events, 4), _devices(spark, data_dir), model, 4, card["version"])
    out = os.path.join(run, "alerts")
    alerts.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


