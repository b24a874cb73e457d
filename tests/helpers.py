"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "readings", "stored_readings", "sensor_messages", "csv_lines", "event_messages",
    "prediction_requests", "alert_log", "device_profiles", "event_types",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value // 1000)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm_value(r[c]) for c in cols) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> tuple[list[str], list[tuple]]:
    cols = list(pdf.columns)
    out = []
    for rec in pdf.to_numpy(dtype=object).tolist():
        out.append(tuple(_norm_value(v) for v in rec))
    return cols, out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> int:
    s_cols, s_rows = rows_of_spark(spark_df)
    e_cols, e_rows = rows_of_pandas(expected)
    assert s_cols == e_cols, f"columns differ: {s_cols} vs {e_cols}"
    assert len(s_rows) == len(e_rows), f"row count differs: spark {len(s_rows)} vs expected {len(e_rows)}"
    s_sorted = sorted(s_rows, key=_sort_key)
    e_sorted = sorted(e_rows, key=_sort_key)
    for i, (a, b) in enumerate(zip(s_sorted, e_sorted)):
        assert _close(a, b, tol), f"row {i} differs:\n spark    {a}\n expected {b}"
    return len(s_rows)


def assert_same_spark(actual, expected, tol: float = 1e-9) -> int:
    """Two Spark results hold the same rows (any order, float tolerance)."""
    a_cols, a_rows = rows_of_spark(actual)
    e_cols, e_rows = rows_of_spark(expected)
    assert a_cols == e_cols, f"columns differ: {a_cols} vs {e_cols}"
    assert len(a_rows) == len(e_rows), f"row count differs: {len(a_rows)} vs {len(e_rows)}"
    for i, (a, b) in enumerate(zip(sorted(a_rows, key=_sort_key), sorted(e_rows, key=_sort_key))):
        assert _close(a, b, tol), f"row {i} differs:\n actual   {a}\n expected {b}"
    return len(a_rows)
