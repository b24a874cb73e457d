"""Joins with a derived table whose size is only known at run time.

A per-group summary (group sizes, wanted ranks, a device's latest time) is
small next to the rows it is joined back to, but it grows with the number of
groups, so broadcasting it blindly is unsafe.  ``join_summary`` writes the
summary once to the session's shared work folder, counts the written rows
and broadcasts it only when the count is within a bound; otherwise it falls
back to a shuffle join (with adaptive skew splitting).  The written table
also cuts the summary's lineage, so it is computed once and survives the
loss of an executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir

# Largest summary, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 500_000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the work folder and read back."""
    path = os.path.join(new_run_dir(df.sparkSession, name), "table")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def join_summary(rows: DataFrame, summary: DataFrame, on: list[str], how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS, name: str = "summary") -> DataFrame:
    """``rows.join(summary, on, how)``, broadcasting ``summary`` when it has
    at most ``max_rows`` rows."""
    table = written(summary, name)
    if table.count() <= max_rows:
        return rows.join(F.broadcast(table), on=on, how=how)
    return rows.join(table, on=on, how=how)
