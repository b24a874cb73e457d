"""Replay CSV lines to typed readings.

The replay files are kept one line per row (``csv_lines``).  Parsing is a
``split`` on commas (fields never contain commas), quote removal and
``try_cast``, all JVM-side, so no line is handled in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_FIELDS = ["ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp"]
_NUMERIC = {"ts", "co", "humidity", "lpg", "smoke", "temp"}
_FLAGS = {"light", "motion"}
# Numbers with a Java type suffix (``1.0d``), which a cast would accept.
_SUFFIXED = r"(?i)[0-9.][df]\s*$"


def csv_readings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One typed reading per data line.

    Skipped: header lines (first field exactly ``ts``), blank or white-space
    lines and lines with fewer than 9 fields.  Numbers that do not parse are
    null (``nan`` is NaN); a flag is true only for the exact text ``true``;
    ``device`` is the field text unchanged."""
    parts = F.split(F.col(line_col), ",")
    field = {name: F.regexp_replace(parts[i], '"', "") for i, name in enumerate(CSV_FIELDS)}
    out = []
    for name in CSV_FIELDS:
        if name in _NUMERIC:
            out.append(F.when(~field[name].rlike(_SUFFIXED), field[name].try_cast("double")).alias(name))
        elif name in _FLAGS:
            out.append((field[name] == F.lit("true")).alias(name))
        else:
            out.append(field[name].alias(name))
    carried = [c for c in ("line_id", "file_name", "line_no") if c in lines.columns]
    return lines.filter(
        (F.size(parts) >= 9)
        & (F.trim(F.col(line_col)) != F.lit(""))
        & (field["ts"] != F.lit("ts"))
    ).select(*carried, *out)


def rejected_line_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Counts of lines by outcome: header, blank, short or data."""
    parts = F.split(F.col(line_col), ",")
    first = F.regexp_replace(parts[0], '"', "")
    outcome = (
        F.when(F.trim(F.col(line_col)) == F.lit(""), F.lit("blank"))
        .when(F.size(parts) < 9, F.lit("short"))
        .when(first == F.lit("ts"), F.lit("header"))
        .otherwise(F.lit("data"))
    )
    return lines.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))
