"""Sequence audit of delivered readings.

Each device numbers its messages (``seq``).  A reading is compared with the
highest ``seq`` the device delivered *before it in arrival order* (not the
previous one, which a reordered message would spoil): first, in order, gap
(with the number missing), duplicate or out of order.  A restarted publisher
reads as out of order until it passes the old mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ROWS_PER_BLOCK
from .scans import add_blocks, block_row_number, block_running_max, double_position, drop_blocks

def seq_classify(readings: DataFrame, order_cols: list[str] | None = None,
                 rows_per_block: int = ROWS_PER_BLOCK, id_col: str = "arrival_id") -> DataFrame:
    """``class`` and ``missing`` of every reading with a ``seq``, per device
    in arrival order ``order_cols`` (default ``arrival_id``)."""
    order_cols = order_cols or ["arrival_id"]
    cols = list(dict.fromkeys([id_col, "device", "seq", *order_cols]))
    d = readings.filter(F.col("seq").isNotNull()).select(*cols)
    d = add_blocks(d, ["device"], F.col(order_cols[0]), rows_per_block)
    d = drop_blocks(block_running_max(d, ["device"], [F.col(c) for c in order_cols], "seq", "_p"))
    p, seq = F.col("_p"), F.col("seq")
    cls = (
        F.when(p.isNull(), F.lit("first"))
        .when(seq == p + F.lit(1), F.lit("in_order"))
        .when(seq > p + F.lit(1), F.lit("gap"))
        .when(seq == p, F.lit("duplicate"))
        .otherwise(F.lit("out_of_order"))
    )
    missing = F.when(p.isNotNull() & (seq > p + F.lit(1)), seq - p - F.lit(1)).otherwise(F.lit(0)).cast("long")
    return d.select(id_col, "device", "seq", cls.alias("class"), missing.alias("missing"))


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("received"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("missing"),
        F.count_if(F.col("class") == F.lit("gap")).alias("gaps"),
        F.count_if(F.col("class") == F.lit("duplicate")).alias("duplicates"),
        F.count_if(F.col("class") == F.lit("out_of_order")).alias("out_of_order"),
    ]


def seq_integrity(classified: DataFrame) -> DataFrame:
    """Totals over classified readings; empty input gives zeros."""
    return classified.agg(F.count_distinct("device").alias("devices"), *_counts()).select(
        "devices", "received", "missing", "gaps", "duplicates", "out_of_order"
    )


def seq_integrity_by_device(classified: DataFrame) -> DataFrame:
    """The same totals per device; they sum to the overall totals."""
    return classified.groupBy("device").agg(*_counts())


def stamp_sequence(readings: DataFrame, order_cols: list[str] | None = None,
                   rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``seq`` = 1, 2, ... per device in ``order_cols`` (default ``ts``, then
    ``line_id``), for readings from sources that carry no sequence number.
    ``ts`` is fractional epoch seconds; rows without it are left out."""
    order_cols = order_cols or ["ts", "line_id"]
    d = readings.filter(F.col("ts").isNotNull())
    d = add_blocks(d, ["device"], double_position(F.col(order_cols[0])), rows_per_block)
    return drop_blocks(block_row_number(d, ["device"], [F.col(c) for c in order_cols], "seq"))
