"""The reading store: a Parquet table partitioned by UTC event date, keyed by
``(ts, device)``.

Appends are first-wins and idempotent: within a load the earliest arriving
row of each key wins (``min_by`` on the arrival order, a hash aggregate on the
high-cardinality key, so no device is gathered into one task), then keys the
store already holds are removed with a ``left_anti`` join.  The store is first
cut to the days that the load touches, so older partitions are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ROWS_PER_BLOCK
from ..functions.numeric import utc_date
from ..operators.scans import add_blocks, block_row_number, drop_blocks, order_blocks
from ..schemas import READING_COLUMNS, STORED_READING

KEY = ["ts", "device"]
DAY_MICROS = 86_400_000_000


def first_wins(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per ``(ts, device)``: the one earliest in ``order_cols``, with
    its UTC event ``date``.  Rows with a null ts or device are not storable
    and are dropped.

    The date is a function of ``ts``, so grouping by ``(date, ts, device)``
    forms the same groups; it leaves the winners partitioned the way the
    store check joins them, so that join does not shuffle the load again."""
    value_cols = [c for c in READING_COLUMNS if c not in KEY]
    order_key = F.struct(*[F.col(c) for c in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    return (
        rows.filter(F.col("ts").isNotNull() & F.col("device").isNotNull())
        .groupBy(utc_date("ts").alias("date"), *KEY)
        .agg(F.min_by(F.struct(*[F.col(c) for c in value_cols]), order_key).alias("_w"))
        .select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in value_cols], "date")
    )


def store_keys(store: DataFrame) -> DataFrame:
    """``(date, ts, device)`` of every stored row; the date is the store's
    partition column when it has one, so date filters prune its files."""
    if "date" in store.columns:
        return store.select("date", *KEY)
    return store.select(utc_date("ts").alias("date"), *KEY)


def new_keys_only(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """Candidates whose key the store does not hold yet, matched on
    ``(date, ts, device)``."""
    cand = candidates if "date" in candidates.columns else candidates.withColumn("date", utc_date("ts"))
    return cand.join(store_keys(store), on=["date", *KEY], how="left_anti")


def on_days_of(store: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored rows of the UTC days on which ``rows`` fall.  The days, at
    most one per calendar day, become a filter on the store's partitions, or
    on the range of ``ts`` if it has none."""
    found = rows.select(F.unix_date(utc_date("ts")).alias("day")).filter(F.col("day").isNotNull()).distinct()
    days = [r.day for r in found.collect()]
    if "date" in store.columns:
        return store.filter(F.unix_date("date").isin(days))
    start, end = min(days, default=0) * DAY_MICROS, (max(days, default=-1) + 1) * DAY_MICROS
    return store.filter((F.col("ts") >= F.timestamp_micros(F.lit(start))) & (F.col("ts") < F.timestamp_micros(F.lit(end))))


def idempotent_append(rows: DataFrame, store: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """The rows a load appends: first-wins per key, keys already stored skipped.

    Applying the result to the store and running again yields nothing."""
    order_cols = order_cols or ["arrival_id"]
    return new_keys_only(first_wins(rows, order_cols), on_days_of(store, rows)).select(*READING_COLUMNS)


def append_to_store(new_rows: DataFrame, store_path: str) -> None:
    """Append rows to the store folder, partitioned by UTC event date and
    sorted by device and time within each file, which serves range reads.

    Rows are range-partitioned on ``(date, device, ts)``: every task writes a
    contiguous slice of that order, so files do not overlap, and a busy
    device or a whole day is cut over many tasks instead of landing in one."""
    (
        new_rows.select(*READING_COLUMNS)
        .withColumn("date", utc_date("ts"))
        .repartitionByRange("date", "device", "ts")
        .sortWithinPartitions("date", "device", "ts")
        .write.mode("append")
        .partitionBy("date")
        .parquet(store_path)
    )


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The date-partitioned store; ``date`` is its partition column."""
    schema = T.StructType([*STORED_READING.fields, T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(store_path)


def ranked_range(store: DataFrame, start: Column, end: Column, device: str | None = None,
                 rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Every row of the date-partitioned store with ``start <= ts < end``, of one
    device or of all; ``rank`` 1 is a device's latest.  Only the dates in range are read."""
    rows = store.filter((F.col("ts") >= start) & (F.col("ts") < end) & F.col("date").between(utc_date(start), utc_date(end)))
    if device is not None:
        rows = rows.filter(F.col("device") == F.lit(device))
    d = add_blocks(rows, ["device"], -F.unix_micros("ts"), rows_per_block)
    d = drop_blocks(block_row_number(d, ["device"], [F.col("ts").desc()], "rank"))
    return d.select("device", F.col("rank").cast("int").alias("rank"), *[c for c in READING_COLUMNS if c != "device"])


def range_scan(store: DataFrame, device: str, start, end, limit: int = 1000) -> DataFrame:
    """One device's readings with ``start <= ts < end``, latest first, at most
    ``limit``; ``rank`` 1 is the latest.  ``start`` and ``end`` are timestamps
    (``datetime``); a date-partitioned store prunes to the dates in range."""
    rows = store.filter(
        (F.col("device") == F.lit(device)) & (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    )
    if "date" in store.columns:
        rows = rows.filter(
            (F.col("date") >= F.lit(start.date())) & (F.col("date") <= F.lit(end.date()))
        )
    top = rows.orderBy(F.col("ts").desc()).limit(limit)
    # At most ``limit`` rows remain; numbering them is a bounded step.
    return top.select(
        F.row_number().over(Window.orderBy(F.col("ts").desc())).cast("int").alias("rank"),
        *READING_COLUMNS,
    )


def write_stats(rows: DataFrame, store: DataFrame, batch_size: int = 500, order_col: str = "arrival_id",
                rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per load batch of ``batch_size`` rows in arrival order: rows received,
    keys stored and conflicts, when the batches are appended one after the
    other with first-wins rules.

    A key is stored by the batch holding its first arrival, unless the store
    already had it.  Arrival positions are numbered range by range, so
    the global order never passes through one task."""
    d = order_blocks(rows.select(*dict.fromkeys([*KEY, order_col])), [order_col], rows_per_block)
    d = drop_blocks(block_row_number(d, [], [F.col(order_col)], "_pos"))
    d = d.withColumn("batch_no", F.floor((F.col("_pos") - F.lit(1)) / F.lit(batch_size)).cast("long") + F.lit(1))
    received = d.groupBy("batch_no").agg(F.count(F.lit(1)).alias("received"))
    firsts = (
        d.filter(F.col("ts").isNotNull() & F.col("device").isNotNull())
        .groupBy(utc_date("ts").alias("date"), *KEY).agg(F.min("batch_no").alias("batch_no"))
    )
    stored = new_keys_only(firsts, on_days_of(store, rows)).groupBy("batch_no").agg(F.count(F.lit(1)).alias("stored"))
    out = received.join(stored, "batch_no", "left").withColumn("stored", F.coalesce("stored", F.lit(0)).cast("long"))
    # The last batch number is a one-row aggregate, joined on a constant key.
    last = received.agg(F.max("batch_no").alias("_last")).withColumn("_k", F.lit(0))
    return out.withColumn("_k", F.lit(0)).join(F.broadcast(last), "_k").select(
        "batch_no", "received", "stored", (F.col("received") - F.col("stored")).alias("conflicts"),
        (F.col("batch_no") == F.col("_last")).alias("is_last"),
    )
