"""Stream sources, the end-of-input marker and query running helpers."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Event time of the end-of-input marker: far beyond any reading.
END_MARKER_MICROS = 2 ** 52
END = "_end"
# Files of a table read in one micro-batch.
FILES_PER_BATCH = 100


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """The table ``name`` of ``data_dir``, one file or a folder of part files,
    read as a file stream."""
    path = os.path.join(data_dir, f"{name}.parquet")
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file source reads folders, so a single file is picked from its own.
    if any(f.endswith(f"/{name}.parquet") for f in table.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet files landing in ``folder``, ``max_files_per_trigger`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def largest_lateness(spark: SparkSession, data_dir: str, name: str, decode: Callable[[DataFrame], DataFrame], time: Column) -> float:
    """Seconds by which rows of a table lag behind the latest event time read
    before them, when its files are read in the order in which they landed.
    A watermark with this delay drops none of them.

    ``decode`` turns the table's rows into those of the stream and keeps
    ``received_at_ms``; ``time`` is their event time."""
    table = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    landed = table.withColumn("received_at_ms", F.unix_millis("_metadata.file_modification_time"))
    files = decode(landed).groupBy("received_at_ms").agg(F.min(time).alias("lo"), F.max(time).alias("hi"))
    # One row per file: small enough for one ordered scan.
    latest = F.max(F.unix_micros("hi")).over(Window.orderBy("received_at_ms"))
    behind = files.select((latest - F.unix_micros("lo")).alias("behind")).agg(F.max("behind")).first()[0]
    # Spark drops a row exactly at the watermark, so one second is added.
    return (behind or 0) / 1e6 + 1.0


def with_end_marker(stream: DataFrame, spark: SparkSession, folder: str, time_col: str = "ts",
                    time_type: str = "timestamp") -> DataFrame:
    """``stream`` with ``_end`` false, unioned with the stream of ``folder``,
    where ``write_end_marker`` lands the end-of-input marker later."""
    schema = f"{time_col} {time_type}, {END} boolean"
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    marker = spark.readStream.schema(schema).parquet(folder)
    return stream.withColumn(END, F.lit(False)).unionByName(marker, allowMissingColumns=True)


def write_end_marker(spark: SparkSession, folder: str, time_col: str = "ts", time_type: str = "timestamp") -> None:
    """Land the end-of-input marker: one row with its event time far in the
    future and ``_end`` true.  It moves the watermark past every open window,
    so it must follow the last reading: rows read after it are late."""
    if time_type == "timestamp":
        t = F.timestamp_micros(F.lit(END_MARKER_MICROS))
    else:
        t = F.lit(END_MARKER_MICROS // 1000).cast(time_type)
    spark.range(1).select(t.alias(time_col), F.lit(True).alias(END)).coalesce(1).write.mode("append").parquet(folder)


def run_to_end(query: StreamingQuery) -> list[dict]:
    """Wait for an ``availableNow`` query and return the progress report of
    every micro-batch.  A query keeps only its latest reports, so they are
    gathered while it runs."""
    reports, ended = {}, False
    while not ended:
        ended = query.awaitTermination(1)
        reports |= {p["batchId"]: p for p in query.recentProgress}
    if query.exception() is not None:
        raise query.exception()
    return list(reports.values())


def rows_dropped_by_watermark(progress: list[dict]) -> int:
    return int(sum(op.get("numRowsDroppedByWatermark", 0) for p in progress for op in p.get("stateOperators", [])))
