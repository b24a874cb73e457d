"""Ordered scans per key that do not gather a key into one task.

Row numbers, running maxima and "previous value" per device are window
functions partitioned by device.  Spark evaluates such a window with every row
of a device in one task, which fails when one device holds a large share of
all rows.  The helpers here split every *hot* key (more than
``rows_per_block`` rows) into consecutive blocks of its ordering position,
run the window per ``(key, block)``, and carry the cross-block part
(row offsets, prior maxima, the last value of the previous block) through a
small per-block summary that is joined back.  The summary is aggregated
from the windowed rows, which are already partitioned by ``(key, block)``,
so it adds no shuffle of the data and shares the window's input exchange.

The summary holds only hot keys' blocks.  A hot key has more than
``rows_per_block`` rows and is cut into at most ``rows / rows_per_block + 1``
blocks, so the summary has at most ``2 * total_rows / rows_per_block`` rows:
a proven bound, which is why it is broadcast.  Keys below the budget
keep one block; when no key is over it, the block is a constant and the
plan is the plain per-key window with a single pass over the input.  A key has at
most ``QUANTILES`` blocks.  A scan of a whole table has no such limit: it takes
``order_blocks`` and an empty list of keys.

Usage::

    d = add_blocks(df, ["device"], F.col("arrival_id"), rows_per_block)
    d = block_row_number(d, ["device"], [F.col("arrival_id")], "n")
    d = drop_blocks(d)

The position column must be a long that never decreases along the order
(the first ordering column, or a coarsening of it), so that blocks follow the
order and rows that tie on the order share a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ROWS_PER_BLOCK
from .joins import written

BLOCK = "_blk"
HOT = "_hot"
# Most blocks of one key.
QUANTILES = 512
# Rows that one task sorts at once, about, when a table is large.
ROWS_PER_TASK = 1_000_000
_MIN_LONG = -(2 ** 63)
_MAX_LONG = 2 ** 63 - 1


def spread(df: DataFrame, keys: list[str], rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df``, which has about ``rows`` rows, placed by ``keys`` for windows over
    them.  The session's number of shuffle partitions is fixed, so with it a task's
    rows would grow with the table; a large table gets more partitions."""
    parts = -(-rows // rows_per_task)
    if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(parts, *keys)


def double_position(value: Column, scale: float = 1e6) -> Column:
    """A long that never decreases as a double grows (NaN last), for cutting
    a scan ordered by a double column into blocks."""
    limit = 9.0e18 / scale
    in_range = (value >= F.lit(-limit)) & (value <= F.lit(limit))
    return (
        F.when(in_range, F.floor(value * F.lit(scale)))
        .when(F.isnan(value) | (value > F.lit(0.0)), F.lit(_MAX_LONG))
        .otherwise(F.lit(_MIN_LONG))
    )


def block_bounds(d: DataFrame, keys: list[str], rows_per_block: int) -> DataFrame | None:
    """``_bounds`` of the blocks of every key with more than ``rows_per_block``
    rows, cut at quantiles of ``_pos``; none if there is no such key."""
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > F.lit(rows_per_block))
    # The hot keys are written once and measured.
    hot = written(counts, "block_sizes")
    if hot.isEmpty():
        return None
    cuts = d.join(F.broadcast(hot), on=keys).groupBy(*keys, "_n").agg(
        F.percentile_approx("_pos", [i / QUANTILES for i in range(1, QUANTILES)], 20 * QUANTILES).alias("_q"))
    blocks = F.least(F.ceil(F.col("_n") / F.lit(rows_per_block)), F.lit(QUANTILES))
    chosen = F.transform(F.sequence(F.lit(1), F.greatest(blocks - 1, F.lit(1))),
                         lambda i: F.element_at("_q", F.greatest(F.floor(i * QUANTILES / blocks), F.lit(1)).cast("int")))
    return written(cuts.select(*keys, F.coalesce(F.array_distinct(chosen), F.array().cast("array<bigint>")).alias("_bounds")), "block_bounds")


def block_of(position: Column) -> Column:
    """The block in which ``position`` lies, by the row's ``_bounds``."""
    return F.size(F.filter("_bounds", lambda b: b <= position)).cast("long")


def add_blocks(df: DataFrame, keys: list[str], position: Column,
               rows_per_block: int = ROWS_PER_BLOCK, rows: int = 0) -> DataFrame:
    """Add ``_blk`` (block of the row within its key) and ``_hot``.

    Keys with at most ``rows_per_block`` rows get block 0.  A hotter key is
    cut at quantiles of ``position``, so that each block holds about
    ``rows_per_block`` of its rows however uneven the positions are.

    With ``rows``, the number of rows of ``df``, a large table is also spread so
    that a task holds about ``rows_per_block`` of them."""
    d = df.withColumn("_pos", position.cast("long"))
    bounds = block_bounds(d, keys, rows_per_block)
    # With no hot key the block and flag are constants, so the optimizer drops
    # the per-block summaries and their extra passes over the input.
    if bounds is None:
        # Placed by the keys alone: a constant block would be dropped from the windows, which then shuffle again.
        return spread(df, keys, rows, rows_per_block).withColumn(HOT, F.lit(False)).withColumn(BLOCK, F.lit(0).cast("long"))
    joined = d.join(F.broadcast(bounds), on=keys, how="left")
    blocks = (
        joined.withColumn(HOT, F.col("_bounds").isNotNull())
        .withColumn(BLOCK, F.when(~F.col(HOT), F.lit(0).cast("long")).when(F.col("_pos").isNull(), F.lit(_MIN_LONG)).otherwise(block_of(F.col("_pos"))))
        .drop("_pos", "_bounds")
    )
    return spread(blocks, [*keys, BLOCK], rows, rows_per_block)


def order_blocks(df: DataFrame, order: list[str], rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Blocks for one scan of the whole table, used with no keys: ``df`` written
    in ranges of ``order`` of about ``rows_per_block`` rows, as many as it takes."""
    rows = written(df, "unordered")
    blocks = -(-rows.count() // rows_per_block)
    if blocks <= 1:
        return rows.withColumn(HOT, F.lit(False)).withColumn(BLOCK, F.lit(0).cast("long"))
    ranges = rows.repartitionByRange(blocks, *order).withColumn(BLOCK, F.spark_partition_id().cast("long"))
    return written(ranges, "ordered").withColumn(HOT, F.lit(True))


def drop_blocks(df: DataFrame) -> DataFrame:
    return df.drop(BLOCK, HOT)


def _local(keys: list[str], order: list[Column]):
    return Window.partitionBy(*keys, BLOCK).orderBy(*order)


def _per_key_blocks(keys: list[str]):
    return Window.partitionBy(*keys).orderBy(BLOCK)


def block_row_number(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    local = df.withColumn("_local_rn", F.row_number().over(_local(keys, order)))
    counts = local.filter(F.col(HOT)).groupBy(*keys, BLOCK).agg(F.max("_local_rn").alias("_cnt"))
    before = _per_key_blocks(keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, BLOCK, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset")
    )
    out = local.join(F.broadcast(offsets), on=[*keys, BLOCK], how="left")
    return out.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local_rn")).cast("long")
    ).drop("_local_rn", "_offset")


def block_running_max(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str,
                      inclusive: bool = False) -> DataFrame:
    """Maximum of ``value`` over the key's rows before each row in ``order``
    (and the row itself when ``inclusive``).  Null when there is none."""
    end = 0 if inclusive else -1
    frame = _local(keys, order).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_local_max", F.max(value).over(frame))
    maxima = local.filter(F.col(HOT)).groupBy(*keys, BLOCK).agg(F.max(value).alias("_bmax"))
    before = _per_key_blocks(keys).rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select(*keys, BLOCK, F.max("_bmax").over(before).alias("_prior_max"))
    out = local.join(F.broadcast(prior), on=[*keys, BLOCK], how="left")
    return out.withColumn(name, F.greatest("_local_max", "_prior_max")).drop("_local_max", "_prior_max")


def block_previous(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """``value`` of the row before each row of its key in ``order`` (lag 1)."""
    w = _local(keys, order)
    local = df.withColumn("_local_prev", F.lag(value).over(w)).withColumn(
        "_first_in_block", F.row_number().over(w) == 1
    )
    order_key = F.struct(*order) if len(order) > 1 else order[0]
    lasts = local.filter(F.col(HOT)).groupBy(*keys, BLOCK).agg(F.max_by(value, order_key).alias("_blast"))
    prev_block = lasts.select(*keys, BLOCK, F.lag("_blast").over(_per_key_blocks(keys)).alias("_carry"))
    out = local.join(F.broadcast(prev_block), on=[*keys, BLOCK], how="left")
    return out.withColumn(
        name, F.when(F.col("_first_in_block"), F.col("_carry")).otherwise(F.col("_local_prev"))
    ).drop("_local_prev", "_first_in_block", "_carry")


def block_running_sum(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the key's rows up to and including each row in ``order``."""
    frame = _local(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local_sum", F.sum(value).over(frame))
    sums = local.filter(F.col(HOT)).groupBy(*keys, BLOCK).agg(F.sum(value).alias("_bsum"))
    before = _per_key_blocks(keys).rowsBetween(Window.unboundedPreceding, -1)
    prior = sums.select(*keys, BLOCK, F.sum("_bsum").over(before).alias("_prior_sum"))
    out = local.join(F.broadcast(prior), on=[*keys, BLOCK], how="left")
    return out.withColumn(name, F.col("_local_sum") + F.coalesce(F.col("_prior_sum"), F.lit(0))).drop(
        "_local_sum", "_prior_sum")
