"""Device id helpers: base id and one-hot code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fleet suffix: one trailing '-' followed by digits.
FLEET_SUFFIX = r"-[0-9]+$"


def base_device(device: Column | str) -> Column:
    """The device id with one trailing ``-<digits>`` removed; other text,
    case and spaces are kept."""
    col = F.col(device) if isinstance(device, str) else device
    return F.regexp_replace(col, FLEET_SUFFIX, "")


def known_base_devices(profiles: DataFrame) -> DataFrame:
    """The known base ids with their one-hot position (0-based, ascending text).

    The lookup has a handful of rows; the window has no partition key because
    the whole table is one small group by design."""
    return profiles.select(
        "base_device",
        (F.row_number().over(_ascending_base()) - 1).alias("one_hot_index"),
    )


def _ascending_base():
    from pyspark.sql import Window

    return Window.orderBy("base_device")


def one_hot_columns(base: Column, devices: list[str], prefix: str = "dev_") -> list[Column]:
    """``dev_i = 1.0`` where ``base`` equals the i-th of ``devices``, else 0.0.
    A null base is all zero."""
    return [
        F.when(base == F.lit(d), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{prefix}{i}")
        for i, d in enumerate(devices)
    ]


def device_list(profiles: DataFrame) -> list[str]:
    """Known base ids in ascending text order.

    The profile lookup is a fixed table of a few rows, so fetching its ids to
    build literal one-hot expressions is bounded."""
    return sorted(r["base_device"] for r in profiles.select("base_device").distinct().collect())
