"""The volume-weighted average price and its guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def notional(price: Column, volume: Column) -> Column:
    """price x volume as a double."""
    return price.cast("double") * volume.cast("double")


def guarded_vwap(notional_sum: Column, volume_sum: Column) -> Column:
    """notional / volume when volume is positive, else 0.0 (zero and negative totals)."""
    return F.when(volume_sum > 0, notional_sum / volume_sum.cast("double")).otherwise(F.lit(0.0))


def vwap_sums(price: str = "price", volume: str = "volume") -> list[Column]:
    """Partial-aggregable sums: ``notional`` and 64-bit ``total_volume``."""
    return [
        F.sum(notional(F.col(price), F.col(volume))).alias("notional"),
        F.sum(F.col(volume).cast("long")).alias("total_volume"),
    ]
