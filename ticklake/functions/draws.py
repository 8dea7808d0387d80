"""Reproducible random draws from a seed and a row id.

Each draw hashes (seed, stream, id), so a row gets the same values whatever
the number of partitions or executors; ``rand(seed)`` would not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def uniform(seed: int, stream: str, row_id: Column) -> Column:
    """A double uniform in [0, 1) from 53 hashed bits."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.lit(stream), row_id.cast("long"))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def uniform_int(seed: int, stream: str, row_id: Column, low: int, high: int) -> Column:
    """An integer uniform in [low, high]."""
    span = high - low + 1
    return (F.lit(low) + F.floor(uniform(seed, stream, row_id) * F.lit(span))).cast("int")
