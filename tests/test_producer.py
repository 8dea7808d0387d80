"""Generated ticks: ranges, reproducibility, frequencies, and encode/decode round trips."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F
from ticklake.schemas import MESSAGE

SYMBOLS = ["AAA", "BBB", "CCC", "AAA"]


def _as_messages(spark, encoded):
    ts = pd.Timestamp("2026-03-03", tz="UTC").to_pydatetime()
    return encoded.select(
        "key",
        "value",
        F.lit("market.ticks").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit(ts).alias("timestamp"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE.fields])


def test_validate_fail_mode(spark, odd):
    import pytest

    from ticklake.operators.metrics import validate_metrics
    from ticklake.schemas import METRIC

    metrics = spark.read.schema(METRIC).parquet(os.path.join(odd, "vwap_metrics.parquet"))
    with pytest.raises(Exception, match="metric row with null columns"):
        validate_metrics(metrics, on_error="fail").collect()
