"""Console text of ticks and results, checked against exact decimal arithmetic."""

from __future__ import annotations

import os
import random
import struct
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from ticklake.functions.text import half_up_2dp, timestamp_text
from ticklake.operators.metrics import result_lines, tick_lines
from ticklake.schemas import METRIC, TICK_HISTORY


def exact_2dp(x: float) -> str:
    q = Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return "0.00" if q == 0 else f"{q:.2f}"


def test_half_up_matches_exact_decimal(spark):
    rng = random.Random(7)
    values = [1.005, 0.125, -0.125, 349.996, 0.0, -0.0, 2.675, 1.115, 0.005, 0.015, 1e-9, 123456.785, 9.995]
    values += [rng.uniform(0, 1000) for _ in range(3000)]
    values += [round(rng.uniform(0, 500), 3) for _ in range(3000)]
    values += [k / 1000 for k in range(0, 20000, 5)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(52) | (1023 << 52)))[0] for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(half_up_2dp(F.col("v")).alias("t")).collect()]
    want = [exact_2dp(v) for v in values]
    bad = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not bad, bad[:5]


def test_timestamp_text(spark):
    rows = [("2026-03-02 18:00:05",), ("2026-03-02 18:01:45.124892",), ("2026-03-02 18:01:45.1",)]
    df = spark.createDataFrame(rows, "s string").select(F.to_timestamp("s").alias("t"))
    got = [r.x for r in df.select(timestamp_text(F.col("t")).alias("x")).collect()]
    assert got == ["2026-03-02 18:00:05.0", "2026-03-02 18:01:45.124892", "2026-03-02 18:01:45.1"]


def _ts_text(ts: pd.Timestamp) -> str:
    ts = ts.tz_convert("UTC") if ts.tzinfo else ts
    frac = f"{ts.microsecond:06d}".rstrip("0") or "0"
    return ts.strftime("%Y-%m-%d %H:%M:%S") + "." + frac


def test_result_lines_brute_force(spark, odd):
    metrics = spark.read.schema(METRIC).parquet(os.path.join(odd, "vwap_metrics.parquet"))
    got = sorted(r.line for r in result_lines(metrics).collect())
    want = []
    for r in metrics.toPandas().itertuples():
        vals = [r.ticker, r.vwap, r.total_volume, r.window_start, r.window_end]
        if any(pd.isna(v) for v in vals):
            continue
        want.append(
            f"VwapResult{{ticker='{r.ticker}', vwap={exact_2dp(r.vwap)}, totalVolume={int(r.total_volume)}, "
            f"window=[{_ts_text(pd.Timestamp(r.window_start))}, {_ts_text(pd.Timestamp(r.window_end))}]}}"
        )
    assert got == sorted(want)


def test_tick_lines_brute_force(spark, odd):
    ticks = spark.read.schema(TICK_HISTORY).parquet(os.path.join(odd, "tick_history.parquet"))
    got = sorted(r.line for r in tick_lines(ticks).collect())
    want = sorted(
        f"MarketEvent{{ticker='{r.ticker}', price={exact_2dp(r.price)}, volume={r.volume}, timestamp={r.timestamp}}}"
        for r in ticks.toPandas().itertuples()
    )
    assert got == want
