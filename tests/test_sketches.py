"""Approximate reports stay within their stated error; exact reports match brute force."""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pandas as pd
from ticklake.operators.quality import UNICODE_WHITE_SPACE
from ticklake.plans import tick_reports as TR
from ticklake.schemas import TICK_HISTORY


def test_volume_quantiles_rank_error(spark, sf001):
    history = spark.read.schema(TICK_HISTORY).parquet(os.path.join(sf001, "tick_history.parquet")).toPandas()
    got = TR.approx_volume_quantiles_report(spark, sf001).toPandas()
    by = {t: np.sort(g["volume"].to_numpy()) for t, g in history.groupby("ticker")}
    for r in got.itertuples():
        vols = by[r.ticker]
        n = len(vols)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vols
            below = np.searchsorted(vols, v, side="left")
            upto = np.searchsorted(vols, v, side="right")
            assert below <= (q + 0.01) * n and upto >= (q - 0.01) * n


def _canonical(t: str) -> str:
    return unicodedata.normalize("NFKC", t).strip(UNICODE_WHITE_SPACE).upper()
