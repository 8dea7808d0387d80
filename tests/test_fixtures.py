"""Hand-written rows with known answers: window edges, zero and negative totals, 32-bit overflow."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ticklake.operators import metrics as M
from ticklake.operators import rollup as R
from ticklake.operators import vwap as V
from ticklake.plans import rollup_jobs as RJ
from ticklake.schemas import METRIC, TICK_HISTORY
from ticklake.session import run_folder

UTC = timezone.utc
T0 = datetime(2024, 1, 1, tzinfo=UTC)


def at(ms: int) -> datetime:
    return T0 + timedelta(milliseconds=ms)


# Made-up ticks; the tick's own timestamp is 0 everywhere to show it is ignored.
TICKS = [
    ("AAA", 10.0, 100, 0),
    ("BBB", 50.0, 10, 2000),
    ("AAA", 20.0, 300, 4999),
    ("AAA", 30.0, 100, 5000),
    ("ZRO", 99.0, 0, 6000),
    ("NEG", 10.0, 5, 7000),
    ("NEG", 20.0, -8, 8000),
    ("BIG", 2.0, 2147483647, 11000),
    ("BIG", 4.0, 2147483647, 12000),
    ("AAA", 40.0, 50, 57000),
    ("AAA", 60.0, 150, 61000),
]

FIVE_SECOND = {
    ("AAA", 0): (17.5, 400),
    ("BBB", 0): (50.0, 10),
    ("AAA", 5): (30.0, 100),
    ("NEG", 5): (0.0, -3),
    ("ZRO", 5): (0.0, 0),
    ("BIG", 10): (3.0, 4294967294),
    ("AAA", 55): (40.0, 50),
    ("AAA", 60): (60.0, 150),
}


@pytest.fixture()
def ticks(spark):
    rows = [(t, p, v, 0, at(ms)) for t, p, v, ms in TICKS]
    return spark.createDataFrame(rows, TICK_HISTORY)


def test_five_second_windows(ticks):
    got = {
        (r.ticker, int((r.window_start - T0.replace(tzinfo=None)).total_seconds())): (r.vwap, r.total_volume)
        for r in V.tumbling_vwap(ticks, "arrival_time", 5).collect()
    }
    assert got == FIVE_SECOND


def test_whole_table_and_any_split(ticks):
    whole = {r.ticker: (r.notional, r.total_volume, r.vwap) for r in V.vwap_by_key(ticks).collect()}
    assert whole["AAA"] == (21000.0, 700, 30.0)
    assert whole["ZRO"][2] == 0.0 and whole["NEG"][2] == 0.0
    parts = V.vwap_partials(ticks, ["ticker", F.col("volume") % 2]).drop("(volume % 2)")
    merged = {r.ticker: (r.notional, r.total_volume, r.vwap) for r in V.merge_vwap_partials(parts, ["ticker"]).collect()}
    assert merged == whole


def _metric_rows(spark, ticks):
    return M.metric_rows(V.tumbling_vwap(ticks, "arrival_time", 5), F.col("window_end"))


def test_metric_rows_and_emit_shape(spark, ticks):
    rows = _metric_rows(spark, ticks).collect()
    assert all(r.time == r.window_end for r in rows)
    emitted = M.metric_rows(V.tumbling_vwap(ticks, "arrival_time", 5), F.col("window_end"), bounds="emit").collect()
    assert all(r.window_start == r.window_end == r.time for r in emitted)


def test_minute_rollup_uses_insert_time_and_plain_mean(spark, ticks):
    got = {
        (r.bucket.minute, r.ticker): (r.avg_vwap, r.total_volume)
        for r in R.rollup_metrics(_metric_rows(spark, ticks)).collect()
    }
    assert got == {
        (0, "AAA"): (23.75, 500),
        (0, "BBB"): (50.0, 10),
        (0, "BIG"): (3.0, 4294967294),
        (0, "NEG"): (0.0, -3),
        (0, "ZRO"): (0.0, 0),
        (1, "AAA"): (50.0, 200),
    }


def test_null_in_each_column_is_rejected(spark):
    base = (at(5000), "AAA", 17.5, 400, at(0), at(5000))
    rows = [tuple(None if i == j else v for i, v in enumerate(base)) for j in range(6)] + [base]
    out = M.null_columns(spark.createDataFrame(rows, METRIC)).collect()
    assert [r.error for r in out] == ["time", "ticker", "vwap", "total_volume", "window_start", "window_end", None]


def test_refresh_steps(spark, ticks):
    metrics = _metric_rows(spark, ticks)
    store = RJ.RollupStore(spark, run_folder(spark, "fixture-refresh"))
    store.write(spark.createDataFrame([], "bucket timestamp, ticker string, avg_vwap double, total_volume long"))

    def state():
        return {(r.bucket.hour, r.bucket.minute, r.ticker): (r.avg_vwap, r.total_volume) for r in store.read().collect()}

    store.refresh(metrics, T0 + timedelta(minutes=2, seconds=30))
    first = state()
    assert set(first) == {(0, 0, t) for t in ("AAA", "BBB", "BIG", "NEG", "ZRO")}
    store.refresh(metrics, T0 + timedelta(minutes=3, seconds=30))
    second = state()
    assert second[(0, 1, "AAA")] == (50.0, 200) and len(second) == 6
    store.refresh(metrics, T0 + timedelta(minutes=3, seconds=30))
    assert state() == second
    # Made-up late metric rows: the first is too old for the next refresh.
    late = spark.createDataFrame(
        [
            (at(30000), "AAA", 100.0, 10, at(25000), at(30000)),
            (at(90000), "AAA", 80.0, 100, at(85000), at(90000)),
        ],
        METRIC,
    )
    store.refresh(metrics.unionByName(late), T0 + timedelta(hours=1, seconds=30))
    last = state()
    assert last[(0, 0, "AAA")] == (23.75, 500)
    assert last[(0, 1, "AAA")] == (60.0, 300)
