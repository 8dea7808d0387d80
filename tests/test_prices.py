"""Price operators on small rows made up for the tests, against plain Python."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta, timezone

from ticklake.operators import prices
from ticklake.schemas import METRIC, TICK_HISTORY

START = datetime(2026, 3, 2, 18, tzinfo=timezone.utc)


def test_bands_hold_at_high_prices_and_small_spreads(spark):
    pick, rows = random.Random(6), []
    for k in range(900):
        end = START + timedelta(seconds=5 * k + 5)
        if pick.random() < 0.7:
            spread = 400.0 if k % 90 == 0 else 1.0
            rows.append((end, "AA", 1e9 + spread * pick.random(), pick.randrange(0, 3), end - timedelta(seconds=5), end))
    want = {}
    used = [r for r in rows if r[3] > 0]
    for r in used:
        before = [x[2] for x in used if timedelta(0) < r[5] - x[5] <= timedelta(hours=1)]
        if len(before) >= 10:
            mean, deviation = statistics.fmean(before), statistics.stdev(before)
            if abs(r[2] - mean) > 3 * deviation + 1e-6 * mean:
                want[r[5]] = (len(before), "above" if r[2] > mean else "below")
    rows = [(*r[:2], r[2] / 1e6, *r[3:]) for r in rows] + rows
    got = prices.band_alerts(spark.createDataFrame([r if r[2] > 1e6 else (r[0], "BB", *r[2:]) for r in rows], METRIC))
    for ticker in ("AA", "BB"):
        assert {r.window_end.astimezone(timezone.utc): (r.history_rows, r.side) for r in got.where(f"ticker = '{ticker}'").collect()} == want


def test_trades_take_the_latest_vwap_across_chunks(spark):
    pick = random.Random(9)
    at = lambda: START + timedelta(seconds=pick.randrange(4 * 3600))
    stored = [(at(), pick.choice("AB"), 1.0 + k, pick.randrange(3), START, START + timedelta(seconds=k % 3)) for k in range(40)]
    ticks = [(pick.choice("ABC"), float(pick.randrange(3)), pick.randrange(-1, 4), 0, at()) for _ in range(400)] + [("A", 2.0, 1, 0, stored[0][0])]
    want: dict = {}
    for ticker, price, volume, _, when in ticks:
        if price > 0 and volume > 0:
            known = [(m[0], m[5], m[2]) for m in stored if m[1] == ticker and m[3] > 0 and m[0] <= when]
            hour = want.setdefault((ticker, when.replace(minute=0, second=0)), [0, 0, None, None])
            hour[0] += 1
            if known:
                hour[2], hour[3] = (hour[2] or 0) + price * volume, (hour[3] or 0) + max(known)[2] * volume
            else:
                hour[1] += 1
    tables = spark.createDataFrame(ticks, TICK_HISTORY), spark.createDataFrame(stored, METRIC)
    for chunk in (60, 7200):
        rows = prices.trades_against_vwap(*tables, chunk_seconds=chunk).collect()
        assert {(r.ticker, r.hour.astimezone(timezone.utc)): [r.trades, r.unmatched_trades, r.notional, r.benchmark_notional] for r in rows} == want
