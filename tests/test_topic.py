"""Topic reports whose work is split into chunks give the same rows for any chunk size."""

from __future__ import annotations

import os
import random
import re
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_frames_match, duckdb_frame, spark_frame
from ticklake.operators import topic as T
from ticklake.schemas import MESSAGE


def retries_one_by_one(rows):
    """The records that follow one of their own partition, key and body within a second."""
    found, latest = set(), {}
    for key, value, _, partition, offset, time in sorted(set(rows), key=lambda r: r[4]):
        before, latest[partition, key, value] = latest.get((partition, key, value)), (offset, time)
        if value is not None and before and time and before[1] and abs(time - before[1]) <= timedelta(seconds=1):
            found.add((partition, offset, before[0], key, time))
    return found


@pytest.mark.parametrize("chunk", [1, 4, 25, 1000])
@pytest.mark.parametrize("jitter", [0, 3, 40])
def test_retry_duplicates_with_nulls_copies_and_times_out_of_order(spark, chunk, jitter):
    draw = random.Random(chunk + jitter)
    start = datetime(2026, 3, 3)
    rows = [
        (
            draw.choice(["A", "B", None]),
            draw.choice(["x", "y", "", None]),
            "ticks",
            draw.choice([0, 0, None]),
            offset,
            draw.choice([start + timedelta(seconds=offset // 3 + draw.randint(0, jitter))] * 9 + [None]),
        )
        for offset in range(300)
    ]
    rows += draw.sample(rows, 60)  # delivered again
    got = T.retry_duplicates(spark.createDataFrame(rows, MESSAGE), chunk_offsets=chunk).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == retries_one_by_one(rows)


def test_retry_duplicates_shuffles_all_records_once(spark, odd):
    msgs = spark.read.schema(MESSAGE).parquet(os.path.join(odd, "tick_messages.parquet"))
    plan = T.retry_duplicates(msgs)._jdf.queryExecution().executedPlan().toString()
    # Of the two exchanges by body, the upper one gets what was kept in the join with the chunks' times.
    upper, lower = [at.start() for at in re.finditer(r"Exchange hashpartitioning\([^)]*digest", plan)]
    assert upper < plan.index("BroadcastHashJoin") < lower


@pytest.mark.parametrize("chunk", [1, 7, 3600])
def test_chunked_tick_reports_any_chunk(spark, odd, chunk):
    from ticklake.operators import quality as Q
    from ticklake.operators import vwap as V
    from ticklake.plans import tick_reports as TR
    from ticklake.schemas import TICK_HISTORY

    history = spark.read.schema(TICK_HISTORY).parquet(os.path.join(odd, "tick_history.parquet"))
    cum = spark_frame(V.cumulative_vwap(history, "arrival_time", chunk_seconds=chunk))
    assert_frames_match(cum, duckdb_frame(odd, TR.INTRADAY_CUMULATIVE_VWAP_SQL), ["ticker", "arrival_time"])
    gaps = spark_frame(Q.activity_gaps(history, chunk_seconds=chunk))
    assert_frames_match(gaps, duckdb_frame(odd, TR.TICKER_ACTIVITY_GAPS_SQL), ["ticker"])
