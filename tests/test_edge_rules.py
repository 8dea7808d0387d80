"""Rules that only show on rare rows: nulls, line separators, large numbers, emptied days."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ticklake.functions.text import half_up_2dp
from ticklake.operators.quality import watermark_drops
from ticklake.operators.settings import normalize_symbols, settings_check
from ticklake.operators.topic import retry_duplicates
from ticklake.plans import table_jobs as TJ
from ticklake.schemas import MESSAGE, METRIC, TICK_HISTORY

NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)


def test_two_decimals_are_exact_at_every_size(spark):
    values = [17592186095175.895, 1.005, 0.995, -0.004, -2.5e14 - 0.125, 999999999999.995, 2.0**60, 123456789012345.675, 0.0, 99.995]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", half_up_2dp(F.col("v")).alias("text")).collect()
    for r in rows:
        due = Decimal(r.v).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r.text == str(due if due else abs(due)), r.v


def test_line_separators_are_not_line_ends(spark):
    rows = spark.createDataFrame([(1, "AA  ,BB\n", "5\n", "5")], "setting_id long, tickers string, target_msgs_per_sec string, window_seconds string")
    assert [r.ticker for r in normalize_symbols(rows).collect()] == ["AA  ", "BB"]
    assert settings_check(rows).first().error == "bad_rate"


def test_retries_without_a_key_across_chunks(spark):
    rows = [(None, "body", "t", 0, offset, NOON) for offset in (9, 11)]
    found = retry_duplicates(spark.createDataFrame(rows, MESSAGE), chunk_offsets=10).collect()
    assert [(r.offset, r.original_offset) for r in found] == [(11, 9)]


def test_every_delay_has_a_row(spark):
    assert watermark_drops(spark.createDataFrame([], TICK_HISTORY)).count() == 4


def test_a_day_left_without_rows_is_cleared(spark, tmp_path):
    first = (NOON, "AA", 1.0, 5, NOON, NOON + timedelta(seconds=5))
    later = (NOON + timedelta(days=1), *first[1:])  # the same window, stored again a day later
    table = str(tmp_path / "metrics")
    TJ.store_metrics(spark.createDataFrame([first, later], METRIC), table, str(tmp_path / "bad"))
    assert TJ.read_metrics_table(spark, table).count() == 2
    TJ.compact_metrics(spark, table, str(tmp_path))
    assert TJ.read_metrics_table(spark, table).count() == 1
