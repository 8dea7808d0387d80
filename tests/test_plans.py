"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest
from ticklake.plans import tick_reports as TR


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    text = plan_text(TR.hourly_vwap_report(spark, sf001))
    assert text.index("partial_sum") > text.index("Exchange")  # partial step sits below the exchange


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(TR.vwap_by_ticker_report(spark, sf001))
    assert "ReadSchema: struct<ticker:string,price:double,volume:int>" in text
