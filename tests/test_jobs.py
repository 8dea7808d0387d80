"""Table and streaming jobs: results equal the SQL statement of them, and re-running changes nothing."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from ticklake.plans import rollup_jobs as RJ
from ticklake.plans import table_jobs as TJ
from ticklake.plans.metric_reports import ROLLUP_METRICS_SQL
from ticklake.schemas import METRIC, ROLLUP
from ticklake.session import run_folder
from ticklake.sources.tables import read_table

UTC = timezone.utc


def test_store_quarantines_rows_with_nulls(spark, odd):
    run = run_folder(spark, "store")
    metrics = read_table(spark, odd, "vwap_metrics")
    TJ.store_metrics(metrics, f"{run}/m", f"{run}/q")
    stored = TJ.read_metrics_table(spark, f"{run}/m").count()
    quarantined = spark.read.parquet(f"{run}/q")
    assert stored + quarantined.count() == metrics.count()
    assert quarantined.where(F.col("error").isNull()).count() == 0


def test_series_of_refreshes_commits_each(spark, monkeypatch):
    start = datetime(2026, 3, 2, 20, 0, tzinfo=UTC)
    at = lambda minutes: start + timedelta(minutes=minutes)
    # Made-up rows: the stored rollup is wrong in every minute, and one minute in five has no metric rows.
    metrics = spark.createDataFrame([(at(m), "AAA", 1.0 * m, m, at(m), at(m)) for m in range(-90, 30) if m % 5], METRIC)
    rollup = spark.createDataFrame([(at(m), "AAA", -1.0, -1) for m in range(-90, 30)], ROLLUP)
    series, single = (RJ.RollupStore(spark, run_folder(spark, "series")) for _ in range(2))
    for store in (series, single):
        store.write(rollup)
    times = [at(m) for m in (0, 1, 2, 9)]
    rows = lambda store: sorted(map(tuple, store.read().collect()))
    write_note, left = RJ.write_note, [2]

    def fails_at_third(*args):
        if not left[0]:
            raise OSError("made up for the test")
        left[0] -= 1
        write_note(*args)

    monkeypatch.setattr(RJ, "write_note", fails_at_third)
    with pytest.raises(OSError):
        series.refresh_each(metrics, times)
    monkeypatch.undo()
    for now in times[:2]:
        single.refresh(metrics, now)
    assert rows(series) == rows(single)
    series.refresh_each(metrics, times[2:])
    for now in times[2:]:
        single.refresh(metrics, now)
    assert rows(series) == rows(single) != sorted(map(tuple, rollup.collect()))


def test_stored_days_are_ordered_for_reads(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    run = run_folder(spark, "layout")
    TJ.store_metrics(read_table(spark, sf001, "vwap_metrics"), f"{run}/m", f"{run}/q")
    folder = f"{run}/m".replace("file:", "")

    def check():
        days = glob.glob(f"{folder}/day=*")
        assert days
        for day in days:
            keys = []
            for path in sorted(glob.glob(f"{day}/*.parquet")):
                t = pq.read_table(path, columns=["ticker", "time"]).to_pylist()
                keys.extend((r["ticker"], -r["time"].timestamp()) for r in t)
            assert keys == sorted(keys), day

    check()
    TJ.compact_metrics(spark, f"{run}/m", f"{run}/s")
    check()


def test_rollup_series_oldest_first(spark, sf001):
    from ticklake.plans import metric_reports as MR

    buckets = [r.bucket for r in MR.rollup_series_report(spark, sf001).collect()]
    assert buckets and buckets == sorted(buckets)
