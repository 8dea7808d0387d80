"""Streaming jobs agree with their batch twins, and processing-time windows count every tick once."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_frames_match, spark_frame
from ticklake.plans import forecast as FC
from ticklake.schemas import TICK_HISTORY
from ticklake.streaming import runs as SR


def test_processing_time_counts_every_tick(spark, odd):
    out = SR.processing_time_vwap_run(spark, odd).toPandas()
    history = spark.read.schema(TICK_HISTORY).parquet(os.path.join(odd, "tick_history.parquet")).toPandas()
    got = out.groupby("ticker")["total_volume"].sum().sort_index()
    want = history.groupby("ticker")["volume"].sum().astype("int64").sort_index()
    pd.testing.assert_series_equal(got, want, check_names=False)
    assert ((out["window_end"] - out["window_start"]) == pd.Timedelta(seconds=5)).all()


def test_forecast_beats_naive_on_held_out_windows(spark, sf001):
    out = FC.volume_forecast_report(spark, sf001).toPandas()
    assert out["ticker"].is_unique and (out["forecast_volume"] >= 0).all()
    model, naive = out["holdout_mae"].iloc[0], out["naive_mae"].iloc[0]
    assert model < naive


def test_publishing_computes_the_results_once_for_all_sinks(spark, tmp_path):
    from datetime import datetime, timedelta

    from ticklake.streaming import processor as P
    from ticklake.streaming.batches import put_batch

    start, paths = datetime(2026, 3, 3), P.JobPaths(str(tmp_path))
    end = start + timedelta(seconds=5)
    put_batch(spark.createDataFrame([("AA", start, end, 10.0, 5), ("BB", start, end, 7.0, -7)], P.WINDOW_SUMS), paths.partials, 0)
    put_batch(spark.createDataFrame([("AA", start, end, 20.0, 5), ("CC", None, None, 9.0, 3)], P.WINDOW_SUMS), paths.partials, 1)
    sent = []

    def sink(rows, _):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        sent.append((rows.columns, "InMemoryTableScan" in plan, {tuple(r)[1:] for r in rows.collect()}))

    want = {("AA", 3.0, 10, start, end), ("BB", 0.0, -7, start, end)}
    for _ in range(2):  # publishing again replaces the rows
        stored = P.publish_metrics(spark, paths, lines_to=paths.lines, extra_sinks=[sink])
        assert sorted(tuple(r)[1:] for r in stored.collect()) == sorted(want)
        assert spark.read.text(paths.lines).count() == 2
        assert [(r.ticker, r.error) for r in spark.read.parquet(paths.metrics_quarantine).collect()] == [("CC", "window_start,window_end")]
    assert sent == [(stored.columns, True, want)] * 2


def test_repeated_batch_replaces_its_rows(spark, tmp_path):
    from ticklake.streaming.batches import put_batch

    for batch_id, n in ((0, 3), (1, 5), (1, 4)):
        put_batch(spark.range(n), str(tmp_path / "table"), batch_id)
    assert spark.read.parquet(str(tmp_path / "table")).count() == 7


def test_replay_and_rollup_in_reverse_order_with_a_stop(spark, odd, tmp_path):
    from ticklake.operators.rollup import rollup_metrics
    from ticklake.operators.vwap import tumbling_vwap
    from ticklake.schemas import METRIC
    from ticklake.streaming import processor as P

    jobs = (
        ("tick_history", TICK_HISTORY, "arrival_time", P.start_replay, P.publish_replay, lambda t: tumbling_vwap(t, "arrival_time", 5), "window_start"),
        ("vwap_metrics", METRIC, "time", P.start_minute_rollup, P.publish_minute_rollup, rollup_metrics, "bucket"),
    )
    for name, schema, clock, start, publish, batch, key in jobs:
        table = spark.read.schema(schema).parquet(os.path.join(odd, f"{name}.parquet"))
        cut = table.selectExpr(f"percentile_approx({clock}, 0.5)").first()[0]
        source, paths = str(tmp_path / name), P.JobPaths(str(tmp_path / f"{name}-job"))
        for part in (F.col(clock) >= F.lit(cut), F.coalesce(F.col(clock) < F.lit(cut), F.lit(True))):
            table.where(part).coalesce(1).write.mode("append").parquet(source)
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
            P.await_all(start(spark, stream, paths, {"availableNow": True}))
            found = publish(spark, paths)  # publishing in between must not end the job
        want = batch(table)
        assert_frames_match(spark_frame(found.select(*want.columns)), spark_frame(want), ["ticker", key])


def test_records_per_second_from_progress():
    from ticklake.streaming.processor import records_per_second

    class Progress:  # stand-in for a query's last progress report
        lastProgress = {"observedMetrics": {"topic_records": {"records": 500}}, "durationMs": {"triggerExecution": 250}}

    class Idle:
        lastProgress = None

    assert records_per_second(Progress()) == 2000.0
    assert records_per_second(Idle()) is None
