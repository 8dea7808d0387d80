"""Streaming jobs over tables that are stored as folders of several files."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from ticklake.schemas import TABLE_SCHEMAS
from ticklake.sources.tables import stream_table
from ticklake.streaming import runs as SR

JOBS = [
    SR.live_tick_processor_run,
    SR.processing_time_vwap_run,
    SR.streaming_minute_rollup_run,
    SR.tick_replay_vwap_run,
    SR.tick_stream_vwap_run,
]


def volumes(rows):
    return {r.ticker: r.v for r in rows.groupBy("ticker").agg(F.sum(F.col("total_volume")).alias("v")).collect()}


@pytest.fixture(scope="module")
def without_rows(spark, tmp_path_factory):
    """Tables whose files hold no rows."""
    folder = str(tmp_path_factory.mktemp("without_rows"))
    for name in ("tick_history", "tick_messages", "vwap_metrics"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def without_files(tmp_path_factory):
    """Tables to which nothing was written yet."""
    folder = tmp_path_factory.mktemp("without_files")
    for name in ("tick_history", "tick_messages", "vwap_metrics"):
        (folder / f"{name}.parquet").mkdir()
    return str(folder)


def test_absent_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "tick_history")


def test_wall_clock_windows_end_without_ticks(spark, without_rows, without_files):
    for folder in (without_rows, without_files):
        assert SR.processing_time_vwap_run(spark, folder).count() == 0


@pytest.mark.parametrize("job", [SR.tick_stream_vwap_run, SR.live_tick_processor_run], ids=lambda job: job.__name__)
def test_processor_ends_without_records(spark, without_rows, without_files, job):
    for folder in (without_rows, without_files):
        assert job(spark, folder).count() == 0


def test_landing_ends_without_records(spark, without_rows, without_files):
    for folder in (without_rows, without_files):
        assert SR.tick_topic_landing_run(spark, folder).count() == 0


def test_replay_ends_without_ticks(spark, without_rows, without_files):
    for folder in (without_rows, without_files):
        assert SR.tick_replay_vwap_run(spark, folder).count() == 0


def test_minute_rollup_ends_without_metrics(spark, without_rows, without_files):
    for folder in (without_rows, without_files):
        assert SR.streaming_minute_rollup_run(spark, folder).count() == 0
