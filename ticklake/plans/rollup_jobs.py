"""The stored per-minute rollup and the jobs that keep it current.

The rollup is kept by hour. A change writes new versions of the hours it touches and then one
commit, a note that names the version of every hour. Readers follow the newest commit, so they
see a change whole or not at all, and a job that fails leaves the rollup as it was.

Refreshes that follow one another, as over a past session, cover most minutes many times.
``refresh_each`` recomputes every minute once and stores it; each refresh then has a commit of
its own, which says up to which of these minutes the rollup holds them.

Minutes can change long after the scheduled refresh has passed them, when results lost during
an outage are filled in. Such minutes go to a log, which ``work_off`` recomputes, however old
they are; the commit says how far the log is done.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.timecols import floor_to
from ticklake.operators.metrics import complete_rows
from ticklake.operators.rollup import ROLLUP_COLUMNS, refresh_range, refreshed_rollup, rollup_metrics
from ticklake.schemas import ROLLUP
from ticklake.session import folder_names, read_note, write_note

LOG = "bucket timestamp, ticker string"


def hour_of(time: Column) -> Column:
    """Hours since the epoch."""
    return F.floor(F.unix_micros(time) / 3_600_000_000).cast("long")


def hours_within(low: float, high: float) -> range:
    """The hours that a range of epoch seconds touches; ``high`` is exclusive."""
    return range(int(low // 3600), int((high - 1) // 3600) + 1)


class RollupStore:
    """A stored rollup under ``folder``. One job changes it at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _commit(self) -> dict:
        """The newest commit: its number, the version of each hour, and how many log entries are worked off.

        Within a series of refreshes also where its minutes lie, and the ranges of them that count.
        """
        numbers = [int(name) for name in folder_names(self.spark, f"{self.folder}/commits") if name.isdigit()]
        if not numbers:
            return {"number": 0, "hours": {}, "log": 0}
        return {"number": max(numbers), **json.loads(read_note(self.spark, f"{self.folder}/commits/{max(numbers)}"))}

    def _rows(self, commit: dict, hours: Collection[int] | None = None) -> DataFrame:
        wanted = commit["hours"] if hours is None else {str(h) for h in hours} & commit["hours"].keys()
        paths = [f"{self.folder}/versions/{commit['hours'][h]}/hour={h}" for h in wanted]
        rows = self.spark.read.schema(ROLLUP).parquet(*paths) if paths else self.spark.createDataFrame([], ROLLUP)
        if not commit.get("series"):
            return rows
        bucket, second = F.col("bucket"), lambda s: F.timestamp_seconds(F.lit(s))
        inside = reduce(or_, [(bucket >= second(low)) & (bucket < second(high)) for low, high in commit["ranges"]])
        again = self.spark.read.schema(ROLLUP).parquet(f"{self.folder}/series/{commit['series']}").where(inside)
        return rows.where(~inside).unionByName(again if hours is None else again.where(hour_of(bucket).isin(list(hours))))

    def _settled(self) -> dict:
        """The newest commit, after the minutes of a series of refreshes were put into their hours."""
        commit = self._commit()
        if commit.get("series"):
            hours = {h for low, high in commit["ranges"] for h in hours_within(low, high)}
            self._replace(commit, hours, self._rows(commit, hours))
            commit = self._commit()
        return commit

    def read(self) -> DataFrame:
        return self._rows(self._commit()).select(*ROLLUP_COLUMNS)

    def _replace(self, commit: dict, hours: Collection[int] | None, rows: DataFrame, log: int | None = None) -> None:
        """Make ``rows`` all that the given hours hold (None: the whole rollup); hours left without rows go."""
        version = commit["number"] + 1
        placed = rows.select(*ROLLUP_COLUMNS, hour_of(F.col("bucket")).alias("hour"))
        if hours is None or len(hours) > 2:  # else there are few files anyway, without another shuffle
            placed = placed.repartition("hour")  # a minute has one row for each ticker: an hour fits a task
        placed.sortWithinPartitions("hour", "ticker", "bucket").write.mode("overwrite").partitionBy("hour").parquet(f"{self.folder}/versions/{version}")
        filled = [n.removeprefix("hour=") for n in folder_names(self.spark, f"{self.folder}/versions/{version}") if n.startswith("hour=")]
        gone = set() if hours is None else {str(h) for h in hours}
        kept = {} if hours is None else {h: v for h, v in commit["hours"].items() if h not in gone}
        note = {"hours": kept | dict.fromkeys(filled, version), "log": commit["log"] if log is None else log}
        write_note(self.spark, f"{self.folder}/commits/{version}", json.dumps(note))

    def write(self, rollup: DataFrame) -> None:
        """Make these rows the whole rollup."""
        self._replace(self._commit(), None, rollup)

    def refresh(self, metrics: DataFrame, now: datetime, start_offset: timedelta = timedelta(hours=1), end_offset: timedelta = timedelta(minutes=1)) -> None:
        """Recompute the minutes wholly inside [now - start_offset, now - end_offset) from the metric rows stored before ``now``.

        All other rows stay. A refresh at the same ``now`` again changes nothing.
        """
        low, high = refresh_range(now, start_offset, end_offset)
        if high <= low:
            return
        commit = self._settled()
        hours = hours_within(low.timestamp(), high.timestamp())
        stored = metrics.where((F.col("time") < F.lit(now)) & (F.col("time") >= F.lit(low)) & (F.col("time") < F.lit(high)))
        self._replace(commit, hours, refreshed_rollup(stored, self._rows(commit, hours), low, high))

    def refresh_each(self, metrics: DataFrame, times: Iterable[datetime], start_offset: timedelta = timedelta(hours=1), end_offset: timedelta = timedelta(minutes=1)) -> None:
        """``refresh`` at each of the times, one after the other, each with a commit on top of the one before.

        A refreshed minute must have ended by then (``end_offset`` isn't negative), so every refresh
        that covers it finds the same metric rows, and it is computed once for all.
        """
        if end_offset < timedelta(0):
            raise ValueError("only minutes that have ended can be refreshed in a series")
        ranges = [refresh_range(now, start_offset, end_offset) for now in times]
        ranges = [(int(low.timestamp()), int(high.timestamp())) for low, high in ranges if high > low]
        if not ranges:
            return
        commit = self._settled()
        series, time = commit["number"] + 1, F.col("time")
        first, end = (F.timestamp_seconds(F.lit(s)) for s in (min(low for low, _ in ranges), max(high for _, high in ranges)))
        minutes = rollup_metrics(metrics.where((time >= first) & (time < end))).select(*ROLLUP_COLUMNS)
        minutes.repartitionByRange("bucket", "ticker").sortWithinPartitions("bucket", "ticker").write.mode("overwrite").parquet(f"{self.folder}/series/{series}")
        done: list[tuple[int, int]] = []
        for number, (low, high) in enumerate(ranges, series):
            if done and done[-1][0] <= low <= done[-1][1]:
                low, high = done[-1][0], max(high, done.pop()[1])
            done.append((low, high))
            note = {"hours": commit["hours"], "log": commit["log"], "series": series, "ranges": done}
            write_note(self.spark, f"{self.folder}/commits/{number}", json.dumps(note))
        self._settled()

    def invalidate(self, metrics: DataFrame) -> None:
        """Log the minutes and tickers of metric rows that are about to be added or removed."""
        entry = len(folder_names(self.spark, f"{self.folder}/log"))
        changed = metrics.select(floor_to(F.col("time"), 60).alias("bucket"), "ticker").distinct()
        changed.write.parquet(f"{self.folder}/log/{entry}")

    def work_off(self, metrics: DataFrame) -> int:
        """Recompute every logged minute and ticker from all metric rows; returns how many log entries were open.

        A minute that has no metric rows any more loses its rollup row.
        """
        commit = self._settled()
        entries = len(folder_names(self.spark, f"{self.folder}/log"))
        if entries == commit["log"]:
            return 0
        open_ = self.spark.read.schema(LOG).parquet(*[f"{self.folder}/log/{k}" for k in range(commit["log"], entries)]).distinct()
        hours = [r[0] for r in open_.select(hour_of(F.col("bucket"))).distinct().collect()]
        span = open_.agg(F.min("bucket").alias("low"), F.max("bucket").alias("high")).first()
        near = complete_rows(metrics)
        if span["low"] is not None:
            near = near.where((F.col("time") >= F.lit(span["low"])) & (F.col("time") < F.lit(span["high"] + timedelta(minutes=1))))
        again = rollup_metrics(near.withColumn("bucket", floor_to(F.col("time"), 60)).join(open_, ["bucket", "ticker"], "left_semi"))
        kept = self._rows(commit, hours).join(open_, ["bucket", "ticker"], "left_anti")
        self._replace(commit, hours, kept.select(*ROLLUP_COLUMNS).unionByName(again.select(*ROLLUP_COLUMNS)), entries)
        return entries - commit["log"]


def minutes(start: datetime, end: datetime) -> list[datetime]:
    """Every minute from ``start`` through ``end`` inclusive."""
    return [start + timedelta(minutes=k) for k in range(int((end - start).total_seconds() // 60) + 1)]
