"""Forecasting each ticker's traded volume in its next 5-second window.

Training rows are the non-empty 5-second windows of every ticker. Features
come from the ticker's recent windows (last three volumes, the mean of the
last twelve, seconds since the previous window); the label is the volume of
the immediately following window, 0 when that window is empty. A linear
model is fitted with Spark ML on the earlier 80% of the time span and scored
on the rest against a naive last-value forecast; each ticker then gets a
forecast for the window after its latest one.

Window functions run per ticker over its windows, so the largest task holds
one ticker's window count (bounded by the time span / 5 s), never its ticks.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import add_seconds, seconds_between
from ticklake.sources.tables import read_table

FEATURES = ["lag1", "lag2", "lag3", "mean12", "gap_seconds"]


def window_features(ticks: DataFrame, seconds: int = 5) -> DataFrame:
    vol = ticks.groupBy("ticker", F.window("arrival_time", f"{seconds} seconds").start.alias("window_start")).agg(
        F.sum(F.col("volume").cast("long")).cast("double").alias("volume")
    )
    w = Window.partitionBy("ticker").orderBy("window_start")
    nxt = add_seconds(F.col("window_start"), seconds)
    return vol.select(
        "ticker",
        "window_start",
        F.col("volume").alias("lag1"),
        F.coalesce(F.lag("volume", 1).over(w), F.lit(0.0)).alias("lag2"),
        F.coalesce(F.lag("volume", 2).over(w), F.lit(0.0)).alias("lag3"),
        F.avg("volume").over(w.rowsBetween(-11, 0)).alias("mean12"),
        F.coalesce(seconds_between(F.col("window_start"), F.lag("window_start").over(w)), F.lit(0.0)).alias(
            "gap_seconds"
        ),
        F.when(F.lead("window_start").over(w) == nxt, F.lead("volume").over(w))
        .when(F.lead("window_start").over(w).isNotNull(), F.lit(0.0))
        .alias("label"),
    )


def volume_forecast(ticks: DataFrame, seconds: int = 5, holdout: float = 0.2) -> DataFrame:
    feats = window_features(ticks, seconds)
    bounds = feats.agg(F.min(F.unix_micros("window_start")), F.max(F.unix_micros("window_start"))).first()
    if bounds[0] is None:
        raise ValueError("no ticks to learn from")
    cutoff = F.timestamp_micros(F.lit(int(bounds[0] + (1 - holdout) * (bounds[1] - bounds[0]))))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
    labelled = assembled.where(F.col("label").isNotNull())
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(
        labelled.where(F.col("window_start") < cutoff)
    )
    scored = model.transform(labelled.where(F.col("window_start") >= cutoff))
    err = scored.agg(
        F.avg(F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.col("lag1") - F.col("label"))).alias("naive_mae"),
    ).first()
    latest = assembled.where(F.col("label").isNull())
    out = model.transform(latest)
    return out.select(
        "ticker",
        F.col("window_start").alias("last_window_start"),
        add_seconds(F.col("window_start"), seconds).alias("forecast_window_start"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_volume"),
        F.lit(err["model_mae"]).cast("double").alias("holdout_mae"),
        F.lit(err["naive_mae"]).cast("double").alias("naive_mae"),
    )


def volume_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    return volume_forecast(read_table(spark, folder, "tick_history"))
