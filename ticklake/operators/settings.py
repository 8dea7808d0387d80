"""Producer settings: symbol lists and numeric settings as the programs read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RATE = 10000
DEFAULT_WINDOW_SECONDS = 5


def symbol_array(tickers: Column) -> Column:
    """Comma-separated list to cleaned symbols: ends stripped of U+0000..U+0020, empties dropped, upper-cased."""
    pieces = F.transform(F.split(tickers, ",", -1), lambda p: F.regexp_replace(p, r"^[\x00-\x20]+|[\x00-\x20]+\z", ""))
    return F.transform(F.filter(pieces, lambda p: F.length(p) > 0), lambda p: F.upper(p))


def normalize_symbols(settings: DataFrame, column: str = "tickers", key: str = "setting_id") -> DataFrame:
    """One row per kept symbol: key, 1-based position among kept symbols, ticker."""
    exploded = settings.select(key, F.posexplode(symbol_array(F.col(column))).alias("pos", "ticker"))
    return exploded.select(key, (F.col("pos") + 1).cast("int").alias("position"), "ticker")


def _setting_int(text: Column, default: int) -> Column:
    blank = text.isNull() | text.rlike(r"^[ \t\n\x0B\f\r]*\z")
    parsed = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
    return F.when(blank, F.lit(default)).otherwise(F.when(parsed >= 1, parsed))


def settings_check(settings: DataFrame) -> DataFrame:
    """Effective settings per row and why the programs would reject it."""
    symbols = F.size(symbol_array(F.col("tickers"))).cast("int")
    rate = _setting_int(F.col("target_msgs_per_sec"), DEFAULT_RATE)
    window = _setting_int(F.col("window_seconds"), DEFAULT_WINDOW_SECONDS)
    checked = settings.select(
        "setting_id", symbols.alias("symbols"), rate.alias("target_rate"), window.alias("window_seconds")
    )
    failures = F.concat_ws(
        ",",
        F.when(F.col("symbols") < 1, F.lit("no_symbols")),
        F.when(F.col("target_rate").isNull(), F.lit("bad_rate")),
        F.when(F.col("window_seconds").isNull(), F.lit("bad_window")),
    )
    return checked.select(
        "setting_id",
        "symbols",
        "target_rate",
        "window_seconds",
        (failures == "").alias("valid"),
        F.when(failures != "", failures).alias("error"),
    )


def symbol_universe(symbols: DataFrame, key: str = "setting_id") -> DataFrame:
    """Distinct symbols with the number of settings and list entries naming each."""
    return symbols.groupBy("ticker").agg(
        F.countDistinct(key).alias("settings"), F.count(F.lit(1)).alias("occurrences")
    )
