"""Text helpers: symbol cleaning and exact decimal rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2^27 + 1 for exact double products.
_SPLITTER = 134217729.0
# Doubles from here on are whole numbers; larger ones are split here into two exact halves.
_HALF = 2.0**53


def half_up_2dp(value: Column) -> Column:
    """Text of ``value`` with exactly two decimals, rounded half-up from its exact binary value.

    ``format_string('%.2f')`` rounds the shortest decimal form instead (1.005
    prints as 1.01 although the double is below 1.005). Here the whole part is
    split off first, which is exact at any size; the rest times 100 is an exact
    sum ``p + e`` of two doubles (Dekker's product), so the half-way test sees
    the true binary value. Whole parts are exact below 2^116.
    """
    a = F.abs(value.cast("double"))
    part = a % F.lit(1.0)
    whole = a - part
    p = part * F.lit(100.0)
    c = part * F.lit(_SPLITTER)
    hi = c - (c - part)
    lo = part - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    down = F.floor(p)
    up = (((p - down) - F.lit(0.5)) + err) >= F.lit(0.0)
    cents = (down + F.when(up, 1).otherwise(0)).cast("long")
    high = F.floor(whole / F.lit(_HALF))
    units = high.cast("decimal(19,0)") * F.lit(int(_HALF)).cast("decimal(17,0)") + (whole % F.lit(_HALF)).cast("long").cast("decimal(19,0)")
    units = units + F.floor(cents / 100).cast("decimal(1,0)")
    sign = F.when((value < 0) & ((units > 0) | (cents > 0)), F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, units.cast("decimal(38,0)").cast("string"), F.lit("."), F.lpad((cents % 100).cast("string"), 2, "0"))


def timestamp_text(ts: Column) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss.f`` with the fraction's trailing zeros cut, at least one digit."""
    from ticklake.functions.timecols import utc_text

    base = utc_text(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    digits = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    frac = F.when(digits == "", F.lit("0")).otherwise(digits)
    return F.concat(base, F.lit("."), frac)
