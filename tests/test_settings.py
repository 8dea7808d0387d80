"""Symbol lists and numeric settings, checked against a plain-Python reading of the rules."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from ticklake.operators import settings as S
from ticklake.schemas import PRODUCER_SETTING


def py_symbols(text: str) -> list[str]:
    out = []
    for piece in text.split(","):
        piece = piece.strip("".join(chr(c) for c in range(0x21)))
        if piece:
            out.append(piece.upper())
    return out


def py_int(text, default):
    if text is None or re.fullmatch(r"[ \t\n\x0b\f\r]*", text):
        return default
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if 1 <= v <= 2**31 - 1 else None


def _settings(spark, folder):
    return spark.read.schema(PRODUCER_SETTING).parquet(os.path.join(folder, "producer_settings.parquet"))


def test_example_list(spark):
    df = spark.createDataFrame([(1, " aaa,Bbb ,,\tccc,aaa", None, None, None), (2, " , ", None, None, None)], PRODUCER_SETTING)
    rows = [(r.setting_id, r.position, r.ticker) for r in S.normalize_symbols(df).orderBy("setting_id", "position").collect()]
    assert rows == [(1, 1, "AAA"), (1, 2, "BBB"), (1, 3, "CCC"), (1, 4, "AAA")]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_normalize_and_check(spark, request, scale):
    settings = _settings(spark, request.getfixturevalue(scale))
    rows = settings.collect()
    got = sorted((r.setting_id, r.position, r.ticker) for r in S.normalize_symbols(settings).collect())
    want = sorted((r.setting_id, i + 1, t) for r in rows for i, t in enumerate(py_symbols(r.tickers)))
    assert got == want
    checks = {r.setting_id: r for r in S.settings_check(settings).collect()}
    for r in rows:
        n = len(py_symbols(r.tickers))
        rate = py_int(r.target_msgs_per_sec, 10000)
        window = py_int(r.window_seconds, 5)
        errors = [e for e, bad in (("no_symbols", n < 1), ("bad_rate", rate is None), ("bad_window", window is None)) if bad]
        c = checks[r.setting_id]
        assert (c.symbols, c.target_rate, c.window_seconds, c.valid, c.error) == (
            n,
            rate,
            window,
            not errors,
            ",".join(errors) or None,
        ), r
    universe = {r.ticker: (r.settings, r.occurrences) for r in S.symbol_universe(S.normalize_symbols(settings)).collect()}
    occ = Counter(t for r in rows for t in py_symbols(r.tickers))
    holders = Counter(t for r in rows for t in set(py_symbols(r.tickers)))
    assert universe == {t: (holders[t], occ[t]) for t in occ}
