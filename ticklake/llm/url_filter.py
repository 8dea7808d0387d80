"""Judging URLs by glob rules with a bit-parallel automaton.

All rules are packed into words of 64 bits, one bit for each literal character. One step of
the automaton (Shift-And) moves every rule over one byte of the URL, and a whole batch of
URLs takes each step together. ``*`` stands for any bytes, also none; ``?`` for one byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        # Canonical URLs have a dot before the host, so a rule meets whole labels only.
        return f"*.{self.host}{self.path}*"

    def holds(self, host: str, path: str) -> bool:
        """Whether host and path fit each for itself: the glob also fits a host named in a path."""
        return f".{host}".endswith(f".{self.host}") and path.startswith(self.path)


SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)
#: Globs over canonical URLs that block what no site rule judges.
BLOCKED_GLOBS = ("*.spam-*", "*.cheap-*", "*.free-*", "*casino*", "*.xxx/*", "*/ads/*", "*-pills.*", "*-farm.*")


class GlobSet:
    """Glob patterns over whole byte strings, simulated together."""

    def __init__(self, globs: list[str]) -> None:
        steps: list[tuple[int | None, bool, bool]] = []  # byte or any, a star before it, a star after it
        self.first, self.last, self.empty = [], [], []
        for glob in globs:
            parts = glob.encode()
            literals = [(k, b) for k, b in enumerate(parts) if b != 0x2A]
            self.empty.append(not literals)
            self.first.append(len(steps))
            for k, b in literals:
                steps.append((None if b == 0x3F else b, parts[k - 1 : k] == b"*" if k else False, parts[k + 1 : k + 2] == b"*"))
            self.last.append(len(steps) - 1)
        self.globs = globs
        self.words = max(1, -(-len(steps) // 64))
        self.fits = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros(self.words, np.uint64)
        self.begin = np.zeros(self.words, np.uint64)
        self.always = np.zeros(self.words, np.uint64)
        self.inner = np.zeros(self.words, np.uint64)
        bit = lambda k: np.uint64(1 << (k % 64))
        for k, (byte, before, after) in enumerate(steps):
            self.fits[slice(None) if byte is None else byte, k // 64] |= bit(k)
            self.inner[k // 64] |= bit(k)
            if after:
                self.stay[k // 64] |= bit(k)
            if k in self.first:
                self.begin[k // 64] |= bit(k)
                self.inner[k // 64] &= ~bit(k)
                if before:
                    self.always[k // 64] |= bit(k)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """Which patterns fit each text as a whole: a boolean row for each text."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        active = len(order) - np.searchsorted(lengths[order][::-1], np.arange(1, (lengths.max() if len(texts) else 0) + 1))
        state = np.zeros((len(texts), self.words), np.uint64)
        one, top = np.uint64(1), np.uint64(63)
        for at, n in enumerate(active):
            now = state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            moved = (moved & self.inner) | (self.always if at else self.begin)
            state[:n] = (moved & self.fits[data[starts[:n] + at]]) | (now & self.stay)
        out = np.zeros((len(texts), len(self.globs)), bool)
        for k, last in enumerate(self.last):
            if self.empty[k]:  # only stars fit everything, an empty pattern the empty text
                out[:, k] = bool(self.globs[k]) | (lengths == 0)
            else:
                out[order, k] = (state[:, last // 64] >> np.uint64(last % 64)) & one
        return out


def judge(hosts: list[str], paths: list[str], rules: tuple[SiteRule, ...], compiled: GlobSet) -> tuple[list[str | None], list[str]]:
    """The rule that decides for each URL, if any, and the verdict."""
    fits = compiled.match([f".{host}{path}".encode() for host, path in zip(hosts, paths, strict=True)])
    names: list[str | None] = []
    verdicts = []
    by_length = sorted(range(len(rules)), key=lambda k: -len(rules[k].name))
    for row, host, path in zip(fits, hosts, paths, strict=True):
        rule = next((k for k in by_length if row[k] and host and rules[k].holds(host, path)), None)
        names.append(None if rule is None else rules[rule].name)
        verdicts.append(rules[rule].verdict if rule is not None else "block" if row[len(rules) :].any() else "allow")
    return names, verdicts


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES, blocked: tuple[str, ...] = BLOCKED_GLOBS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every page.

    The host lies between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; the path follows, up to ``?``, ``#`` or the end. A rule holds for its host
    and all subdomains if the path starts with the rule's; the longest rule decides, and
    where none holds, the globs in ``blocked`` do. Null URLs and those without ``://`` have
    an empty host and path and are allowed. Repeated rows are each judged.
    """
    after = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    located = pages.select("page_id", after.alias("rest"))
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = located.select("page_id", lower.alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))

    @F.pandas_udf("struct<rule:string,verdict:string>")
    def verdict(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        compiled = GlobSet([*(r.glob for r in rules), *blocked])
        for hosts, paths in batches:
            names, verdicts = judge(list(hosts), list(paths), rules, compiled)
            yield pd.DataFrame({"rule": pd.Series(names, dtype=object), "verdict": verdicts})

    return parts.withColumn("found", verdict("host", "path")).select("page_id", "host", "path", F.col("found")["rule"].alias("rule"), F.col("found")["verdict"].alias("verdict"))
