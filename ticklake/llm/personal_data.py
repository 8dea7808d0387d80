"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in text.

Strict patterns with checks (parts of an address, Luhn digits) give certain spans. A
semi-Markov conditional random field, fitted to those of a sample and to the same numbers
in looser spelling, adds the rest: it scores whole candidate spans, and dynamic programming
over all ways to cut a region into spans of bounded length chooses boundaries and kinds
together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Most documents that the random field is fitted to, and most regions of them.
SAMPLE_DOCUMENTS, SAMPLE_REGIONS = 2000, 400
MAX_TOKENS = 14
#: How sure the random field must be of a span.
LEAST_CHANCE = 0.95

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]\S*")
_TOKEN = re.compile(r"[^\W_]+|\S")
_CUES = {"email": ("mail", "e-mail", "email", "contact"), "ip": ("ip", "host", "address"), "card": ("card", "visa", "account"), "phone": ("phone", "tel", "call", "mobile", "fax")}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _byte_parts(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def certain_spans(text: str) -> list[Span]:
    """Spans of the strict patterns by kind, then start: leftmost, not overlapping within a kind."""
    found: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _byte_parts(m.group())]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m.group())) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of words with digits or ``@``, one blank apart at most."""
    out: list[tuple[int, int]] = []
    for m in _SIGN.finditer(text):
        start, floor = m.start(), out[-1][1] if out else 0
        while start > floor and not text[start - 1].isspace():
            start -= 1
        if out and start - out[-1][1] <= 1:
            out[-1] = (out[-1][0], m.end())
        else:
            out.append((start, m.end()))
    return out


def _features(text: str, start: int, end: int, cue: str) -> np.ndarray:
    """What a whole span looks like, and what stands beside it."""
    span = text[start:end]
    digits = _digits(span)
    n = len(digits)
    name, _, domain = span.partition("@")
    beside = (text[start - 1] if start else " ") + (text[end] if end < len(text) else " ")
    only = lambda allowed: all(c in allowed for c in span)
    return np.array(
        [
            1,
            bool(name) and _DOMAIN.fullmatch(domain) is not None,
            span.count("@") == 1,
            only("0123456789."),
            _IP.fullmatch(span) is not None and _byte_parts(span),
            13 <= n <= 19 and only("0123456789 -.") and luhn(digits),
            13 <= n <= 19 and only("0123456789 -."),
            span[0] == "+",
            9 <= n <= 15 and only("0123456789 -.()+"),
            n == 10 or n == 11,
            bool(re.search(r"[0-9][ .)-]+[0-9]", span)) and only("0123456789 -.()+"),
            "(" in span and ")" in span,
            span.count("(") != span.count(")"),
            n < 9,
            any(c.isalpha() for c in span),
            not (span[0].isalnum() or span[0] in "+("),
            not span[-1].isalnum(),
            beside[0].isalnum() or beside[0] in "+@.-_/",
            beside[1].isalnum() or beside[1] in "@-_/",
            *(cue in _CUES[kind] for kind in KINDS),
        ],
        float,
    )


FEATURES = 19 + len(KINDS)


class Region:
    """A region's tokens and its candidate spans with their features."""

    def __init__(self, text: str, start: int, end: int) -> None:
        self.tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
        before = re.findall(r"[\w-]+", text[max(0, start - 24) : start])
        cue = before[-1].lower() if before else ""
        self.spans: list[tuple[int, int]] = []
        rows = []
        for i, (a, _) in enumerate(self.tokens):
            if not (text[a].isalnum() or text[a] in "+("):
                continue
            for j in range(i, min(i + MAX_TOKENS, len(self.tokens))):
                b = self.tokens[j][1]
                if text[b - 1].isalnum() and b - a <= 120 and ("@" in text[a:b] or sum("0" <= c <= "9" for c in text[a:b]) >= 4):
                    self.spans.append((i, j + 1))
                    rows.append(_features(text, a, b, cue))
        self.features = np.array(rows).reshape(-1, FEATURES)

    def chances(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Log of the sum over all ways to cut the region, and each span's chance by kind."""
        scores = self.features @ weights.T
        n = len(self.tokens)
        total = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.zeros(0)
        ends: list[list[int]] = [[] for _ in range(n + 1)]
        starts: list[list[int]] = [[] for _ in range(n + 1)]
        for k, (i, j) in enumerate(self.spans):
            ends[j].append(k)
            starts[i].append(k)
        ahead, back = np.zeros(n + 1), np.zeros(n + 1)
        for j in range(1, n + 1):  # a token outside any span scores 0
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[self.spans[k][0]] + total[k] for k in ends[j])])
        for i in range(n - 1, -1, -1):
            back[i] = np.logaddexp.reduce([back[i + 1], *(back[self.spans[k][1]] + total[k] for k in starts[i])])
        outside = np.array([ahead[i] + back[j] for i, j in self.spans]) - ahead[n]
        return ahead[n], np.exp(scores + outside[:, None]) if len(scores) else scores

    def best(self, weights: np.ndarray) -> list[tuple[str, int, int, float]]:
        """The cut with the highest score: kind, start, end and chance of its spans."""
        if not self.spans:
            return []
        scores = self.features @ weights.T
        _, chance = self.chances(weights)
        n = len(self.tokens)
        high, via = np.zeros(n + 1), [-1] * (n + 1)
        ends: list[list[int]] = [[] for _ in range(n + 1)]
        for k, (_, j) in enumerate(self.spans):
            ends[j].append(k)
        for j in range(1, n + 1):
            high[j] = high[j - 1]
            for k in ends[j]:
                if (s := high[self.spans[k][0]] + scores[k].max()) > high[j]:
                    high[j], via[j] = s, k
        out, j = [], n
        while j:
            if via[j] < 0:
                j -= 1
                continue
            i, kind = self.spans[via[j]][0], int(scores[via[j]].argmax())
            out.append((KINDS[kind], self.tokens[i][0], self.tokens[j - 1][1], float(chance[via[j], kind])))
            j = i
        return out[::-1]


def _looser(text: str, spans: list[Span]) -> tuple[str, list[Span]] | None:
    """The same text with its first phone number without ``+`` and country code or its first card number in groups."""
    for kind, a, b in spans:
        if kind == "phone":
            _, _, rest = text[a + 1 : b].partition(" ")
            new = rest if sum(c.isdigit() for c in rest) >= 9 else text[a + 1 : b]
        elif kind == "card" and b - a == 16:
            new = ".".join(text[k : k + 4] for k in range(a, b, 4))
        else:
            continue
        moved = [(k, x, y) if y <= a else (k, x + len(new) - b + a, y + len(new) - b + a) for k, x, y in spans if (k, x, y) != (kind, a, b) and (y <= a or x >= b)]
        return text[:a] + new + text[b:], [*moved, (kind, a, a + len(new))]
    return None


def fit(texts: list[str], regions_at_most: int = SAMPLE_REGIONS, steps: int = 60) -> np.ndarray:
    """Weights by kind and feature, from the certain spans of sample texts; gradient ascent on the log likelihood."""
    examples: list[tuple[Region, np.ndarray]] = []
    for text in texts:
        for a, b in regions(text):
            if len(examples) >= regions_at_most or b - a > 400:
                break
            if b == len(text) > 60:  # the sample may have cut it
                continue
            lead = max(0, a - 24)
            piece = text[lead : b + 1]
            own = certain_spans(piece)
            for version in filter(None, ((piece, own), _looser(piece, own))):
                for c, d in regions(version[0]):
                    region = Region(version[0], c, d)
                    where = {(region.tokens[i][0], region.tokens[j - 1][1]): k for k, (i, j) in enumerate(region.spans)}
                    truth = np.zeros((len(region.spans), len(KINDS)))
                    taken = 0
                    for kind, s, e in sorted(version[1], key=lambda x: x[1]):
                        if (k := where.get((s, e))) is not None and s >= taken:
                            truth[k, KINDS.index(kind)] = 1
                            taken = e
                    if region.spans:
                        examples.append((region, truth))
    weights = np.zeros((len(KINDS), FEATURES))
    weights[:, 0] = -4
    if not examples:
        return weights
    scale = np.full(weights.shape, 1e-6)
    for _ in range(steps):
        slope = -0.02 * weights
        for region, truth in examples:
            slope += (truth - region.chances(weights)[1]).T @ region.features
        scale += slope**2
        weights = weights + slope / np.sqrt(scale)
    return weights


def all_spans(text: str, certain: list[Span], weights: np.ndarray, least: float = LEAST_CHANCE) -> list[Span]:
    """The certain spans and those that the random field adds beside them, by kind, then start."""
    more = []
    for a, b in regions(text):
        if any(s <= a and b <= e + 1 for _, s, e in certain):
            continue
        for kind, s, e, chance in Region(text, a, b).best(weights):
            if chance >= least and all(e <= x or s >= y for _, x, y in certain):
                more.append((kind, s, e))
    return sorted([*certain, *more], key=lambda x: (KINDS.index(x[0]), x[1]))


def _text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Counts and places of personal data in every document.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` of the certain
    spans, ``base_sha256``, a digest of them, and ``spans``, all spans as
    ``kind:start:end`` in code points. Null texts count as empty; repeated rows are each
    searched; only ``doc_id`` and ``text`` are read. The random field is fitted to at most
    ``sample`` documents with digits or ``@``.
    """
    some = documents.where(F.col("text").rlike("[0-9]{4}|@")).select("text", F.xxhash64("text").alias("hash"))
    # The sample are the texts with the smallest hashes. A threshold leaves about four times as many to sort.
    share = min(1.0, 4 * sample / max(some.count(), 1))
    few = some.where(F.col("hash") <= F.lit(min(int(share * 2**64), 2**64 - 1) - 2**63))
    # Only the places that matter leave the executors, a bounded number of characters of each document.
    places = few.select("hash", F.slice(F.regexp_extract_all("text", F.lit(r"([^\n]{0,60}(?:[0-9]{4}|@)[^\n]{0,60})"), 1), 1, 4).alias("places"))
    texts = [place for r in places.dropDuplicates(["hash"]).orderBy("hash").limit(sample).collect() for place in r["places"]]
    weights = fit(texts)

    @F.pandas_udf("struct<n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        nothing = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
        for batch in batches:
            rows = []
            for text in batch:
                if not text or not _SIGN.search(text):
                    rows.append(nothing)
                    continue
                certain = certain_spans(text)
                counts = [sum(kind == k for k, _, _ in certain) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(_text(certain).encode()).hexdigest(), _text(all_spans(text, certain, weights))))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    found = documents.select("doc_id", search("text").alias("found"))
    return found.select("doc_id", "found.*")
