"""Log probabilities of texts under a bigram model with interpolated modified Kneser-Ney smoothing.

Tasks count the pairs of tokens they read and send them, sorted and packed, to the part of
the hash range that the first token falls in. Each part's counts become sorted arrays of
hashes in the shared folder. Workers map those arrays into memory and look up a batch of
tokens at once, so the model may be larger than a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.shared_arrays import map_array, save_array
from ticklake.llm.staging import Stage
from ticklake.llm.words import TOKEN_BYTES, mix, slices, split_words

#: Training text, in bytes, for each part of the hash range.
PART_BYTES = 16 << 20
#: Tokens that a task gathers before it sums their pairs.
TOKENS_AT_ONCE = 3_000_000
START = np.uint64(0x5D8A1F3C94E7B261)
END = np.uint64(0xA3C55AC3F00D1E57)
_PAIR = np.uint64(0x9FB21C651E98DF25)


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of consecutive documents, each with its end, the token before each, and the first of each document."""
    words = split_words(data, offsets, TOKEN_BYTES)
    first = words.first + np.arange(len(words.first))
    token = np.full(first[-1], END)
    inner = np.ones(len(token), bool)
    inner[first[1:] - 1] = False
    token[inner] = words.hashes
    before = np.concatenate(([START], token[:-1])) if len(token) else token
    before[first[:-1]] = START
    return token, before, first


def part_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def pair_keys(before: np.ndarray, token: np.ndarray, bits: int) -> np.ndarray:
    """One hash for each pair, in the part of its first token."""
    inner = mix(before * _PAIR + token) >> np.uint64(bits)
    return inner | (before >> np.uint64(64 - bits) << np.uint64(64 - bits)) if bits else inner


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, where each was first, and its count."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        total = np.diff(np.append(new, len(keys)))
    else:
        total = np.add.reduceat(counts[order], new) if len(new) else counts[:0]
    return ordered[new], order[new], total


_PAIRS = pa.schema([("part", pa.int64()), ("before", pa.binary()), ("runs", pa.binary()), ("token", pa.binary()), ("count", pa.binary())])


def _count_pairs(bits: int):
    def packed(before: np.ndarray, token: np.ndarray) -> pa.RecordBatch:
        keys, at, count = _summed(pair_keys(before, token, bits))
        before, token = before[at], token[at]
        order = np.lexsort((token, before))
        before, token, count = before[order], token[order], count[order].astype(np.uint32)
        heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        runs = np.diff(np.append(heads, len(before))).astype(np.uint32)
        rows = []
        parts = part_of(before[heads], bits)
        edges = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1], [True])))
        ends = np.append(heads, len(before))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            inside = slice(ends[a], ends[b])
            rows.append((int(parts[a]), before[heads[a:b]].tobytes(), runs[a:b].tobytes(), token[inside].tobytes(), count[inside].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PAIRS, strict=True)], schema=_PAIRS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text")):
                token, before, _ = tokens_of(data, offsets)
                held.append((before, token))
                n += len(token)
                if n >= TOKENS_AT_ONCE:
                    yield packed(*(np.concatenate(x) for x in zip(*held, strict=True)))
                    held, n = [], 0
        if n:
            yield packed(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return run


def _joined(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _by_count(counts: np.ndarray) -> list[int]:
    return [int(np.count_nonzero(counts == k)) for k in range(1, 5)]


_WORDS = "part long, word binary, total binary, ones binary, twos binary, more binary, follows binary, by_count array<bigint>"


def _store_pairs(folder: str, bits: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        before = np.repeat(_joined(rows["before"], "<u8"), _joined(rows["runs"], "<u4"))
        token, count = _joined(rows["token"], "<u8"), _joined(rows["count"], "<u4").astype(np.int64)
        keys, at, count = _summed(pair_keys(before, token, bits), count)
        before, token = before[at], token[at]
        save_array(folder, f"pair-{part}", keys)
        save_array(folder, f"pair-count-{part}", count.astype(np.uint32))
        heads, _, total = _summed(before, count)
        of = np.searchsorted(heads, before)
        some = [np.bincount(of, weights=mask, minlength=len(heads)).astype("<u4") for mask in (count == 1, count == 2, count > 2)]
        pack = lambda *arrays: [np.ascontiguousarray(a).tobytes() for a in arrays]
        out = [(part, *pack(heads, total.astype("<i8"), *some), b"", _by_count(count))]
        followers, _, follows = _summed(token)
        dest = part_of(followers, bits)
        for p in np.unique(dest):
            inside = dest == p
            out.append((int(p), followers[inside].tobytes(), b"", b"", b"", b"", follows[inside].astype("<u4").tobytes(), None))
        return pd.DataFrame(out, columns=[c.split()[0] for c in _WORDS.split(", ")])

    return run


def _store_words(folder: str, discounts: tuple[float, float, float]):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        heads = rows[rows["total"].str.len() > 0]
        after = rows[rows["follows"].str.len() > 0]
        token, _, follows = _summed(_joined(after["word"], "<u8"), _joined(after["follows"], "<u4").astype(np.int64))
        head = _joined(heads["word"], "<u8")
        keys = np.union1d(token, head)
        column = lambda at, values, kind: _scattered(len(keys), np.searchsorted(keys, at), values, kind)
        total = _joined(heads["total"], "<i8")
        freed = sum(d * _joined(heads[name], "<u4") for d, name in zip(discounts, ("ones", "twos", "more"), strict=True))
        save_array(folder, f"word-{part}", keys)
        save_array(folder, f"word-count-{part}", column(head, total, np.int64))
        save_array(folder, f"word-freed-{part}", column(head, freed / np.maximum(total, 1), np.float32))
        save_array(folder, f"word-follows-{part}", column(token, follows, np.uint32))
        words = keys != START
        ends = int(follows[token == END].sum() > 0)
        known = int(np.count_nonzero(words & (keys != END))) + ends
        tokens = int(total[head != START].sum())
        starts = int(total[head == START].sum())
        return pd.DataFrame([(part, known, tokens, starts, int(follows.sum()), _by_count(follows))], columns=["part", "known", "tokens", "starts", "pairs", "by_count"])

    return run


def _scattered(n: int, at: np.ndarray, values: np.ndarray, kind) -> np.ndarray:
    out = np.zeros(n, kind)
    out[at] = values
    return out


def discounts(by_count: list[int]) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes off counts of one, two and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(float(n), 0.0) for n in by_count)
    if min(n1, n2, n3) == 0:
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    return tuple(float(np.clip(k - (k + 1) * y * b / a, 0.05, k - 0.05)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


@dataclass
class Model:
    """Where the arrays lie, and the figures that hold for all of them."""

    folder: str
    bits: int
    words: frozenset[int]
    known: int
    tokens: int
    documents: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_freed: float


def train(texts: DataFrame, stage: Stage, part_bytes: int = PART_BYTES) -> Model:
    """Count a column ``text`` of all rows; null texts count as empty."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // part_bytes).bit_length())
    folder = f"{stage.folder}/model"
    pairs = texts.select("text").mapInArrow(_count_pairs(bits), "part long, before binary, runs binary, token binary, count binary")
    words = stage.keep(pairs.groupBy("part").applyInPandas(_store_pairs(folder, bits), _WORDS))
    sums = lambda df: [df.agg(*(F.sum(F.get("by_count", F.lit(k))) for k in range(4))).first()[k] or 0 for k in range(4)]
    pair_discounts = discounts(sums(words))
    stats = stage.keep(words.groupBy("part").applyInPandas(_store_words(folder, pair_discounts), "part long, known long, tokens long, starts long, pairs long, by_count array<bigint>"))
    total = stats.agg(*(F.sum(c).alias(c) for c in ("known", "tokens", "starts", "pairs"))).first()
    by_count = sums(stats)
    own = discounts(by_count)
    known, n = total["known"] or 0, total["pairs"] or 0
    freed = (own[0] * by_count[0] + own[1] * by_count[1] + own[2] * max(0, known - by_count[0] - by_count[1])) / n if n else 1.0
    parts = frozenset(r["part"] for r in stats.select("part").collect())
    documents = total["starts"] or 0
    # An end is never a first token, so its count is that of the documents.
    return Model(folder, bits, parts, known, (total["tokens"] or 0) + documents, documents, n, pair_discounts, own, freed)


class Lookup:
    """The mapped arrays of a model in one worker."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.mapped: dict[str, np.ndarray] = {}

    def _array(self, name: str) -> np.ndarray:
        if name not in self.mapped:
            self.mapped[name] = map_array(self.model.folder, name)
        return self.mapped[name]

    def find(self, table: str, columns: tuple[str, ...], keys: np.ndarray) -> list[np.ndarray]:
        """Values of sorted keys; 0 where a key is missing."""
        out = [np.zeros(len(keys)) for _ in columns]
        parts = part_of(keys, self.model.bits)
        edges = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1], [True]))) if len(keys) else [0]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            part = int(parts[a])
            if part not in self.model.words:
                continue
            try:
                there = self._array(f"{table}-{part}")
            except FileNotFoundError:  # no first token falls in this part
                continue
            if not len(there):
                continue
            at = np.minimum(np.searchsorted(there, keys[a:b]), len(there) - 1)
            hit = there[at] == keys[a:b]
            for values, column in zip(out, columns, strict=True):
                values[a:b][hit] = self._array(f"{table}-{column}-{part}")[at[hit]]
        return out

    def log_probabilities(self, token: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in training, and its log10 probability after the token before it."""
        m = self.model
        words, back = np.unique(np.concatenate((token, before)), return_inverse=True)
        count, freed, follows = self.find("word", ("count", "freed", "follows"), words)
        seen = np.where(words == END, m.documents, np.where(words == START, 0, count))
        after, ahead = back[: len(token)], back[len(token) :]
        less = np.choose(np.minimum(follows, 3).astype(int), (0.0, *m.word_discounts))
        lower = (follows - less) / max(m.pairs, 1) + m.word_freed / (m.known + 1)
        keys, of = np.unique(pair_keys(before, token, m.bits), return_inverse=True)
        pair = self.find("pair", ("count",), keys)[0][of]
        less = np.choose(np.minimum(pair, 3).astype(int), (0.0, *m.pair_discounts))
        total = count[ahead]
        chance = np.where(total > 0, (pair - less) / np.maximum(total, 1) + freed[ahead] * lower[after], lower[after])
        return seen[after], np.log10(chance)


def _scorer(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(model)
        whole = model.tokens + 0.5 * (model.known + 1)
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                token, before, first = tokens_of(data, offsets)
                count, score = lookup.log_probabilities(token, before)
                sums = lambda values: np.add.reduceat(values, first[:-1])
                columns = {
                    "n_tokens": np.diff(first),
                    "n_known": sums((count > 0).astype(np.int64)),
                    "train_tokens": np.full(b - a, model.tokens),
                    "base_score": sums(np.log10((count + 0.5) / whole)),
                    "score": sums(score),
                }
                kept = [c for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(a, b - a) for c in kept), *map(pa.array, columns.values())], [*kept, *columns])

    return run


def score_documents(documents: DataFrame, held_out: Column, part_bytes: int = PART_BYTES) -> DataFrame:
    """Score all documents with a model of those for which ``held_out`` is not true.

    Tokens are runs of anything but ASCII white space, with A-Z in lower case, and one end
    for each document. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (smoothed token frequencies alone)
    and ``score``, both log10 of the text's probability. A null text is empty: just an end.
    Every row counts, repeated ones too; without training rows every text scores as unseen.
    """
    stage = Stage(documents.sparkSession, "language-model")
    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    model = train(rows.where("not held_out").select("text"), stage, part_bytes)
    key = documents.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {key}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.mapInArrow(_scorer(model), fields)


def held_out_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row is in one of ``folds`` parts, dealt by the CRC-32 of its key as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == fold
