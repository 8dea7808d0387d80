"""Packing documents into training sequences of a fixed number of tokens.

A document's full windows stand alone. What remains of each document is shorter than a
window; a bitset over reachable sums picks, for one sequence at a time, the multiset of
remaining lengths that comes closest to its capacity (minimum bin slack). The few pieces
that can't fill a sequence at the end of a task are cut, so that the last sequences have a
power of two of tokens, a size that batches take without padding. Each task packs the rows
it reads, so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.words import slices

SEQUENCE_TOKENS = 1024
#: Remainders gathered before sequences are made from them: enough to fill each exactly.
PACK_AT_ONCE = 2048
END_ID = 0
_CACHE_WORDS = 400_000
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens:
    """Byte-level BPE ids as little-endian unsigned 32-bit bytes, remembering words it has seen."""

    def __init__(self, ranks_file: str, settings_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(settings_file, encoding="utf-8") as settings:
            self.special = {t["content"]: t["id"] for t in json.load(settings)["added_tokens"]}
        self.encoding = tiktoken.Encoding("bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.seen: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        named = any(token in text for token in self.special)  # a special token's name stands for its one id
        return np.array(self.encoding.encode(text, allowed_special="all") if named else self.encoding.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        seen = self.seen
        first, *rest = text.split(" ")
        out = [self._plain(first)]
        for word in rest:
            ids = seen.get(word)
            if ids is None:
                if not word or word[0].isspace():  # longer gaps, of any white space, are tokens that a cut at each blank would split
                    return self._plain(text)
                ids = self._plain(" " + word)
                if len(word) < 40:
                    if len(seen) >= _CACHE_WORDS:
                        seen.clear()
                    seen[word] = ids
            out.append(ids)
        return b"".join(out)


_TOKENS: dict[str, Tokens] = {}


def tokens(folder: str | None) -> Tokens:
    """The tokenizer of a folder, or of the one that TOKENIZER_DIR names; loaded once in each worker."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    if path not in _TOKENS:
        _TOKENS[path] = Tokens(f"{path}.tiktoken", f"{path}.json")
    return _TOKENS[path]


def fill(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths, none more often than counted, whose sum comes closest to ``capacity`` without passing it.

    The longest length is always taken, so every call makes progress. Bit s of a bitset says
    that the lengths so far reach the sum s; the bitsets are kept to trace back how many of
    each length the best sum uses. Short lengths come last: they close the gap.
    """
    longest = max(counts)
    left = {k: n - (k == longest) for k, n in counts.items()}
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted((k for k, n in left.items() if n and k <= room), reverse=True):
        n, block = min(left[length], room // length), 1
        while n:  # copies in blocks of 1, 2, 4, ...: each count can still be reached
            block = min(block, n)
            steps.append((length, block, reach))
            reach |= (reach << (length * block)) & mask
            n -= block
            block *= 2
        if reach >> room & 1:
            break
    best = reach.bit_length() - 1
    chosen = [longest]
    for length, block, before in reversed(steps):
        if not before >> best & 1:
            chosen += [length] * block
            best -= length * block
    return chosen


_PIECES = [
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
    ("ids", pa.binary()),
]


def _packer(capacity: int, folder: str | None, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = tokens(folder).encode
        end = np.array([END_ID], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        waiting: dict[int, list[tuple]] = defaultdict(list)
        held = 0
        keys: pa.DataType = pa.int64()

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True))
            kinds = [("doc_id", keys), *_PIECES[: 7 if with_ids else 6]]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds, strict=False)], [n for n, _ in kinds])

        def pack(least: int) -> Iterator[tuple]:
            """Full sequences, until few pieces wait or no choice of them fills one exactly."""
            nonlocal sequence, held
            counts = {k: len(v) for k, v in waiting.items() if v}
            while held > least:
                chosen = fill(counts, capacity)
                if sum(chosen) < capacity:
                    return
                offset = 0
                for length in chosen:
                    doc, start, total, ids = waiting[length].pop()
                    counts[length] -= 1
                    if not counts[length]:
                        del counts[length]
                    yield place(doc, start, total, ids, offset)
                    offset += length
                held -= len(chosen)
                sequence += 1

        def rest() -> Iterator[tuple]:
            """The last pieces one after the other, cut where a full sequence or the next power of two ends."""
            nonlocal sequence
            left = sum(length * len(pieces) for length, pieces in waiting.items())
            offset, room = 0, 0
            for pieces in waiting.values():
                for doc, start, total, ids in pieces:
                    while ids:
                        if not room:
                            room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
                        part = ids[: 4 * room]
                        yield place(doc, start, total, part, offset)
                        n = len(part) // 4
                        start, ids, offset, room, left = start + n, ids[len(part) :], offset + n, room - n, left - n
                        if not room:
                            sequence, offset = sequence + 1, 0

        def place(doc, start: int, total: int, ids: bytes, offset: int) -> tuple:
            return doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, ids if with_ids else None

        for batch in batches:
            keys = batch.schema.field("doc_id").type
            for first, last, _, _ in slices(batch.column("text")):
                done = []
                texts = batch.column("text").slice(first, last - first).to_pylist()
                for doc, text in zip(batch.column("doc_id").slice(first, last - first).to_pylist(), texts, strict=True):
                    ids = encode(text or "") + end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        if len(piece) == 4 * capacity:
                            done.append(place(doc, start, total, piece, 0))
                            sequence += 1
                        else:
                            waiting[len(piece) // 4].append((doc, start, total, piece))
                            held += 1
                if held >= 2 * PACK_AT_ONCE:
                    done += pack(PACK_AT_ONCE)
                if done:
                    yield rows(done)
        if held:
            yield rows([*pack(0), *rest()])

    return run


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_folder: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` tokens.

    A document is its text's ids and one end id; a null text counts as empty, so every row,
    repeated ones included, has a piece. ``start`` counts the document's ids before the
    piece; ``sequence_id`` is unique but not gapless; pieces fill a sequence from offset 0
    without gaps, to ``capacity`` or, in each task's last ones, to a power of two. ``ids`` (little-endian unsigned 32-bit) come if ``with_ids``. Only
    ``doc_id`` and ``text`` are read.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(_packer(capacity, tokenizer_folder, with_ids), fields + ", ids binary" * with_ids)
