"""How many tokens a tokenizer makes of each text, without encoding most of the text.

A tokenizer that drops white space never joins what white space parts, so a text's count is
the sum over its pieces between blanks. The lengths of frequent pieces lie in a compact hash
table that every task gets; a piece that isn't there is encoded once by a worker and then
remembered. No piece is ever shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklake.llm.words import TOKEN_BYTES, Words, slices, split_words

WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Places in the table of frequent pieces, of ten bytes each. A place holds one piece.
SLOTS = 1 << 17
#: The table is filled from this many texts of at most so many bytes. They decide its contents, not any count.
SAMPLE_TEXTS, SAMPLE_BYTES = 2000, 16384
_CACHE_PIECES = 2_000_000


class PieceTable:
    """Token counts of pieces by their 64-bit hash; of several pieces for one place, the first given stays."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, slots: int = SLOTS) -> None:
        place = hashes & np.uint64(slots - 1)
        _, first = np.unique(place, return_index=True)
        self.keys = np.arange(1, slots + 1, dtype=np.uint64)  # a free place holds a hash that belongs to the next one
        self.lengths = np.zeros(slots, np.uint16)
        self.keys[place[first]] = hashes[first]
        self.lengths[place[first]] = lengths[first]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The length of each piece, and whether it is known."""
        place = hashes & np.uint64(len(self.keys) - 1)
        return self.lengths[place].astype(np.int64), self.keys[place] == hashes


class PieceCounter:
    """Counts tokens by table first, then from memory, and encodes only what neither holds."""

    def __init__(self, path: str, table: PieceTable | None) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.table = table
        self.seen: dict[int, int] = {}

    def encoded(self, piece: np.ndarray) -> int:
        return len(self.tokenizer.encode(piece.tobytes().decode("utf-8", "replace"), add_special_tokens=False))

    def lengths(self, data: np.ndarray, words: Words) -> np.ndarray:
        hashes = words.hashes
        found, known = self.table.find(hashes) if self.table else (np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool))
        # Hashes ignore case, as the tokenizer does for all but the names of special tokens, which begin with <|.
        marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        special = np.unique(np.searchsorted(words.starts, marks, side="right") - 1)
        for k in special.tolist():
            found[k] = self.encoded(data[words.starts[k] : words.ends[k]])
        known[special] = True
        missed = np.flatnonzero(~known)
        new, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
        if len(self.seen) > _CACHE_PIECES:
            self.seen.clear()
        values = np.zeros(len(new), np.int64)
        for k, (key, at) in enumerate(zip(new.tolist(), missed[first].tolist(), strict=True)):
            length = self.seen.get(key)
            if length is None:
                length = self.seen[key] = self.encoded(data[words.starts[at] : words.ends[at]])
            values[k] = length
        found[missed] = values[which]
        return found

    def count(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        for first, end, data, offsets in slices(texts):
            words = split_words(data, offsets, TOKEN_BYTES)
            total = np.concatenate(([0], np.cumsum(self.lengths(data, words))))
            out[first:end] = total[words.first[1:]] - total[words.first[:-1]]
        return out


def tokenizer_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def frequent_pieces(documents: DataFrame, path: str | None) -> PieceTable:
    """The table of the pieces that are most frequent in a small sample, spread over the documents by hash."""
    spread = (F.pmod(F.xxhash64("text"), F.lit(16)) == 0) & (F.octet_length("text") <= SAMPLE_BYTES)
    texts = pa.array([r[0] for r in documents.select(F.col("text").cast("string").alias("text")).where(spread).head(SAMPLE_TEXTS)], pa.string())
    counter = PieceCounter(tokenizer_path(path), None)
    kept: dict[int, list[int]] = {}
    for _, _, data, offsets in slices(texts):
        words = split_words(data, offsets, TOKEN_BYTES)
        for key, length in zip(words.hashes.tolist(), counter.lengths(data, words).tolist(), strict=True):
            kept.setdefault(key, [0, length])[0] += 1
    # Special tokens and pieces too long for the table's numbers are left to the workers.
    best = sorted(((-n, key, length) for key, (n, length) in kept.items() if key in counter.seen and length < 1 << 16), key=lambda x: x[:2])
    return PieceTable(np.array([b[1] for b in best], np.uint64), np.array([b[2] for b in best], np.uint16))


_COUNTERS: dict[str, PieceCounter] = {}


def count_tokens(documents: DataFrame, limit: int = TOKEN_LIMIT, tokenizer_file: str | None = None) -> DataFrame:
    """The documents with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``; such columns are replaced.

    The tokenizer must drop white space and ignore case, as the default, ``word_bpe_49k.json``
    in the folder that TOKENIZER_DIR names, does. Null and empty texts have no tokens; every
    row is counted by itself, so repeated rows and null ids are fine.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent_pieces(documents, tokenizer_file))

    @F.arrow_udf("bigint")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        path = tokenizer_path(tokenizer_file)
        counter = _COUNTERS.setdefault(path, None) or PieceCounter(path, shared.value)
        _COUNTERS[path] = counter
        counter.table = shared.value
        for texts in batches:
            yield pa.array(counter.count(texts), pa.int64())

    text = F.col("text").cast("string")
    counted = documents.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": tokens(text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
