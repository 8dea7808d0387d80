"""Finding benchmark questions and answers inside training documents.

Fragments of all benchmark items form one Aho-Corasick automaton, so a document is scanned
once however many items there are. Text is normalised to lower-case words between single
blanks. Each fragment found is extended word by word along its item; a stretch of
``window`` words or more in common counts, and is carried back to code points of the
original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.words import FOLD_CASE, WORD_BYTES

WINDOW_WORDS = 10
#: Most benchmark text in one automaton (about 40 times as much memory); more text takes more passes.
AUTOMATON_BYTES = 4 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(int(FOLD_CASE[b]) if WORD_BYTES[b] else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """Lower-case words as UTF-8: digits, A-Z as a-z, and everything above ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _line(words: list[bytes]) -> str:
    """Words between single blanks, one character for each byte: compact for the automaton."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


class ItemIndex:
    """The automaton over benchmark items, with their words for extending a match."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        self.names = [name for name, _ in items]
        self.words = [normal_words(text) for _, text in items]
        # Any window of consecutive words holds a whole fragment that starts at a multiple of its length.
        self.piece = (window + 1) // 2
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item, words in enumerate(self.words):
            if len(words) >= window:
                for at in range(0, len(words) - self.piece + 1, self.piece):
                    places[_line(words[at : at + self.piece])].append((item, at))
            elif words:
                places[_line(words)].append((item, 0))
        self.automaton = ahocorasick.Automaton() if places else None
        for fragment, at in places.items():
            self.automaton.add_word(fragment, (fragment.count(" ") - 1, at))
        if places:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, word ranges inside item windows (merged, end exclusive), and the items found."""
        words = normal_words(text)
        if self.automaton is None or not words:
            return len(words), [], []
        line = _line(words)
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        covered: dict[tuple[int, int], int] = {}
        at, before = 0, -1
        for last, (length, places) in self.automaton.iter(line):
            before += line.count(" ", at, last + 1)
            at = last + 1
            start = before - length
            for item, of in places:
                if covered.get((item, start - of), 0) > start:
                    continue
                own = self.words[item]
                a, b = start, start + length
                while a > 0 and a - start + of > 0 and own[a - 1 - start + of] == words[a - 1]:
                    a -= 1
                while b < len(words) and b - start + of < len(own) and own[b - start + of] == words[b]:
                    b += 1
                covered[item, start - of] = b
                if b - a >= min(self.window, len(own)):
                    spans.append((a, b))
                    found.add(self.names[item])
        return len(words), merged(spans), sorted(found)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ranges as sorted ranges that don't touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def code_points(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where word ranges lie in the original text."""
    if not spans:
        return []
    at = [m.span() for m in _WORD.finditer(text)]
    return [(at[a][0], at[b - 1][1]) for a, b in spans]


_SPAN = "array<struct<start:int,end:int>>"
_FOUND = f"struct<n_words:bigint,word_spans:{_SPAN},char_spans:{_SPAN},items:array<string>>"


def scanners(benchmark: DataFrame, window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> list:
    """Column functions that scan a text for the benchmark's items, one for each automaton.

    The benchmark's size is checked: up to ``automaton_bytes`` of text make one automaton,
    more are split over several, so that none outgrows a worker.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 if total <= automaton_bytes else -(-3 * total // (2 * automaton_bytes))

    def scanner(part: int):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        shared = benchmark.sparkSession.sparkContext.broadcast([(r["item"], r["text"]) for r in rows])

        @F.pandas_udf(_FOUND)
        def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            index = ItemIndex(shared.value, window)
            for texts in batches:
                out = []
                for text in texts:
                    n, spans, names = index.scan(text)
                    out.append((n, _rows(spans), _rows(code_points(text, spans)), names))
                yield pd.DataFrame(out, columns=["n_words", "word_spans", "char_spans", "items"])

        return scan

    return [scanner(k) for k in range(parts)]


def _rows(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    return [{"start": a, "end": b} for a, b in spans]


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``word_spans``, ``char_spans`` and ``items`` for each document.

    An item's windows are its runs of ``window`` words, or the whole item if it is shorter.
    The spans lie on every occurrence of a window (start, end exclusive; sorted; those of
    several automata may overlap), and ``items`` names the items found. Null texts have no
    words; items without an id or words match nothing; repeated rows are each judged; other
    columns are ignored; an empty table on either side gives no rows or no hits.
    """
    texts = documents.select("doc_id", "text")
    parts = []
    for k, scan in enumerate(scanners(benchmark, window, automaton_bytes)):
        parts.append(f"found_{k}")
        texts = texts.withColumn(parts[-1], scan("text"))
    joined = lambda field: F.flatten(F.array(*(F.col(p)[field] for p in parts)))
    return texts.select(
        "doc_id",
        F.col(parts[0])["n_words"].alias("n_words"),
        F.array_sort(joined("word_spans")).alias("word_spans"),
        F.array_sort(joined("char_spans")).alias("char_spans"),
        F.array_sort(F.array_distinct(joined("items"))).alias("items"),
    )


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and a digest of the items found."""
    found = find_benchmark_text(documents, benchmark, window, automaton_bytes)
    # Spans are sorted by start, so each adds what lies beyond the furthest end so far.
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    add = lambda so_far, span: F.struct(
        (so_far["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["reach"]))).cast("long").alias("n"),
        F.greatest(so_far["reach"], span["end"]).alias("reach"),
    )
    n_hit = F.aggregate("word_spans", nothing, add)["n"]
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    for scan in scanners(benchmark):
        documents = documents.where(F.size(scan("text")["word_spans"]) == 0)
    return documents
