"""Ranked lexical search: the documents that score highest for each of a set of texts.

Documents are counted once, in the terms of the texts that are searched for. A task then
holds some of them at a time as one list for each term, sorted by what the term adds to a
score. Lists are read from their tops, all to the same depth. What was read bounds every
document's score from below, and the next entries of the lists in which it hasn't come up
bound it from above. Reading ends when no other document can reach the best ones and their
own bounds have met (the NRA algorithm: no random access). The best of all tasks are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import Stage
from ticklake.llm.words import slices, split_words

BEST = 20
#: Bytes of the texts searched for at once; their terms go to every task.
QUERY_BYTES = 4 << 20
#: Documents and list entries that a task searches at once.
SHARD_DOCUMENTS, SHARD_ENTRIES = 1 << 15, 1 << 22
_FIRST_DEPTH = 256
#: Marks kept of which list held which document; a text with more terms than that reads its lists in one go.
_MARKS = 1 << 26


class Shard:
    """Impact-sorted lists of some documents. ``first[t]:first[t + 1]`` are the entries of term t."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray, terms: np.ndarray, times: np.ndarray, n_terms: int, all_documents: int, all_terms: int) -> None:
        spread = 75 + 25 * sizes * all_documents // max(all_terms, 1)
        owner = np.repeat(np.arange(len(sizes)), counts)
        impact = 1_000_000_000 * times // (1000 * times + 12 * spread[owner])
        order = np.argsort((terms.astype(np.int64) << 20) - impact, kind="stable")  # an impact is under a million
        self.size = len(sizes)
        self.documents, self.impacts = owner[order], impact[order]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=n_terms))))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents that score highest, with at least ``least``, and their scores; smaller documents first in ties."""
        there = (self.first[terms] < self.first[terms + 1]) & (weights > 0)
        terms, weights = terms[there], weights[there]
        read, end = self.first[terms], self.first[terms + 1]
        low = np.zeros(self.size, np.int64)
        alive = None
        depth = _FIRST_DEPTH if self.size * len(terms) <= _MARKS else len(self.documents)
        seen = np.zeros((self.size, len(terms)) if depth == _FIRST_DEPTH else (0, 0), bool)
        while True:
            upto = np.minimum(read + depth, end)
            n = upto - read
            which = np.repeat(np.arange(len(terms)), n)
            at = np.arange(len(which)) + np.repeat(read - (np.cumsum(n) - n), n)
            found = self.documents[at]
            if alive is not None:
                still = alive[found]
                at, which, found = at[still], which[still], found[still]
            # Sums stay far below 2**53, so they are exact.
            low += np.bincount(found, self.impacts[at] * weights[which], self.size).astype(np.int64)
            read = upto
            if (read == end).all():
                rest = np.flatnonzero(low >= least)
                break
            seen[found, which] = True
            ahead = np.where(read < end, weights * self.impacts[np.minimum(read, end - 1)], 0)
            bar = max(least, int(np.partition(low, self.size - k)[self.size - k]) if self.size > k else 0)
            if ahead.sum() < bar:  # a document that hasn't come up yet can't be among the best
                rest = np.flatnonzero(low + ahead.sum() >= bar)
                open_ = (~seen[rest] * ahead).sum(axis=1)
                rest, open_ = rest[low[rest] + open_ >= bar], open_[low[rest] + open_ >= bar]
                if not open_.any():
                    break
                alive = np.zeros(self.size, bool)
                alive[rest] = True
            depth *= 4
        rest = rest[np.lexsort((rest, -low[rest]))][:k]
        return rest, low[rest]


def _count(vocabulary):
    """Each document's number of terms, and how often it holds those of the vocabulary (sorted hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                words = split_words(data, offsets)
                at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                hit = known[at] == words.hashes
                keys, times = np.unique(words.documents[hit] << 32 | at[hit], return_counts=True)
                ends = np.searchsorted(keys, np.arange(b - a + 1) << 32).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (keys & 0xFFFFFFFF, times)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(words.counts.astype(np.int64)), *lists], ["doc_id", "n", "terms", "times"])

    return run


def _search(shared, all_documents: int, all_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, n_terms = shared.value
        best: list[list[tuple]] = [[] for _ in queries]
        held: list[pa.RecordBatch] = []
        keys: pa.DataType = pa.int64()

        def search() -> None:
            rows = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()  # nulls last
            ids = rows.column("doc_id").to_pylist()
            terms, times = (rows.column(c).combine_chunks() for c in ("terms", "times"))
            counts = terms.value_lengths().to_numpy(zero_copy_only=False)
            shard = Shard(rows.column("n").to_numpy(), counts, terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64), n_terms, all_documents, all_terms)
            for q, (own, weights) in enumerate(queries):
                least = -best[q][-1][0] if len(best[q]) == k else 1
                found, scores = shard.best(own, weights, k, least)
                new = [(-s, ids[d] is None, ids[d]) for d, s in zip(found.tolist(), scores.tolist(), strict=True)]
                best[q] = sorted(best[q] + new, key=lambda x: x[:2] if x[1] else x)[:k]

        documents = entries = 0
        for batch in batches:
            keys = batch.schema.field("doc_id").type
            held.append(batch)
            documents, entries = documents + batch.num_rows, entries + len(batch.column("terms").flatten())
            if documents >= SHARD_DOCUMENTS or entries >= SHARD_ENTRIES:
                search()
                held, documents, entries = [], 0, 0
        if documents:
            search()
        rows = [(q, doc, -s) for q, found in enumerate(best) for s, _, doc in found]
        if rows:
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), keys, pa.int64()), strict=True)], ["query", "doc_id", "score"])

    return run


def _terms(texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """All terms of the texts (sorted hashes), and of each text its terms' places there and how often it repeats them."""
    found = []
    for _, _, data, offsets in slices(pa.array(texts, pa.string())):
        words = split_words(data, offsets)
        found += [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    counted = [np.unique(f, return_counts=True) for f in found]
    return vocabulary, [(np.searchsorted(vocabulary, terms), times) for terms, times in counted]


def _search_some(documents: DataFrame, items: list, kind: str, stage: Stage, k: int) -> DataFrame:
    vocabulary, queries = _terms([item["text"] for item in items])
    context = documents.sparkSession.sparkContext
    key = documents.schema["doc_id"].dataType.simpleString()
    counted = stage.keep(documents.mapInArrow(_count(context.broadcast(vocabulary)), f"doc_id {key}, n long, terms array<int>, times array<int>"))
    totals = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # no more rows than the vocabulary has terms
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = context.broadcast(([(terms, weight[terms] * times) for terms, times in queries], len(vocabulary)))
    best = counted.mapInArrow(_search(shared, totals["documents"], totals["terms"], k), f"query int, doc_id {key}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = documents.sparkSession.createDataFrame([(q, item["item_id"]) for q, item in enumerate(items)], f"query int, item_id {kind}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = BEST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents that score highest for each item's text: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of digits, letters and characters above ASCII, with A-Z as a-z. A rare term
    weighs more, and one that a short document repeats; scores are whole numbers, and those of
    0 don't count. Equal scores rank by ``doc_id`` (null last). Null texts have no terms.
    Repeated documents rank one by one; repeated items count once, and texts that share an
    ``item_id`` are searched for one by one. Items are taken in blocks of about ``query_bytes``,
    as every task holds the terms of a block.
    """
    stage = Stage(documents.sparkSession, "lexical-search")
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    wanted = items.select("item_id", "text").where("text is not null").distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // query_bytes)
    kind, key = (t.schema[c].dataType.simpleString() for t, c in ((items, "item_id"), (documents, "doc_id")))
    found = documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {key}, score long")
    for block in range(blocks):
        some = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if some:
            found = found.union(_search_some(rows, some, kind, stage, k))
    return found
