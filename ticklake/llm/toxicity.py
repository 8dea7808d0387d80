"""Toxicity scores from a classifier that doesn't hold the mention of a group against a text.

A logistic regression over the words that occur in a text is fitted to labelled documents.
Each labelled sentence that names a group is also scored with another group's name in its
place, and the fit is penalised for the difference (counterfactual regularisation), so the
weights of such names are drawn together and neutral mentions stay neutral.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.words import slices, split_words

#: Most labelled documents that the classifier is fitted to; of more, those with the smallest hashes are taken.
SAMPLE_DOCUMENTS = 20_000
#: Words that can have a weight: those that tell the labels apart best.
VOCABULARY = 1024
MIN_DOCUMENTS = 3
RIDGE, COUNTERFACTUAL = 0.002, 1.0
THRESHOLD = 0.7
#: Names of groups that can stand for each other in a sentence, by kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "deaf", "blind"),
)
_SENTENCE = re.compile(r"[^.!?\n]+")


def word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(split_words(data, np.array([0, len(data)])).hashes[0])


def _present(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(data, offsets)
    return words.documents, words.hashes


def swapped(sentence: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[str]:
    """The sentence with each group it names replaced by each other one of its kind."""
    out = []
    for kind in terms:
        named = re.compile(rf"\b({'|'.join(kind)})\b", re.IGNORECASE)
        if found := {m.lower() for m in named.findall(sentence)}:
            for k in range(1, len(kind)):
                other = {t: kind[(kind.index(t) + k) % len(kind)] for t in found}
                out.append(named.sub(lambda m, other=other: other[m.group().lower()], sentence))
    return out


@dataclass
class Classifier:
    """Sorted word hashes with their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        of, hashes = _present(data, offsets)
        total = np.full(n, self.bias)
        if len(self.words) and len(hashes):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = self.words[at] == hashes
            pairs = np.unique(of[hit] * len(self.words) + at[hit])
            total += np.bincount(pairs // len(self.words), self.weights[pairs % len(self.words)], minlength=n)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _rows(texts: list[str], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``words`` occur in each text, as row and column numbers."""
    rows, columns, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for a, _, data, offsets in slices(pa.array(texts, pa.large_string())):
        of, hashes = _present(data, offsets)
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        hit = words[at] == hashes
        pairs = np.unique((of[hit] + a) * len(words) + at[hit])
        rows.append(pairs // len(words))
        columns.append(pairs % len(words))
    return np.concatenate(rows), np.concatenate(columns)


def fit(words: np.ndarray, rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, pairs: list[tuple[str, str]], ridge: float = RIDGE, counterfactual: float = COUNTERFACTUAL) -> Classifier:
    """Minimise log loss + ridge + the mean squared change of the log odds over sentence pairs.

    ``rows`` and ``columns`` say which document holds which word. Newton's method on the
    dense normal matrix of the vocabulary converges in a few steps.
    """
    n, size = len(toxic), len(words)
    x = np.zeros((n, size + 1), np.uint8)
    x[rows, columns] = 1
    x[:, -1] = 1
    penalty = np.eye(size + 1) * ridge * max(n, 1) / 100
    penalty[-1, -1] = 1e-6
    if pairs and size:
        change = np.zeros((len(pairs), size + 1), np.float32)
        for sign, side in ((1, 0), (-1, 1)):
            r, c = _rows([p[side] for p in pairs], words)
            change[r, c] += sign
        penalty += 2 * counterfactual * n / len(pairs) * (change.T @ change)
    theta = np.zeros(size + 1)
    for _ in range(25):
        slope, curve = penalty @ theta, penalty.copy()
        for first in range(0, n, 1024):  # a block at a time, so that memory stays that of the sample's words
            part = x[first : first + 1024].astype(np.float32)
            chance = 1 / (1 + np.exp(-np.clip(part @ theta.astype(np.float32), -30, 30)))
            slope += part.T @ (chance - toxic[first : first + 1024]).astype(np.float32)
            curve += (part * (chance * (1 - chance))[:, None]).T @ part
        step = np.linalg.solve(curve + 1e-6 * np.eye(size + 1), slope)
        theta -= step
        if np.abs(step).max() < 1e-4:
            break
    return Classifier(words, theta[:-1], float(theta[-1]))


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in slices(batch.column("text")):
            of, hashes = _present(data, offsets)
            order = np.lexsort((hashes, of))
            of, hashes = of[order], hashes[order]
            new = np.concatenate(([True], (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1]))) if len(of) else np.zeros(0, bool)
            take = pa.array(of[new] + a)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(take), batch.column("toxic").take(take), pa.array(hashes[new].view(np.int64))], ["row", "toxic", "word"])


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, vocabulary: int = VOCABULARY, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Classifier:
    """Fit the classifier to a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null: no label). Copies of a text with
    one label count once. Without both labels in the sample every score is the labels' mean.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
    rows = texts.dropDuplicates(["text", "toxic"]).withColumn("row", F.xxhash64("text"))
    found = rows.mapInArrow(_words_of, "row long, toxic int, word long").persist()
    total = found.select("row", "toxic").distinct().groupBy("toxic").count().collect()
    n = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in total}
    if not n[0] or not n[1]:
        known = sum(n.values())
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), float(np.log((n[1] + 0.5) / (n[0] + 0.5))) if known else 0.0)
    counts = found.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).where(F.col("all") >= MIN_DOCUMENTS)
    gap = F.abs((F.col("bad") + 0.5) / (n[1] + 1) - (F.col("all") - F.col("bad") + 0.5) / (n[0] + 1))
    best = counts.withColumn("gap", gap / F.sqrt("all")).orderBy(F.desc("gap"), "word").limit(vocabulary)
    named = np.array([word_hash(t) for kind in terms for t in kind], np.uint64).view(np.int64).tolist()
    words = np.unique(np.array([r["word"] for r in best.select("word").collect()] + named, np.int64).view(np.uint64))
    used = found.where(F.col("word").isin(words.view(np.int64).tolist())).groupBy("row", "toxic").agg(F.collect_list("word").alias("words"))
    held = found.select("row", "toxic").distinct().join(used, ["row", "toxic"], "left").orderBy("row", "toxic").toPandas()
    lists = [np.asarray([] if w is None else w, np.int64) for w in held["words"]]
    r = np.repeat(np.arange(len(lists)), [len(w) for w in lists])
    c = np.searchsorted(words, np.concatenate(lists).view(np.uint64))
    toxic = held["toxic"].to_numpy(float)
    pattern = rf"(?i)\b({'|'.join(t for kind in terms for t in kind)})\b"
    sentences = rows.where(F.col("text").rlike(pattern)).select(F.explode(F.regexp_extract_all("text", F.lit(r"([^.!?\n]+)"), 1)).alias("s"))
    mentions = [r["s"] for r in sentences.where(F.col("s").rlike(pattern)).orderBy(F.xxhash64("s")).limit(5000).collect()]
    found.unpersist()
    return fit(words, r, c, toxic, [(s, other) for s in mentions for other in swapped(s, terms)])


def toxicity(text: Column, model: Classifier) -> Column:
    """The score of a text, from 0 to 1; null and empty texts have that of no words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.scores(data, offsets) for _, _, data, offsets in slices(pa.array(texts, pa.large_string(), from_pandas=True))]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.coalesce(text, F.lit("")))


def score_documents(documents: DataFrame, labels: DataFrame, held_out: Column, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) of all documents.

    Labels are learnt only from rows for which ``held_out`` is not true; a score depends on
    nothing but the text. Repeated rows are each scored, other columns are ignored.
    """
    held = F.coalesce(held_out, F.lit(False))
    model = train(documents, labels.where(~held))
    scored = documents.select("doc_id", held.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    return documents.where(toxicity(F.col("text"), train(documents, labels)) < threshold)
