"""Token counts, ranked search and the Merkle manifest against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticklake.llm import lexical_search, manifest, token_counts

TEXTS = [
    None,
    "",
    " \n\t",
    "It's a test, isn't it? IT'S 2024!",
    "Été über naïve   été ΣΑΣ İstanbul 漢字かな 🙂🙂",
    "see <|endoftext|> and x<|ENDOFTEXT|>y <|startoftext|><|endoftext|> <| endoftext |>",
    "tabs\x1cand\x1funits\x0bhere\x85there",
    "long" * 3000 + " " + "word " * 3000,
]


def _documents(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    pick = random.Random(4)
    parts = ["the", "The", "cats", "'s", "<|endoftext|>", "<|EndOfText|>", "9", "12.5", "é", "é", ",", " ", "\n", " ", "ß", "中"]
    texts = TEXTS + ["".join(pick.choice(parts) for _ in range(pick.randrange(60))) for _ in range(400)]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = [len(plain.encode(t or "", add_special_tokens=False).ids) for t in texts]
    rows = {r.doc_id: r for r in token_counts.count_tokens(_documents(spark, texts)).collect()}
    assert [rows[k].n_tokens for k in range(len(texts))] == want
    assert [rows[k].n_bytes for k in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert {k for k, r in rows.items() if r.over_limit} == {k for k, n in enumerate(want) if n > 2048}
    assert token_counts.count_tokens(_documents(spark, texts).limit(0)).count() == 0


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _ranked(documents, items, k):
    counts = [Counter(_terms(t)) for _, t in documents]
    n, total = sum(1 for c in counts if c), sum(map(Counter.total, counts))
    holding = Counter(t for c in counts for t in c)
    out = {}
    for item, text in items:
        scores = []
        for (doc, _), c in zip(documents, counts, strict=True):
            m = 75 + 25 * c.total() * n // total
            add = [math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text)]
            scores.append((-sum(add), doc))
        out[item] = [(doc, -s) for s, doc in sorted(scores)[:k] if s < 0]
    return out


@pytest.mark.parametrize("depth", [1, 256])
def test_ranked_search_equals_brute_force(spark, monkeypatch, depth):
    pick = random.Random(8)
    words = [f"w{int(pick.paretovariate(0.7)) % 300}" for _ in range(4000)]
    texts = [" ".join(pick.choices(words, k=pick.randrange(1, 60))) for _ in range(300)]
    documents = list(enumerate(texts + texts[:40] + [None, "", "...", "Ünï w1 W1 w1", "same same"] + ["same same"] * 30))
    items = [(f"i{k}", " ".join(pick.choices(words, k=pick.randrange(1, 40)))) for k in range(30)]
    items += [("none", None), ("blank", "--"), ("other", "nowhere"), ("tie", "same"), ("case", "ÜNï ünï w1")]
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    wanted = spark.createDataFrame(items + items[:3], "item_id string, text string")
    monkeypatch.setattr(lexical_search, "_FIRST_DEPTH", depth)
    want = _ranked(documents, items, 20)
    for query_bytes in (lexical_search.QUERY_BYTES, 1500):
        got: dict = {}
        for r in lexical_search.rank_documents(table, wanted, query_bytes=query_bytes).orderBy("item_id", "rank").collect():
            got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert got == {k: v for k, v in want.items() if v}
    assert lexical_search.rank_documents(table.limit(0), wanted).count() == lexical_search.rank_documents(table, wanted.limit(0)).count() == 0


@pytest.mark.parametrize("depth", [1, 8])
def test_reading_stops_at_exact_scores(monkeypatch, depth):
    import numpy as np

    monkeypatch.setattr(lexical_search, "_FIRST_DEPTH", depth)
    pick = np.random.default_rng(2)
    for _ in range(50):
        n, n_terms = int(pick.integers(1, 200)), 12
        held = pick.random((n, n_terms)) < pick.random(n_terms)
        times = np.where(held, pick.integers(1, 5, held.shape), 0)
        shard = lexical_search.Shard(times.sum(1), held.sum(1), np.nonzero(held)[1], times[held], n_terms, n, max(1, int(times.sum())))
        terms, weights = np.arange(0, n_terms, 2), pick.integers(0, 9000, n_terms // 2)
        spread = 75 + 25 * times.sum(1) * n // max(1, int(times.sum()))
        scores = (10**9 * times // (1000 * times + 12 * spread[:, None]))[:, terms] @ weights
        want = [(d, scores[d]) for d in np.lexsort((np.arange(n), -scores)) if scores[d] > 0][:5]
        assert list(zip(*(x.tolist() for x in shard.best(terms, weights, 5)), strict=True)) == want


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Root, and for each leaf the digests left and right of its way up."""
    steps, nodes = [[] for _ in leaves], [(d, [k]) for k, d in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for i, (_, below) in enumerate(run):
                for k in below:
                    steps[k].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
            above.append((_h(*[d for d, _ in run]), [k for _, below in run for k in below]))
        nodes = above
    return nodes[0][0], steps


def test_manifest_equals_plain_trees(spark):
    sizes = {"en": 4300, "fr": 65, "de": 8, "es": 1, None: 9, "": 2}
    rows = [(k, f"Text {k}" if k % 7 else None, lang, None if k % 5 else "web", k % 3) for k, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: _h(*map(field, (r[0], r[3], r[2], r[4], text)))
    trees = [[r for r in rows if r[2] == lang] for lang in sorted(sizes, key=lambda x: (x is not None, x or ""))]
    found = [_tree([leaf(r, r[1]) for r in tree]) for tree in trees]
    root, above = _tree([subroot for subroot, _ in found])
    want = {}
    for tree, (subroot, ways), up in zip(trees, found, above, strict=True):
        for r, way in zip(tree, ways, strict=True):
            folded = leaf(r, r[1] and r[1].lower() if r[0] % 2 else r[1])
            for left, right in way + up:
                folded = _h(left, folded, right)
            want[r[0]] = (leaf(r, r[1]), subroot, root, _h(*[a + b for a, b in way + up]), folded, folded == root)
    changed = F.when(F.col("doc_id") % 2 == 1, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in manifest.dataset_manifest(table, changed).collect()}
    assert got == want
    assert not all(v[-1] for v in want.values())
    one = manifest.dataset_manifest(table.where("doc_id = 3").union(table.where("doc_id = 3"))).collect()
    assert len(one) == 2 and all(r.verified and len(r.steps) == 1 for r in one)
    assert manifest.dataset_manifest(table.limit(0)).count() == 0
