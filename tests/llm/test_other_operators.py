"""URL rules, embeddings and the pipeline, on small tables made up for the tests."""

from __future__ import annotations

import fnmatch
import random

import numpy as np

from ticklake.llm import url_filter, vector_duplicates


def test_globs_equal_fnmatch():
    pick = random.Random(3)
    globs = ["*a*b", "a?c", "*", "", "abc", "*.org/*", "a*", "*c", "??", "a**b*c", "*" + "ab" * 50 + "*"]
    texts = ["".join(pick.choice("abc./org") for _ in range(pick.randrange(13))) for _ in range(2000)] + ["c" + "ab" * 60]
    found = url_filter.GlobSet(globs).match([t.encode() for t in texts])
    assert [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts] == found.tolist()


def test_url_verdicts(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://A.Example.ORG/en/12?x#y": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "ftp://x.com/fr/a://b.org/": ("x.com", "/fr/a://b.org/", "com/fr/", "allow"),
        "http://a.example.net/go/www.shop.com/de/": ("a.example.net", "/go/www.shop.com/de/", None, "allow"),
        "http://a.example.net/go/www.x.org/casino": ("a.example.net", "/go/www.x.org/casino", None, "block"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://big-casino.net/en": ("big-casino.net", "/en", None, "block"),
        "http://ü.net/" + "é" * 5000: ("ü.net", "/" + "é" * 5000, None, "allow"),
    }
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(cases)], "page_id long, url string, host string")
    rows = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert rows == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    pick = np.random.default_rng(5)
    middle = pick.normal(size=16)
    vectors = [*pick.normal(size=(300, 16)), *(middle + pick.normal(size=(250, 16)) * 0.2), *[middle] * 5, -middle, middle * 1e-200]
    rows = [(k, [float(x) for x in v], k % 2, 0) for k, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(n + k, v, 0, 0) for k, v in enumerate(odd)] + [(n + 6, rows[-1][1], None, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node int")
    unit = np.array([np.array(v) / np.abs(v).max() for v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(n)[:, None] % 2 == np.arange(n) % 2)
    reach = np.arange(n)
    for _ in range(20):
        reach = np.where(linked, reach[None, :], n).min(axis=1)
    for size in (vector_duplicates.SHARD_VECTORS, 70):
        got = {r.vec_id: r for r in vector_duplicates.vector_duplicates(table, shard_vectors=size).collect()}
        assert len(got) == len(rows)
        assert [got[k].n_links for k in range(n)] == (linked.sum(1) - 1).tolist()
        assert [got[k].component_id for k in range(n)] == reach.tolist()
        assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(n, n + 7))
    assert vector_duplicates.vector_duplicates(table.limit(0)).count() == 0


def test_small_groups_beside_a_large_one(spark):
    pick = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    middle = unit(pick.normal(size=32))
    large = unit(middle + pick.normal(size=(1500, 32)) * 0.01)
    pairs = np.repeat(unit(pick.normal(size=(700, 32))), 2, axis=0)
    vectors = np.concatenate((large, unit(pairs + pick.normal(size=pairs.shape) * 0.03)))
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(len(vectors), [1.0, 2.0], 1), (len(vectors) + 1, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    want = [int(n) - 1 for n in (vectors @ vectors.T >= 0.93).sum(axis=1)] + [1, 1]
    for size in (vector_duplicates.SHARD_VECTORS, 1000):
        got = {r.vec_id: r.n_links for r in vector_duplicates.vector_duplicates(table, shard_vectors=size).collect()}
        assert [got[k] for k in range(len(rows))] == want


def test_pipeline_stages_on_odd_tables(spark, odd):
    """Each stage takes away what it is for, and only that."""
    import corpus_pipeline

    from ticklake.llm.decontamination import benchmark_overlap
    from ticklake.llm.staging import Stage

    documents = spark.read.parquet(f"{odd}/documents.parquet")
    benchmark = spark.read.parquet(f"{odd}/benchmark.parquet")
    stage, left = Stage(spark, "stages"), {"start": documents}
    for name, step in corpus_pipeline.STAGES:
        left[name] = stage.keep(step(spark, list(left.values())[-1], odd))
    counts = {name: table.select("doc_id").distinct().count() for name, table in left.items()}
    assert list(counts.values()) == sorted(counts.values(), reverse=True) and counts["packing"] > documents.count() / 3
    assert all(left[name].columns == documents.columns for name, _ in corpus_pipeline.STAGES[:-1])
    letters = lambda table: table.selectExpr("sum(length(text))").first()[0]
    assert letters(left["line dedup"]) < letters(left["toxicity"]) < letters(documents)
    assert left["near dedup"].groupBy("text").count().where("count > 1").isEmpty()
    assert benchmark_overlap(left["near dedup"], benchmark).where("contaminated").count() > 0
    assert benchmark_overlap(left["decontamination"], benchmark).where("contaminated").isEmpty()
    pieces = left["packing"].groupBy("sequence_id").agg({"length": "sum"}).withColumnRenamed("sum(length)", "n")
    assert pieces.where("n > 1024").isEmpty() and pieces.where("n = 1024").count() >= 0.9 * pieces.count()
    assert counts["packing"] == counts["decontamination"]


def test_pipeline_on_odd_rows(spark, odd):
    """Null, empty, repeated and tied rows pass through; an empty table stays empty."""
    import corpus_pipeline

    from ticklake.llm.staging import Stage

    stage = Stage(spark, "odd-rows")
    rows = [(1, None), (1, None), (2, ""), (None, "A text without an id."), (3, "Same words here."), (3, "Same words here."), (4, "Same words here.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for name, step in corpus_pipeline.STAGES:
        assert step(spark, table.limit(0), odd).count() == 0, name
        table = stage.keep(step(spark, table, odd))
    assert {r.doc_id for r in table.collect()} >= {3}
