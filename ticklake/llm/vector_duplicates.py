"""Near duplicates among embeddings of one label, by cosine similarity.

Each label's vectors are dealt to shards of bounded size, and each shard gets a small-world
graph in the shared folder. Every vector is searched in every shard of its label. Before
that, a sample of queries is checked against all vectors of the shard, and the beam is
widened until the search finds 99.9% of their links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components
from ticklake.llm.shared_arrays import map_array, save_array
from ticklake.llm.small_world import SmallWorld
from ticklake.llm.staging import Stage

COSINE = 0.93
SHARD_VECTORS = 16_384
FIRST_BEAM = 32
AUDITED = 256
#: Share of its links that the search must find, on average over the sampled vectors that have any.
AUDIT_RECALL = 0.999
#: Links that a vector has in a shard are listed up to this many, so that each also counts at its other end.
LISTED = 64
#: Rounding of single precision that the graph's similarities may have.
_SLACK = 1e-4


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _build(folder: str, least: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", kind="stable")  # nodes are hashes: a random order that a second run repeats
        name = f"{rows['label_id'].iloc[0]}-{rows['shard'].iloc[0]}"
        exact = _unit(rows["vector"])
        vectors = exact.astype(np.float32)
        graph = SmallWorld(vectors)
        sample = np.linspace(0, len(rows) - 1, min(AUDITED, len(rows))).astype(int)
        due = np.count_nonzero(vectors[sample] @ vectors.T >= least - _SLACK, axis=1) - 1  # without the vector itself

        def recall(width: int) -> float:
            found = np.bincount(graph.within(vectors[sample], least - _SLACK, width)[0], minlength=len(sample)) - 1
            return float((found[due > 0] / due[due > 0]).mean()) if due.any() else 1.0

        width = FIRST_BEAM
        while width < len(rows) and recall(width) < AUDIT_RECALL:
            width *= 2
        save_array(folder, f"exact-{name}", exact)
        save_array(folder, f"node-{name}", rows["node"].to_numpy(np.int64))
        save_array(folder, f"copies-{name}", rows["copies"].to_numpy(np.int64))
        for k, layer in enumerate(graph.layers):
            save_array(folder, f"layer-{k}-{name}", layer)
        return pd.DataFrame({"label_id": rows["label_id"].iloc[:1], "shard": rows["shard"].iloc[:1], "layers": len(graph.layers), "width": width})

    return run


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same components as the given ones, at most one for each node."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _search(folder: str, least: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: tuple[str, SmallWorld, np.ndarray] | None = None
        for batch in batches:
            # In blocks, because every query may link with most of its shard.
            for (label, shard, _), rows in batch.groupby(["label_id", "shard", np.arange(len(batch)) // 512]):
                name = f"{label}-{shard}"
                if held is None or held[0] != name:
                    exact = np.asarray(map_array(folder, f"exact-{name}"))
                    layers = [np.asarray(map_array(folder, f"layer-{k}-{name}")) for k in range(rows["layers"].iloc[0])]
                    held = name, SmallWorld(exact.astype(np.float32), layers), exact
                nodes, copies = map_array(folder, f"node-{name}"), map_array(folder, f"copies-{name}")
                own = _unit(rows["vector"])
                q, found = held[1].within(own.astype(np.float32), least - _SLACK, int(rows["width"].iloc[0]))
                cosine = np.concatenate([np.einsum("ij,ij->i", own[q[k : k + 65536]], held[2][found[k : k + 65536]]) for k in range(0, len(q), 65536)] or [np.zeros(0)])
                node = rows["node"].to_numpy()
                good = (cosine >= least) & (node[q] != nodes[found])
                q, found = q[good], found[good]
                links = np.bincount(q, copies[found], minlength=len(rows)).astype(np.int64)
                listed = np.bincount(q, minlength=len(rows)) <= LISTED
                yield pd.DataFrame({"a": node, "b": node, "links": links, "shard": shard, "listed": listed, "copies": 0})
                few = listed[q]
                yield pd.DataFrame({"a": node[q[few]], "b": nodes[found[few]], "links": 0, "shard": rows["home"].to_numpy()[q[few]], "listed": True, "copies": rows["copies"].to_numpy()[q[few]]})
                if not few.all():
                    a, b = _forest(node[q[~few]], nodes[found[~few]])
                    yield pd.DataFrame({"a": a, "b": b, "links": 0, "shard": -1, "listed": False, "copies": 0})[a != b]

    return run


def vector_duplicates(embeddings: DataFrame, least: float = COSINE, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors with the same label link if the cosine of ``embedding``, in double precision, is
    ``least`` or more. ``n_links`` counts the other vectors linked directly;
    ``component_id`` is the smallest ``vec_id`` reachable by links, and ``kept`` marks it.
    Null labels, and vectors that are null, empty, zero or hold a null or non-finite
    component, link with nothing. Equal vectors are searched once and counted as often as
    they occur. Vectors of different lengths never link.
    """
    spark = embeddings.sparkSession
    stage = Stage(spark, "vector-duplicates")
    folder = f"{stage.folder}/graphs"
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    usable = F.coalesce(F.col("label").isNotNull() & sound, F.lit(False))
    # -0.0 and 0.0 are equal numbers with different hashes; adding 0.0 makes them one.
    clean = F.transform(vector, lambda v: v + F.lit(0.0))
    rows = stage.keep(embeddings.select("vec_id", F.when(usable, F.xxhash64("label", clean)).alias("node"), F.when(usable, F.xxhash64("label", F.size(vector))).alias("label_id"), F.when(usable, clean).alias("vector")))
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("label_id").alias("label_id"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    nodes = stage.keep(nodes)
    shards = nodes.groupBy("label_id").agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))
    dealt = nodes.join(shards, "label_id").withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))
    built = stage.keep(dealt.select("label_id", "shard", "node", "vector", "copies").groupBy("label_id", "shard").applyInPandas(_build(folder, least), "label_id long, shard long, layers int, width int"))
    queries = dealt.select("label_id", "node", "vector", "copies", F.col("shard").alias("home")).join(built, "label_id")
    block = F.pmod(F.xxhash64("node"), F.lit(16))
    found = stage.keep(queries.repartition("label_id", "shard", block).mapInPandas(_search(folder, least), "a long, b long, links long, shard long, listed boolean, copies long"))
    # A link that only the search from its other end has found: this end lists its links there, and not that one.
    pairs = found.where("listed and a <> b")
    there = found.where("listed and a = b").select(F.col("a").alias("b"), "shard")
    back = pairs.join(there, ["b", "shard"]).join(pairs.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti")
    counted = found.select(F.col("a").alias("node"), "links").unionByName(back.select(F.col("b").alias("node"), F.col("copies").alias("links")))
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("a <> b"), stage)
    member = nodes.select("node", "copies", "least").join(links, "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    member = stage.keep(member)
    smallest = member.groupBy("component").agg(F.min("least").alias("component_id"))
    known = member.join(smallest, "component").select("node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select("vec_id", "node").join(known, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
