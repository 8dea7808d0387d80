"""Even shards of a corpus by bytes, with equal texts kept together.

Karmarkar-Karp differencing: of all partial partitions, the two with the largest spread are
combined in opposite order, largest sum with smallest, until one is left. Groups are dealt
to blocks of bounded size; each block's partition is again a partial partition, so blocks
are differenced in the same way, level by level, whatever the number of groups.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import Stage

#: Partial partitions that one task combines.
BLOCK = 4096
#: Rows of a shard that are numbered together.
CHUNK_ROWS = 100_000


def difference(partials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (one row of sums each) into one.

    Returns where each row's sums went, as ``places[row, k]``, and the sums of the result.
    """
    n, shards = partials.shape
    sums, order = [], []
    for row in partials:
        down = np.argsort(-row, kind="stable")
        sums.append(row[down])
        order.append(down)
    heap = [(int(s[-1] - s[0]), k) for k, s in enumerate(sums)]
    heapq.heapify(heap)
    parents: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        down = np.argsort(-both, kind="stable")
        parents.append((a, b, down))
        sums.append(both[down])
        sums[a] = sums[b] = None
        heapq.heappush(heap, (int(sums[-1][-1] - sums[-1][0]), n + len(parents) - 1))
    place = np.empty((n + len(parents), shards), np.int32)
    place[-1] = np.arange(shards)
    for k in range(len(parents) - 1, -1, -1):
        a, b, down = parents[k]
        place[a, down] = place[n + k]
        place[b, shards - 1 - down] = place[n + k]
    places = np.empty((n, shards), np.int32)
    for k in range(n):
        places[k, order[k]] = place[k]
    return places, sums[-1]


def _combine(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["item"], kind="stable")
    places, sums = difference(np.stack(block["sums"].to_numpy()).astype(np.int64))
    out = pd.DataFrame({"block": block["block"], "item": block["item"], "places": list(places), "sums": None})
    total = pd.DataFrame({"block": block["block"].iloc[:1], "item": None, "places": None, "sums": [sums]})
    return pd.concat([out, total])


def assign_shards(items: DataFrame, shards: int, stage: Stage, block: int = BLOCK) -> DataFrame:
    """``item`` and ``shard`` for rows of distinct ``item`` (long) and ``weight`` (long)."""
    empty = F.array_repeat(F.lit(0).cast("long"), shards - 1)
    level = items.select("item", F.concat(F.array(F.col("weight").cast("long")), empty).alias("sums"))
    n = level.count()
    levels = []
    while True:
        blocks = max(1, -(-n // block))
        dealt = level.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
        done = stage.keep(dealt.groupBy("block").applyInPandas(_combine, "block long, item long, places array<int>, sums array<bigint>"))
        levels.append(done.where("item is not null").select("block", "item", "places"))
        if blocks == 1:
            break
        level = done.where("item is null").select(F.col("block").alias("item"), "sums")
        n = blocks
    top = levels.pop().select("item", "places")
    while levels:
        above = top.select(F.col("item").alias("block"), F.col("places").alias("above"))
        top = levels.pop().join(above, "block").select("item", F.transform("places", lambda p: F.get("above", p)).alias("places"))
    return top.select("item", F.get("places", F.lit(0)).alias("shard"))


def shard_by_bytes(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Every document's shard and its place there, with the shards' bytes nearly equal.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more), ``text_crc32``,
    ``law`` (``bytes``: sizes are balanced), ``shard`` (from 0), ``slot`` (gapless from 0 in
    each shard) and ``grown_shard`` (null under this law). Documents of equal text form a
    group and share a shard, unless the group is larger than an even share: then it is cut
    into parts of at most half a share. Null texts are one group of size 8; repeated rows
    are separate members; only ``doc_id`` and ``text`` are read.
    """
    stage = Stage(documents.sparkSession, "shards")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    slim = stage.keep(
        documents.select("doc_id", size.alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"), F.xxhash64("text").alias("group"))
    )
    rows = slim.withColumn("row", F.xxhash64("_metadata.file_name", "_metadata.row_index"))
    totals = slim.agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).first()
    share = max(1, (totals["bytes"] or 0) // shards)
    # Fewer groups than shards can each be larger than an even share.
    large = slim.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > share)
    parts = large.select("group", F.ceil(F.col("bytes") * 2 / share).alias("parts"))
    part = F.coalesce(F.pmod("row", "parts"), F.lit(0))
    item = F.when(F.col("parts").isNull(), F.col("group")).otherwise(F.xxhash64("group", part))
    rows = rows.join(F.broadcast(parts), "group", "left").withColumn("item", item).drop("group", "parts")
    placed = assign_shards(rows.groupBy("item").agg(F.sum("size").alias("weight")), shards, stage)
    chunks = -(-totals["n"] // (shards * CHUNK_ROWS)) or 1
    dealt = stage.keep(rows.join(placed, "item").withColumn("chunk", F.pmod("row", F.lit(chunks))).drop("item"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "chunk").count()
    first = counts.select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row"))
    return dealt.withColumn("within", within).join(first, ["shard", "chunk"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first") + F.col("within") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
