"""Groups of documents with nearly the same text.

Texts are compared as weighted sets of five-word shingles. A ProbMinHash signature gives each
register to the shingle whose exponential arrivals, faster for larger weights, reach it
first, so two texts agree in a register with the probability Jaccard similarity of their
sets. Texts that agree in a whole band of registers are candidates. Each is compared exactly
with one text of its band first, which joins most copies; then every pair of texts that
share a band but no group yet is compared. Links make groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components
from ticklake.llm.staging import Stage
from ticklake.llm.words import mix, runs, slices, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 20 bands of 4 registers, one pair in 40,000 at similarity 0.8 shares no band.
BANDS, ROWS = 20, 4
#: Texts of one band that a task compares with each other, or with as many others.
BLOCK = 256
#: Bits that tell every task which texts may be needed again.
FILTER_BITS = 1 << 25
_ELEMENT_BITS = np.uint64(40)
_DRAW = np.uint64(0xD1342543DE82EF95)


def weighted_shingles(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of consecutive documents: hash, weight (1 + ln of its count) and document."""
    hashes, of = runs(split_words(data, offsets), length)
    keys = np.sort((of.astype(np.uint64) << _ELEMENT_BITS) | (hashes >> np.uint64(24)))
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return keys & np.uint64((1 << 40) - 1), 1 + np.log(counts), (keys >> _ELEMENT_BITS).astype(np.int64)


def signatures(elements: np.ndarray, weights: np.ndarray, documents: np.ndarray, n: int, size: int) -> np.ndarray:
    """ProbMinHash registers of ``n`` documents; those without elements hold 0.

    All elements take their next arrival together. An element stops once it comes later
    than the latest register of its document, so few take more than one or two.
    """
    times = np.full(n * size, np.inf)
    owners = np.zeros(n * size, np.uint64)
    at = np.zeros(len(elements))
    step = np.uint64(0)
    while len(elements):
        step += np.uint64(1)
        draw = mix(elements * _DRAW + step)
        at = at - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        register = documents * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(times, register, at)
        won = times[register] == at
        owners[register[won]] = elements[won]
        open_ = at < times.reshape(n, size).max(axis=1)[documents]
        elements, weights, documents, at = elements[open_], weights[open_], documents[open_], at[open_]
    return owners.reshape(n, size)


def _sign(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                elements, weights, of = weighted_shingles(data, offsets)
                owners = signatures(elements, weights, of, b - a, bands * rows)
                key = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (b - a, 1))
                for k in range(rows):
                    key = mix(key * _DRAW + owners[:, k::rows])
                filled = np.bincount(of, minlength=b - a) > 0
                ends = np.append(0, np.cumsum(filled * bands)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(key[filled].ravel().view(np.int64)))
                short = pa.array([row.tobytes() for row in mix(owners).astype(np.uint16)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(a, b - a), lists, short], ["node", "bands", "signature"])

    return run


def _screen(least: float):
    """Pairs whose signatures agree in a share of ``least`` or more of their registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("signature_a", "signature_b"))
                yield batch.select(["a", "b", "part_a", "part_b"]).filter(pa.array((one == other).mean(axis=1) >= least))

    return run


def similarity(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Probability Jaccard similarity of two weighted sets, given as sorted elements and their weights.

    Each common element i adds 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]). Sorting
    by y / x splits each sum in two, so the cost is that of sorting.
    """
    common, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common):
        return float(not len(a) and not len(b))
    x_both, y_both = x[i], y[j]
    order = np.argsort(y_both / x_both, kind="stable")
    x_both, y_both = x_both[order], y_both[order]
    # Elements up to i in this order weigh more in x; those after it, in y.
    below = np.cumsum(x_both) + (x.sum() - x_both.sum())
    above = y.sum() - np.cumsum(y_both)
    return float((1 / (below / x_both + above / y_both)).sum())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            sides = []
            for name in ("text_a", "text_b"):
                sets = []
                for _, _, data, offsets in slices(part.column(name)):
                    elements, weights, of = weighted_shingles(data, offsets)
                    edges = np.searchsorted(of, np.arange(len(offsets)))
                    sets += [(elements[s:e], weights[s:e]) for s, e in zip(edges[:-1], edges[1:], strict=True)]
                sides.append(sets)
            found = [similarity(*one, *other) for one, other in zip(*sides, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("part_a"), part.column("part_b"), pa.array(found, pa.float64())], ["a", "b", "similarity"])


def _alike(rows: pa.RecordBatch, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs within each ``group`` whose signatures agree in a share of ``least`` or more, the most alike first.

    Texts of one component or one side of their group make no pair, and a pair that shares
    several bands is looked at in the first of them only.
    """
    group, side, band, part = (rows.column(c).to_numpy() for c in ("group", "side", "band", "component"))
    signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(len(group), -1)
    bands = rows.column("bands").flatten().to_numpy().reshape(len(group), -1)
    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
    after = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(group)) - 1
    found = []
    at, step = np.flatnonzero(after), 1
    while len(at):  # each row with the next one of its group, then with the one after that, and so on
        x = at[(part[at] != part[at + step]) & (side[at] != side[at + step])]
        agree = (signature[x] == signature[x + step]).mean(axis=1)
        x, agree = x[agree >= least], agree[agree >= least]
        first = bands[x, (bands[x] == bands[x + step]).argmax(axis=1)] == band[x]
        found.append((x[first], x[first] + step, agree[first]))
        step += 1
        at = at[after[at] >= step]
    x, y, agree = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    order = np.argsort(-agree, kind="stable")
    return x[order], y[order]


def _by_group(work):
    """Hands over whole groups of rows that are sorted by ``group``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last group so far: more of it may follow
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([*held, batch])
            group = rows.column("group").to_numpy()
            last = int(np.argmax(group == group[-1]))
            if last:
                yield work(rows.slice(0, last))
            held = [rows.slice(last)]
        if held:
            yield work(held[0])

    return run


def _screen_groups(least: float):
    """The rows that are alike to another one of their group: only these need their texts."""
    return _by_group(lambda rows: rows.take(pa.array(np.unique(np.concatenate(_alike(rows, least))))))


def _link_groups(threshold: float, least: float):
    """Links of components ``a`` and ``b`` whose texts are alike, unless links found before have joined them."""

    def links(rows: pa.RecordBatch) -> pa.RecordBatch:
        part = rows.column("component").to_numpy()
        x, y = _alike(rows, least)
        used, at = np.unique(np.concatenate((x, y)), return_inverse=True)
        sets = []
        for _, _, data, offsets in slices(rows.column("text").take(pa.array(used))) if len(used) else ():
            elements, weights, of = weighted_shingles(data, offsets)
            edges = np.searchsorted(of, np.arange(len(offsets)))
            sets += [(elements[s:e], weights[s:e]) for s, e in zip(edges[:-1], edges[1:], strict=True)]
        names, own = np.unique(part[used], return_inverse=True)
        into = list(range(len(names)))

        def root(k: int) -> int:
            while into[k] != k:
                into[k] = k = into[into[k]]
            return k

        own, joined = own.tolist(), []
        for i, j in zip(at[: len(x)].tolist(), at[len(x) :].tolist(), strict=True):
            one, other = root(own[i]), root(own[j])
            if one != other and similarity(*sets[i], *sets[j]) >= threshold:
                into[one] = other
                joined.append((one, other))
        ends = names[np.array(joined, np.int64).reshape(-1, 2)] if joined else np.zeros((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return _by_group(links)


def _with_first(member: DataFrame) -> DataFrame:
    """Each text with the first of its band, in one order for all bands, so that copies meet the same text in most."""
    firsts = member.groupBy("band").agg(F.min(F.struct(F.xxhash64("node").alias("order"), "node"))["node"].alias("first"))
    pair = member.join(firsts, "band").where("node <> first").select(F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b")).distinct()
    return pair.selectExpr("a", "b", "a part_a", "b part_b")


def _with_all(member: DataFrame) -> DataFrame:
    """The texts of each band that still holds several components, so that any two of different ones meet in one group.

    A large band is cut into blocks, and every two blocks make a group of which each is a side.
    A component that fills more than a block has blocks of its own, which needn't meet each other.
    """
    counts = member.groupBy("band", "component").agg(F.count("*").alias("n"))
    apart = counts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("texts")).where(F.col("texts") > F.col("main")["n"])
    alone = F.when(F.col("main")["n"] > BLOCK, F.col("main")["n"]).otherwise(0)
    blocks = apart.select("band", F.when(alone > 0, F.col("main")["component"]).alias("main"), F.ceil(alone / BLOCK).alias("main_blocks"), F.ceil((F.col("texts") - alone) / BLOCK).alias("blocks"))
    in_main = F.col("component").eqNullSafe(F.col("main"))
    own = F.when(in_main, F.col("blocks") + F.pmod("node", "main_blocks")).otherwise(F.pmod("node", "blocks"))
    meets = F.col("blocks") + F.when(in_main, 0).otherwise(F.col("main_blocks"))
    dealt = member.join(blocks, "band").select("node", "component", "band", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)).alias("other"))
    group = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), F.col("node")).otherwise(F.col("own"))
    return dealt.select(group.alias("group"), side.alias("side"), "band", "node", "component")


def _likely_among(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts whose ``node`` is one of ``nodes``, and some others.

    Every task gets one bit for each remainder of a node, 4 MB in all, so most texts that no
    one needs are left out before a shuffle. With more nodes more others stay, at worst all.
    """
    place = F.pmod("node", F.lit(FILTER_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = nodes.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(bits), bucket == F.col("bucket")).where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*texts.columns)


def link_texts(texts: DataFrame, stage: Stage, threshold: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``node`` and ``component`` of all texts (``node``, ``text``) that share a band with a different one.

    Every two texts that share a band are compared, unless other links have joined them
    before. Signatures are compared first: of pairs at the threshold, those four standard
    deviations below it, one in 30,000, are passed over.
    """
    signed = stage.keep(texts.mapInArrow(_sign(bands, rows), "node long, bands array<bigint>, signature binary").dropDuplicates(["node"]))
    member = signed.select("node", F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    member = stage.keep(member.join(shared.select("band"), "band").withColumn("component", F.col("node")))
    involved = stage.keep(member.select("node").distinct())
    known = stage.keep(signed.join(involved, "node").join(_likely_among(texts, involved).dropDuplicates(["node"]), "node"))
    least = threshold - 4 * (threshold * (1 - threshold) / (bands * rows)) ** 0.5
    with_side = lambda df, column, side: df.join(known.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)

    def moved(df: DataFrame, links: DataFrame) -> DataFrame:
        into = connected_components(links, stage).select(F.col("node").alias("component"), F.col("component").alias("into"))
        return stage.keep(df.join(into, "component", "left").withColumn("component", F.coalesce("into", "component")).drop("into"))

    pairs = with_side(with_side(_with_first(member), "signature", "b"), "signature", "a")
    near = stage.keep(pairs.select("a", "b", "part_a", "part_b", "signature_a", "signature_b").mapInArrow(_screen(least), "a long, b long, part_a long, part_b long"))
    near = with_side(with_side(near, "text", "b"), "text", "a")
    checked = near.select("part_a", "part_b", "text_a", "text_b").mapInArrow(_compare, "a long, b long, similarity double")
    member = moved(member, stage.keep(checked.where(F.col("similarity") >= threshold).select("a", "b")))
    groups = _with_all(member).join(known.select("node", "bands", "signature"), "node").select("group", "side", "band", "component", "node", "bands", "signature")
    whole = lambda df: df.repartition("group").sortWithinPartitions("group")
    close = stage.keep(whole(groups).mapInArrow(_screen_groups(least), groups.schema))
    links = whole(close.join(known.select("node", "text"), "node")).mapInArrow(_link_groups(threshold, least), "a long, b long")
    return moved(member.select("node", "component").distinct(), stage.keep(links))


def _rows_with_classes(documents: DataFrame, threshold: float) -> DataFrame:
    """The documents with ``_class``: the group's smallest id, the text that holds it and how many rows repeat both.

    ``_node`` is the row's text. A group is told by its component, as ids may be null or shared by several groups.
    """
    stage = Stage(documents.sparkSession, "near-duplicates")
    text = F.coalesce("text", F.lit(""))
    components = link_texts(documents.select(F.xxhash64(text).alias("node"), text.alias("text")), stage, threshold)
    # Ids of 64 bits: among a billion different texts, one wrong pair in 37 such corpora.
    rows = documents.withColumn("_node", F.xxhash64(text))
    ids = documents.select(F.xxhash64(text).alias("_node"), F.col("doc_id").alias("id")).groupBy("_node", "id").agg(F.count("*").alias("repeats"))
    # Null ids come last, so that they stand for a group only if it has no others.
    least = ids.groupBy("_node").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", F.col("_node").alias("node"), "repeats")).alias("least"))
    member = stage.keep(least.join(components.withColumnRenamed("node", "_node"), "_node", "left").withColumn("component", F.coalesce("component", "_node")))
    classes = member.groupBy("component").agg(F.min("least").alias("_class"))
    return rows.join(member.join(classes, "component").select("_node", "_class"), "_node")


def near_duplicate_classes(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The documents with ``class_id``, the smallest ``doc_id`` of their group, and ``kept``.

    Equal texts are one group, and so are texts linked by a similarity of ``threshold`` or
    more over shingles of five lower-case words (a shorter text is one shingle). Null texts
    count as empty, and texts without words equal only their own copies. ``kept`` marks the
    rows that hold the smallest id. Existing columns of these names are replaced.
    """
    found = _rows_with_classes(documents, threshold).withColumn("class_id", F.col("_class")["id"])
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))).drop("_node", "_class")


def drop_near_duplicates(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates, with its columns as they were."""
    first = (F.col("_node") == F.col("_class")["node"]) & F.col("doc_id").eqNullSafe(F.col("_class")["id"])
    kept = _rows_with_classes(documents, threshold).where(first)
    # Only rows that repeat need a shuffle to leave one of them.
    once = kept.where(F.col("_class")["repeats"] > 1).dropDuplicates(["_node"])
    return kept.where(F.col("_class")["repeats"] == 1).union(once).select(*documents.columns)
