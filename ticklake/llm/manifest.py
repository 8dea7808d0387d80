"""A Merkle manifest of a dataset: digests that prove each row's content and place.

Rows are leaves of one tree for each language, and the languages' roots are leaves of the
last tree. A row's rank in its tree, read in base eight, is its path. Within blocks of 4,096
ranks the digits are grouped away one after the other, each time nesting the nodes below as
structs, so a block becomes one row. The blocks' digests are the leaves of the next blocks
above, until each tree is one row. From the top, nested nodes are then unfolded again, each
with the digests left and right of it: at the leaves these are the proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import Stage

#: Children of a node, 2 ** 3, and levels of a block.
BITS, LEVELS = 3, 4
_STEPS = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _field(value: Column) -> Column:
    """A value after its byte count, so that no two rows read alike; null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _ranked(rows: DataFrame, order: list[str], stage: Stage) -> DataFrame:
    """The rows with ``rank`` in their ``tree`` (from 0) and the tree's ``size``.

    A range shuffle spreads a large tree over many tasks. Within one, rows are numbered as
    they come; what lies in the tasks before is a small table of counts.
    """
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = stage.keep(spread.withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", 33).alias("task")
    counts = numbered.groupBy("tree", task).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = counts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return numbered.withColumn("task", task).join(places, ["tree", "task"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each ``tree`` and ``block`` of ranks: the ``digest`` of its nodes and the nodes, nested in ``below``."""
    digit = lambda level: F.shiftright("rank", BITS * level).bitwiseAND((1 << BITS) - 1).cast("int").alias(f"digit{level}")
    rows = nodes.select("tree", "size", F.shiftright("rank", BITS * LEVELS).alias("block"), *[digit(k) for k in range(LEVELS)], "digest", "item")
    # Every grouping below is by these two and more, so this is its only shuffle.
    rows = rows.repartition("tree", "block").withColumnRenamed("item", "below")
    for level in range(LEVELS):
        keys = ["tree", "size", "block", *[f"digit{k}" for k in range(level + 1, LEVELS)]]
        run = F.sort_array(F.collect_list(F.struct(f"digit{level}", "digest", "below")))
        rows = rows.groupBy(*keys).agg(run.alias("below"))
        # A tree that is down to one node goes up unchanged.
        several = F.col("size") > 1 << BITS * level
        joined = digest(F.array_join(F.col("below")["digest"], ""))
        rows = rows.withColumn("digest", F.when(several, joined).otherwise(F.col("below")[0]["digest"]))
    return rows


def _grown(nodes: DataFrame, stage: Stage) -> list[DataFrame]:
    """The blocks of all trees, from those over the leaves to those that are a whole tree."""
    levels = []
    while True:
        levels.append(stage.keep(_blocks(nodes)))
        largest = levels[-1].agg(F.max("size")).first()[0] or 0
        if largest <= 1 << BITS * LEVELS:
            return levels
        up = F.ceil(F.col("size") / (1 << BITS * LEVELS)).alias("size")
        nodes = levels[-1].select("tree", up, F.col("block").alias("rank"), "digest", F.struct("block").alias("item"))


def _unfolded(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves under the trees of ``tops``: ``digest``, ``item`` and, in ``top``, what tops say of their tree.

    ``steps`` holds the digests left and right of the way up, from the leaf to the top.
    """
    rows = levels[-1].join(tops, "tree")
    for level, blocks in enumerate(reversed(levels)):
        if level:
            rows = blocks.join(rows.select("tree", F.col("item")["block"].alias("block"), "steps", "top"), ["tree", "block"])
        rows = rows.select("tree", "size", "steps", "top", "below")
        for k in reversed(range(LEVELS)):
            several = F.col("size") > 1 << BITS * k
            beside = lambda start, n: F.array_join(F.slice(F.col("below")["digest"], start, n), "")
            step = lambda i: F.struct(beside(F.lit(1), i).alias("left"), beside(i + 2, F.lit(1 << BITS)).alias("right"))
            way = lambda i: F.when(several, F.concat(F.array(step(i)), F.col("steps"))).otherwise(F.col("steps"))
            nodes = F.transform("below", lambda node, i: F.struct(node["digest"].alias("digest"), node["below"].alias("below"), way(i).alias("steps")))
            # The outer form: Spark would put a filter on the plain one before it, which builds the nodes twice.
            rows = rows.select("tree", "size", "top", F.inline_outer(nodes))
        rows = rows.withColumnRenamed("below", "item")
    return rows


def dataset_manifest(documents: DataFrame, changed: Column | None = None) -> DataFrame:
    """Each document's ``leaf``, its tree's ``subroot``, the ``root`` of all, and its proof.

    A leaf is the digest of doc_id, source, lang, n_chars and text. Languages order their
    documents by ``doc_id`` (null first; rows that share one in any order that keeps each) and are
    ordered by name (null first). ``steps`` are the digests beside the way from leaf to root,
    and ``proof_sha256`` is their digest. ``changed`` is a text to check in place of the
    document's own: ``folded_root`` is the root that it gives with the proof, and ``verified``
    says whether that is the root. Other columns are ignored; an empty table gives no rows.
    """
    stage = Stage(documents.sparkSession, "manifest")
    leaf = lambda text: digest(*[_field(c) for c in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)])
    own = F.col("text")
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        leaf(own).alias("digest"),
        leaf(own if changed is None else changed).alias("seen"),
    )
    ranked = _ranked(stage.keep(leaves), ["doc_id", "row"], stage)
    levels = _grown(ranked.select("tree", "size", "rank", "digest", F.struct("doc_id", "seen").alias("item")), stage)
    # A language's name orders its tree among the others; "" (none) comes before "=" and what follows it.
    roots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    whole = _grown(_ranked(roots, ["name"], stage).select("tree", "size", "rank", "digest", F.struct("name").alias("item")), stage)
    top = whole[-1].select("tree", F.array().cast(_STEPS).alias("steps"), F.struct(F.col("digest").alias("root")).alias("top"))
    trees = _unfolded(whole, top)
    tops = stage.keep(trees.select(F.col("item")["name"].alias("tree"), "steps", F.struct(F.col("top")["root"].alias("root"), F.col("digest").alias("subroot")).alias("top")))
    rows = _unfolded(levels, tops)
    fold = F.aggregate("steps", F.col("item")["seen"], lambda node, step: digest(step["left"], node, step["right"]))
    proof = digest(F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), ""))
    found = rows.select(
        F.col("item")["doc_id"].alias("doc_id"),
        F.col("digest").alias("leaf"),
        F.col("top")["subroot"].alias("subroot"),
        F.col("top")["root"].alias("root"),
        proof.alias("proof_sha256"),
        fold.alias("folded_root"),
        "steps",
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
