"""Connected components of a table of links, joined and aggregated without collecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.staging import Stage


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in a link ``a``, ``b``.

    Each step takes the smallest component among a node's neighbours, then that component's
    own, so a chain's length halves. Minima have a partial step in each task: a node with
    most of the links is no more than one row from each.
    """
    both = stage.keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b"))
    labels = stage.keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        closer = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        own = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        jumped = stage.keep(closer.join(own, "next").select("node", "component", F.least("next", "further").alias("next")))
        changed = jumped.where("component <> next").limit(1).count()
        labels = jumped.select("node", F.col("next").alias("component"))
        if not changed:
            return labels
