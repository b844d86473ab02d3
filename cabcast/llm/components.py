"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.tables import mark, written


def labels_within(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For a graph that fits in one task: the smallest node of each node's component."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _smallest(pairs: DataFrame) -> DataFrame:
    """(node, other, least): each node's neighbours with the smallest of them and the node.

    The minimum is combined before the shuffle, and the join may split a node
    with very many neighbours.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least.withColumn("least", F.least("node", "least")), "node")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: hang a node's larger
    neighbours on its smallest one, then its smaller neighbours.  Edges never
    grow in number, and every step is a table in the shared folder that replaces
    the one before.
    """
    start = mark()
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    now = written(edges.where("a <> b").select(high, low).distinct(), "component-edges", since=start)
    state = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return now.select("node", F.col("other").alias("component")).unionByName(
                now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        state = found
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _smallest(large)
        hung = small.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        now = written(hung.unionByName(small.select("node", F.col("least").alias("other"))).distinct(), "component-edges", since=start)
