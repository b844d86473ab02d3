"""Place rows into shards by a weighted hash tree of regions, racks and shards.

A row descends the tree.  At each level every child draws a hash value for the
row's key, stretched by the child's weight, and the smallest draw wins, so a
child receives rows in proportion to its weight.  Draws of different children
are independent: changing one child's weight moves rows only into or out of
that child, and leaves the placement inside every other subtree as it was.

Everything is a column expression.  Only the numbering of rows inside a shard
shuffles, and it shuffles narrow rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: region name -> rack name -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Rows of one shard are numbered in this many independent parts.
SLOT_PARTS = 1024


def even_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> dict:
    """A tree of equally weighted shards, numbered from 0."""
    return {
        f"region{r}": {
            f"rack{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)
        }
        for r in range(regions)
    }


def with_shard(tree: Tree, weight: float = 1.0) -> dict:
    """The tree with one more shard, numbered next, in a region of its own.

    No existing weight changes, so the only rows that move are those the new
    shard wins.
    """
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region-of-{shard}": {"rack0": {shard: weight}}}


def _draw(key: Column, node: str, weight: float) -> Column:
    """An exponential draw with rate ``weight`` from the hash of (key, node)."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(weight)


def _winner(key: Column, path: str, children: Mapping, weights: Mapping) -> Column:
    """Name of the child with the smallest draw."""
    names = [c for c in children if weights[c] > 0]
    if len(names) == 1:
        return F.lit(names[0])
    return F.array_min(F.array(*[
        F.struct(_draw(key, f"{path}/{c}", weights[c]).alias("draw"), F.lit(c).alias("child")) for c in names
    ]))["child"]


def _weight(node) -> float:
    return sum(_weight(c) for c in node.values()) if isinstance(node, Mapping) else float(node)


def _descend(key: Column, path: str, node: Mapping) -> Column:
    weights = {c: _weight(v) for c, v in node.items()}
    chosen = _winner(key, path, node, weights)
    if not isinstance(next(iter(node.values())), Mapping):
        return chosen.cast("int")
    shard = F.lit(None).cast("int")
    for child, below in node.items():
        if weights[child] > 0:
            shard = F.when(chosen == F.lit(child), _descend(key, f"{path}/{child}", below)).otherwise(shard)
    return shard


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard number of a row with this key.  Null keys share one shard."""
    if _weight(tree) <= 0:
        raise ValueError("the tree needs a shard with a positive weight")
    return _descend(key, "", tree)


def with_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Each shard is numbered in ``SLOT_PARTS`` parts, chosen by the hash of the
    order columns.  A part starts where the parts before it end; those starts
    are at most shards x parts rows, so they are broadcast.
    """
    part = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(SLOT_PARTS)).cast("int")
    split = rows.withColumn("_part", part)
    before = Window.partitionBy("_shard").orderBy("_in_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        split.groupBy(F.col(shard).alias("_shard"), F.col("_part").alias("_in_part")).count()
        .withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order)) - 1
    return (
        split.withColumn("_row", within)
        .join(F.broadcast(starts), (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_in_part")))
        .withColumn(slot, F.col("_start") + F.col("_row"))
        .drop("_part", "_row", "_shard", "_in_part", "_start")
    )


def place_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """One row per document: its shard, its slot there, and its shard in a tree with one more shard.

    A null text has no bytes; repeated ids share a shard and get slots of
    their own.  Columns beyond doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, with_shard(tree)).alias("grown_shard"),
    )
    numbered = with_slots(placed, "shard", ["doc_id"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
