"""Approximate nearest neighbours by multiprobe hashing on random projections.

A vector's bucket is given by a few projections on random normal directions,
each cut into intervals of equal width.  For a query, buckets are visited in
the order in which they are likely to hold a neighbour: the projections of a
query's neighbours spread normally around a point between the query's own
projection and the middle, and a sample shows where and how widely.  Visiting
stops when the buckets seen should hold the wanted share of neighbours.  What
the tables find is merged, and every score is computed on the vectors
themselves.

Buckets that lie side by side are stored in blocks of bounded size.  A query
travels to the blocks that it visits, not to every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.tables import written

#: Projections of a table, and the outermost interval on either side; so a table has at most 5**5 buckets.
PROJECTIONS, OUTER = 5, 2
DIGITS = 2 * OUTER + 1
BUCKETS = DIGITS**PROJECTIONS
EDGES = np.arange(-OUTER, OUTER + 2, dtype=float)
EDGES[0], EDGES[-1] = -np.inf, np.inf
BLOCK_ROWS = 8192


class Hashing(NamedTuple):
    """Projections of all tables, and how neighbours' projections follow a query's."""

    directions: np.ndarray  # dimensions x (tables * PROJECTIONS), in interval widths
    offsets: np.ndarray
    pull: float  # a neighbour's expected projection, as a part of the query's
    spread: float  # its standard deviation, in interval widths

    def projected(self, vectors: np.ndarray) -> np.ndarray:
        """rows x tables x PROJECTIONS"""
        return (vectors @ self.directions).reshape(len(vectors), -1, PROJECTIONS)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """rows x tables"""
        digits = np.clip(np.floor(self.projected(vectors) + self.offsets), -OUTER, OUTER).astype(int) + OUTER
        return digits @ DIGITS ** np.arange(PROJECTIONS)

    def chances(self, queries: np.ndarray) -> np.ndarray:
        """rows x tables x BUCKETS: how likely a neighbour lies in each bucket."""
        ends = (EDGES - self.offsets[None, :, :, None] - self.pull * self.projected(queries)[..., None]) / self.spread
        below = np.vectorize(erf)(ends / sqrt(2)) / 2
        by_digit = np.diff(below, axis=-1)
        chance = by_digit[:, :, 0]
        for k in range(1, PROJECTIONS):
            chance = (by_digit[:, :, k, :, None] * chance[:, :, None, :]).reshape(*chance.shape[:2], -1)
        return chance


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(sample: np.ndarray, rows: int, wanted: int, tables: int, seed: int = 11) -> Hashing:
    """Draw the projections and learn from a sample of ``rows`` vectors how neighbours' projections lie."""
    rng = np.random.default_rng(seed)
    width = 1.1 * np.sqrt((sample**2).sum(1).mean())
    directions = rng.normal(0, 1, (sample.shape[1], tables * PROJECTIONS)) / width
    offsets = rng.uniform(0, 1, (tables, PROJECTIONS))
    some = sample[:256]
    scores = some @ sample.T
    scores[np.arange(len(some)), np.arange(len(some))] = -np.inf
    near = min(max(1, round(wanted * len(sample) / rows)), len(sample) - 1)
    if near < 1:
        return Hashing(directions, offsets, 1.0, 1.0)
    found = np.argpartition(-scores, near - 1, axis=1)[:, :near]
    own, theirs = (some @ directions)[:, None, :], (sample @ directions)[found]
    pull = float((own * theirs).sum() / max(1e-12, (own**2).sum() * near))
    return Hashing(directions, offsets, pull, max(0.02, float(np.sqrt(((theirs - pull * own) ** 2).mean()))))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in vectors])


def _best(queries: pd.DataFrame, block: pd.DataFrame, wanted: int) -> pd.DataFrame:
    """The nearest rows of one block that lie in buckets the query visits, at most ``wanted`` for each."""
    ids, vectors = block["id"].to_numpy(), _matrix(block["vector"])
    asked, own = _matrix(queries["vector"]), queries["id"].to_numpy()
    visited = np.zeros((len(queries), BUCKETS), bool)
    for i, buckets in enumerate(queries["buckets"]):
        visited[i, buckets] = True
    scores = asked @ vectors.T
    scores[~visited[:, block["bucket"].to_numpy()] | (own[:, None] == ids)] = -np.inf
    kept = min(wanted, len(ids))
    least = -np.partition(-scores, kept - 1, axis=1)[:, kept - 1]
    slack = 1e-9 * np.abs(asked).sum(1) * np.abs(vectors).max()
    q, r = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
    exact = np.zeros(len(q))  # summed in one order, so that equal vectors have equal scores
    for d in range(vectors.shape[1]):
        exact += asked[q, d] * vectors[r, d]
    order = np.lexsort((ids[r], -exact, q))
    q, r, exact = q[order], r[order], exact[order]
    top = np.arange(len(q)) - np.searchsorted(q, q) < wanted
    return pd.DataFrame({"query_id": own[q[top]], "vec_id": ids[r[top]], "score": exact[top]})


def _searched(wanted: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by block, each block's vectors before the queries that visit it."""
        at, held, block = None, [], None
        for batch in batches:
            for group, rows in batch.groupby("block", sort=True):
                if group != at:
                    at, held, block = group, [], None
                stored = rows[rows["bucket"] >= 0]
                if len(stored):
                    held.append(stored)
                asking = rows[rows["bucket"] < 0]
                if len(asking) and held:
                    block = pd.concat(held) if block is None else block
                    for start in range(0, len(asking), 512):
                        yield _best(asking[start:start + 512], block, wanted)

    return search


def nearest(
    vectors: DataFrame, is_query: Column, wanted: int = 20, tables: int = 2, share: float = 0.97, sampled: int = 4096,
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``wanted`` nearest other rows by inner product.

    ``vectors`` holds (id, vector); ``is_query`` chooses the queries by id.
    ``share`` is the part of true neighbours to aim for.  The projections are
    fitted on at most ``sampled`` rows; every row is indexed.  Ties go to the
    smaller id.  Vectors that aren't ``usable``, or whose length isn't the most
    common one, take no part.
    """
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    good = vectors.where(usable(F.col("vector"))).select(F.col("id").cast("long").alias("id"), "vector")
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("vector") == sizes["size"])
    sample = good.orderBy(F.xxhash64("id"), "id").limit(sampled).toPandas()
    hashing = fit(_matrix(sample["vector"]), sizes["count"], wanted, tables)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for table, buckets in enumerate(hashing.buckets(_matrix(batch["vector"])).T):
                    yield batch.assign(table=table, bucket=buckets)

    indexed = written(good.mapInPandas(index, "id long, vector array<float>, table int, bucket int"), "vector-index")
    # at most tables x BUCKETS counts
    counts = np.zeros((tables, BUCKETS), np.int64)
    for row in indexed.groupBy("table", "bucket").count().collect():
        counts[row["table"], row["bucket"]] = row["count"]
    blocks = np.maximum(1, -(-counts // BLOCK_ROWS))  # a full bucket has blocks of its own
    filled = np.cumsum(np.where(blocks > 1, 0, counts), axis=1) // BLOCK_ROWS
    alone = filled.max(axis=1, keepdims=True) + 1 + np.cumsum(np.where(blocks > 1, blocks, 0), axis=1) - blocks
    first = np.where(blocks > 1, alone, filled)
    places = spark.createDataFrame(
        [(int(t), int(b), int(t) + tables * int(first[t, b]), int(blocks[t, b])) for t, b in zip(*np.nonzero(counts))],
        "table int, bucket int, first int, blocks int")
    stored = indexed.join(F.broadcast(places), ["table", "bucket"]).select(
        (F.col("first") + tables * F.pmod(F.xxhash64("id"), F.col("blocks"))).cast("int").alias("block"),
        "bucket", "id", "vector", F.lit(None).cast("array<int>").alias("buckets"))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enough = 1 - (1 - share) ** (1 / tables)
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch[start:start + 256]
                out = []
                chances = hashing.chances(_matrix(some["vector"]))
                for i, (id_, vector) in enumerate(zip(some["id"], some["vector"])):
                    for t in range(tables):
                        order = np.argsort(-chances[i, t], kind="stable")
                        short = (np.cumsum(chances[i, t, order]) < enough) | (np.cumsum(counts[t, order]) <= wanted)
                        order = order[:short.sum() + 1]
                        order = order[counts[t, order] > 0]
                        for block in np.unique(np.concatenate(
                                [t + tables * (first[t, order] + k) for k in range(int(blocks[t, order].max(initial=0)))] or [[]])):
                            mine = order[(first[t, order] <= block // tables) & (block // tables < first[t, order] + blocks[t, order])]
                            if len(mine):
                                out.append((int(block), -1, id_, vector, mine.astype(np.int32)))
                yield pd.DataFrame(out, columns=["block", "bucket", "id", "vector", "buckets"])

    queries = good.where(is_query).mapInPandas(
        visit, "block int, bucket int, id long, vector array<float>, buckets array<int>")
    found = (
        stored.unionByName(queries).repartition("block").sortWithinPartitions("block", F.desc("bucket"))
        .mapInPandas(_searched(wanted), result).distinct()
    )
    return found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)")).where(
        F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
