"""Join documents whose word n-grams overlap, with Bayesian pruning of candidates.

1. Every text becomes its set of five-word shingles and ``HASHES`` MinHash
   values.  Texts with equal sets are copies; one of them stands for all.
2. Texts that agree in a band of values are candidates.  Their values are
   compared a few at a time, and a pair is dropped as soon as the posterior
   probability that its similarity reaches the threshold falls below a
   tolerance.
3. The surviving pairs form small clusters.  Inside a cluster the shingle sets
   themselves are compared, so every reported link is exact.

A large group of near copies is compared block by block.  Tasks return counts
of links and a spanning tree, never the pairs, whose number would grow with
the square of the group.
"""

from __future__ import annotations

from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.groups import classes

WORDS = 5
BANDS, BAND = 24, 4
HASHES = BANDS * BAND
STEP = 16
REMEMBERED = 1_000_000
MULTIPLIERS, ADDENDS = np.random.default_rng(5).integers(1, 1 << 62, (2, HASHES, 1)).astype(np.uint64) * 2 + 1


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


def shingles(text: str, hashes: dict[str, int]) -> np.ndarray:
    """Sorted hashes of a text's distinct five-word runs, in lower case; a shorter text is one run."""
    found = text.lower().split()
    words = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    runs = words[:max(1, len(words) - WORDS + 1)].copy()
    for k in range(1, min(WORDS, len(words))):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += words[k:k + len(runs)]
    return np.unique(runs)


def signature(found: np.ndarray) -> np.ndarray:
    """The low 16 bits of each MinHash value."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(found), 4096):
        hashed = found[start:start + 4096] * MULTIPLIERS + ADDENDS
        np.minimum(least, (hashed >> np.uint64(16)).min(axis=1), out=least)
    return least.astype("<u2")


def _sets():
    """A task's function from a text to its shingles, or None if it is null."""
    hashes = _WordHashes()
    return lambda text: None if text is None else shingles(text, hashes)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """Per number of compared values: how many must match for the pair to stay.

    With a uniform prior, the similarity after m matches in n is Beta(m + 1,
    n - m + 1); its upper tail is a binomial sum.
    """
    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return {n: next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(STEP, HASHES + 1, STEP)}


def _classes(docs: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    return classes(docs.where("doc_id is not null"), _sets, signature, BANDS, least_matches(threshold, tolerance), HASHES, threshold)


def join_near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-7) -> DataFrame:
    """(doc_id, class_id, links) for every row of ``docs`` (doc_id, text).

    ``links`` counts the other documents whose similarity is at least
    ``threshold``.  Documents that links connect share a class, named by its
    smallest doc_id.  Texts without words are copies of one another; a null
    text is in a class of its own.  ``tolerance`` is applied at every step of the
    pruning, before the exact comparison, so a large one loses links.  Rows with the same doc_id and text count
    as copies; different texts with the same doc_id are different documents.
    A row without a doc_id can't be named, so it has no class and no links.
    """
    unnamed = docs.where("doc_id is null").select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return _classes(docs, threshold, tolerance).select("doc_id", F.col("head.doc_id").alias("class_id"), "links").unionByName(unnamed)


def one_of_each(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-7) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest doc_id, once.

    Rows without a doc_id have no class and all stay.
    """
    mark = "_" * (1 + max(map(len, docs.columns)))  # no column has this name
    heads = _classes(docs, threshold, tolerance).where("doc_id = head.doc_id and hash = head.hash").select(
        "doc_id", F.col("hash").alias(mark)).distinct()
    named = docs.withColumn(mark, F.xxhash64(F.col("text").cast("string"))).join(heads, ["doc_id", mark], "left_semi").dropDuplicates(["doc_id", mark])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
