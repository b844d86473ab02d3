"""Keep one of each group of near-equal documents, with circulant MinHash.

MinHash usually takes one permutation for every value of a signature.  Here two
do: the first scatters the shingles over all 64-bit numbers, and the second,
shifted around their circle a step further each time, gives value after value.

Documents that agree in a band of values are compared by their signatures, and
those that stay by their whole shingle sets, so every link is exact.
"""

from __future__ import annotations

from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.groups import classes

BANDS, BAND = 30, 4
HASHES = BANDS * BAND
#: Chance of dropping a pair at the threshold by its signatures.
TOLERANCE = 1e-8
REMEMBERED = 500_000
SHIFTS = (np.arange(HASHES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]
SCATTER, SPREAD, WORD = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0xD6E8FEB86659FD93)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``words`` words; a shorter text is one run.

    Only A-Z are lower-cased, and only ASCII white space parts words.
    """
    found = text.encode("utf-8", "replace").lower().split()
    values = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    runs = values[:max(1, len(values) - words + 1)].copy()
    for k in range(1, min(words, len(values))):
        runs *= WORD
        runs += values[k:k + len(runs)]
    return np.unique(runs)


def permuted(numbers: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A permutation of the 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * factor
    return numbers ^ (numbers >> np.uint64(32))


def signature(found: np.ndarray) -> np.ndarray:
    """The low 16 bits of each MinHash value."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    scattered = permuted(found, SCATTER)
    for start in range(0, len(found), 512):
        shifted = scattered[start:start + 512] + SHIFTS
        np.minimum(least, permuted(shifted, SPREAD).min(axis=1), out=least)
    return least.astype("<u2")


def _sets(words: int):
    """A task's function from a text to its runs, or None if it has no words."""
    def maker():
        hashes = _WordHashes()

        def set_of(text: str | None) -> np.ndarray | None:
            found = shingles(text or "", words, hashes)
            return found if len(found) else None

        return set_of

    return maker


def least_agreement(threshold: float) -> dict[int, int]:
    """After half and after all values: how many agree in all but ``TOLERANCE`` of the pairs at the threshold."""
    def below(m: int, n: int) -> float:
        return sum(comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(m))

    return {n: max(m for m in range(n + 1) if below(m, n) <= TOLERANCE) for n in (HASHES // 2, HASHES)}


def near_duplicates(docs: DataFrame, words: int = 4, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``words``-word runs have at least
    ``threshold`` of their union in common.  Those that links connect share a
    component, named by its smallest doc_id, and the document with that id is
    kept.  A null text or one without words has no runs and no links.  Rows are
    told apart by themselves, so different texts with the same doc_id are
    different documents.  A row without a doc_id takes part; only where no
    member has one, the component has no name, and such rows are all kept.
    """
    placed = classes(docs, _sets(words), signature, BANDS, least_agreement(threshold), HASHES, threshold)
    name = F.col("head.doc_id")
    return placed.select(
        "doc_id", F.col("size").alias("n_shingles"), name.alias("component_id"), F.coalesce(F.col("doc_id") == name, name.isNull()).alias("kept"))
