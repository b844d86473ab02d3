"""Find passages of a benchmark in documents, small edits included.

If a passage of m characters occurs in a text with at most k edits, the two
share at least m + 1 - q(k + 1) runs of q characters, and these lie within a
narrow band of diagonals (position in the text less position in the passage).
So shared runs are counted in overlapping diagonal bands, only bands that
reach the bound are kept, and there an alignment inside the band decides.
Runs have 10 characters, or as many fewer as a short passage needs for a bound
of at least one.

Texts are compared in lower case, with every run of other characters than
letters and digits as one space.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 10
#: Characters of a text, and of the benchmark, that are looked at together.
WINDOW = 1 << 20
BENCHMARK_PART = 1 << 22
#: Strips that are counted together.
PORTION = 1 << 21
SLOTS = 22
COST = 1 << 32
MATCHES = "doc_id long, item_id long, start long, end long, edits int"


@cache
def _plain() -> np.ndarray:
    """Per character of the basic plane: its lower case, or a space."""
    lower = [(c.lower() if len(c.lower()) == 1 else c) if c.isalnum() else " " for c in map(chr, range(1 << 16))]
    return np.array([ord(c) for c in lower], np.uint32)


def plain(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Comparable characters of a text, and where each stands in it."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(codes < 1 << 16, _plain()[np.minimum(codes, 0xFFFF)], codes)
    kept = codes != 32
    kept[1:] |= codes[:-1] != 32
    at = np.flatnonzero(kept)
    return codes[at], at


def _runs(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of every run of ``q`` characters."""
    hashed = np.zeros(max(0, len(codes) - q + 1), np.uint64)
    for k in range(q):
        hashed *= np.uint64(0x100000001B3)
        hashed += codes[k:k + len(hashed)]
    return hashed * np.uint64(0x9E3779B97F4A7C15)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


class Passages(NamedTuple):
    """Benchmark passages with an index of their runs of ``q`` characters.

    A passage's diagonals are dealt into strips as wide as its budget and one.
    Where it repeats a run at steps no wider than that, the places form one
    stretch, because they touch every strip between its ends.  So a run has few
    stretches in a passage, however often it is repeated.
    """

    q: int
    ids: list[int]
    codes: list[np.ndarray]
    budgets: np.ndarray  # edits allowed
    bounds: np.ndarray  # runs that must be shared
    hashes: np.ndarray  # distinct runs, sorted
    starts: np.ndarray  # per distinct run: where its stretches begin, and the end
    strips: np.ndarray  # per distinct run: how many strips they touch at most
    owner: np.ndarray  # per stretch: passage
    first: np.ndarray  # per stretch: first and last position in the passage
    last: np.ndarray
    maybe: np.ndarray  # by leading bits: whether a run can be among them

    @classmethod
    def of(cls, items: list[tuple[int, str]], edits: float, shortest: int) -> list[Passages]:
        """The passages of at least ``shortest`` comparable characters, by the length of run that they need."""
        groups = defaultdict(list)
        for item, text in items:
            codes = plain(text)[0]
            codes = codes[int(len(codes) and codes[0] == 32):]
            codes = codes[:len(codes) - int(len(codes) and codes[-1] == 32)]
            if len(codes) >= max(shortest, 1):
                groups[min(Q, len(codes) // (int(edits * len(codes)) + 1))].append((item, codes))
        return [cls._indexed(q, made, edits) for q, made in sorted(groups.items())]

    @classmethod
    def _indexed(cls, q: int, made: list[tuple[int, np.ndarray]], edits: float) -> Passages:
        lengths = np.array([len(c) for _, c in made], int)
        budgets = (edits * lengths).astype(int)
        runs = [_runs(c, q) for _, c in made]
        sizes = [len(r) for r in runs]
        every, owner = np.concatenate(runs), np.repeat(np.arange(len(runs)), sizes)
        place = np.concatenate([np.arange(s) for s in sizes])
        order = np.lexsort((place, owner, every))
        every, owner, place = every[order], owner[order], place[order]
        opens = np.ones(len(every), bool)
        opens[1:] = (every[1:] != every[:-1]) | (owner[1:] != owner[:-1]) | (place[1:] - place[:-1] > budgets[owner[1:]] + 1)
        at = np.flatnonzero(opens)
        owner, first, last = owner[at], place[at], place[np.append(at[1:], len(every)) - 1]
        hashes, starts = np.unique(every[at], return_index=True)
        maybe = np.zeros(1 << SLOTS, bool)
        maybe[hashes >> np.uint64(64 - SLOTS)] = True
        strips = np.add.reduceat((last - first) // (budgets[owner] + 1) + 2, starts)
        return cls(q, [i for i, _ in made], [c for _, c in made], budgets, lengths + 1 - q * (budgets + 1),
                   hashes, np.append(starts, len(at)), strips, owner, first, last, maybe)

    def _strips(self, at: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Passage and strip, as one number, wherever a run at ``at`` is the distinct run ``found``."""
        counts = self.starts[found + 1] - self.starts[found]
        of = np.repeat(np.arange(len(at)), counts)
        stretch = self.starts[found][of] + np.arange(len(of)) - (np.cumsum(counts) - counts)[of]
        owner = self.owner[stretch]
        width = self.budgets[owner] + 1
        low, high = (at[of] - self.last[stretch]) // width, (at[of] - self.first[stretch]) // width
        touched = high - low + 1
        within = np.arange(touched.sum()) - np.repeat(np.cumsum(touched) - touched, touched)
        return np.repeat(owner * (1 << 40) + low + (1 << 38), touched) + within

    def regions(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """(passage, first diagonal) of the bands that share enough runs with the passage."""
        runs = _runs(codes, self.q)
        at = np.flatnonzero(self.maybe[runs >> np.uint64(64 - SLOTS)])
        found = np.minimum(np.searchsorted(self.hashes, runs[at]), len(self.hashes) - 1)
        same = self.hashes[found] == runs[at]
        at, found = at[same], found[same]
        touched = np.cumsum(self.strips[found])
        if not len(at) or touched[-1] < self.bounds.min():
            return []
        keys, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for some in np.split(np.arange(len(at)), np.searchsorted(touched, np.arange(PORTION, touched[-1], PORTION))):
            more, counts = np.unique(self._strips(at[some], found[some]), return_counts=True)
            keys, shared = _summed(np.concatenate([keys, more]), np.concatenate([shared, counts])) if len(keys) else (more, counts)
        bands, shared = _summed(np.concatenate([keys, keys - 1]), np.concatenate([shared, shared]))  # each band covers two strips
        owner = bands >> 40
        enough = shared >= self.bounds[owner]
        owner, band = owner[enough], (bands[enough] & ((1 << 40) - 1)) - (1 << 38)
        return [(int(o), int(b) * (int(self.budgets[o]) + 1)) for o, b in zip(owner, band)]

    def align(self, codes: np.ndarray, passage: int, diagonal: int) -> tuple[int, int, int] | None:
        """(edits, start, end) of the best alignment inside the band, if it keeps to the budget."""
        wanted, budget = self.codes[passage], int(self.budgets[passage])
        first, width = diagonal - budget, 4 * budget + 2
        text = np.zeros(width + len(wanted), np.uint32)
        low, high = max(0, first), min(len(codes), first + len(text))
        text[low - first:high - first] = codes[low:high]
        exact = text.tobytes().find(wanted.tobytes())
        if exact >= 0 and exact % 4 == 0:
            return 0, first + exact // 4, first + exact // 4 + len(wanted)
        step = np.arange(width) * COST
        best = np.arange(width)  # cost and, below it, where the alignment starts
        skipped = np.full(width, len(text) * COST)
        for i in range(len(wanted)):
            np.add(best[1:], COST, out=skipped[:-1])
            best += (text[i:i + width] != wanted[i]) * COST
            np.minimum(best, skipped, out=best)
            best -= step
            np.minimum.accumulate(best, out=best)
            best += step
            if i % 16 == 15 and best.min() >= (budget + 1) * COST:
                return None
        end = int(best.argmin())
        edits, start = divmod(int(best[end]), COST)
        if edits > budget:
            return None
        return edits, max(0, first + start), min(len(codes), first + end + len(wanted))

    def _apart(self, codes: np.ndarray, start: int, end: int) -> bool:
        """Whether a place begins and ends with a word; one shorter than ``Q`` characters says nothing inside a word."""
        return end - start >= Q or bool((start == 0 or codes[start - 1] == 32) and (end == len(codes) or codes[end] == 32))

    def search(self, text: str) -> set[tuple[int, int, int, int]]:
        """(item, start, end, edits) of every passage in a text, the best place where places overlap."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        overlap = 2 * max(map(len, self.codes), default=0)
        for offset in range(0, max(1, len(text)), WINDOW):
            codes, at = plain(text[offset:offset + WINDOW + 8 * overlap])
            for passage, diagonal in self.regions(codes):
                if match := self.align(codes, passage, diagonal):
                    edits, start, end = match
                    if end > start and self._apart(codes, start, end):
                        found.setdefault(passage, []).append((edits, offset + int(at[start]), offset + int(at[end - 1]) + 1))
        kept = set()
        for passage, places in found.items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(set(places)):
                next_one = bisect_left(taken, (start, end))
                if (not next_one or taken[next_one - 1][1] <= start) and (next_one == len(taken) or taken[next_one][0] >= end):
                    insort(taken, (start, end))
                    kept.add((self.ids[passage], start, end, edits))
        return kept


def _parts(benchmark: DataFrame, edits: float, shortest: int) -> Iterator[list[Passages]]:
    """The benchmark's passages in parts of bounded size, which don't depend on the order of its rows."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BENCHMARK_PART
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct()
        yield Passages.of(sorted(((r["item_id"], r["text"]) for r in own.collect()), key=str), edits, shortest)


def _search(text: str, groups: list[Passages]) -> set[tuple[int, int, int, int]]:
    return set().union(*(g.search(text) for g in groups))


def find_passages(docs: DataFrame, benchmark: DataFrame, edits: float = 0.08, shortest: int = 1) -> DataFrame:
    """(doc_id, item_id, start, end, edits): where a text of ``docs`` holds a text of ``benchmark``.

    ``edits`` is the allowed share of changed characters.  Every benchmark text
    with a letter or digit is searched, unless ``shortest`` asks for more
    comparable characters.  Places of fewer than 10 characters count only as
    whole words.  The benchmark is sent to the tasks in parts of bounded size,
    each in a pass of its own.  Null and empty texts hold nothing; repeated
    rows are each searched.
    """
    def matches(passages: list[Passages]) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(d, *m) for d, t in zip(batch["doc_id"], batch["text"]) for m in sorted(_search(t, passages), key=str)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        return docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(search, MATCHES)

    return reduce(DataFrame.unionByName, map(matches, _parts(benchmark, edits, shortest)))


def _holds(text: Column, passages: list[Passages]) -> Column:
    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(t and _search(t, passages)) for t in texts], dtype=bool)

    return holds(text)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, edits: float = 0.08, shortest: int = 40) -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark`` (see ``find_passages``).

    A passage of fewer than ``shortest`` comparable characters, such as a name
    or a year, is no sign that a document copied the benchmark, so it rejects none.

    Each row is judged by its own text, so nothing is shuffled, and rows with
    a null or repeated doc_id are judged like any other.
    """
    for passages in _parts(benchmark, edits, shortest):
        docs = docs.where(~_holds(F.col("text"), passages))
    return docs
