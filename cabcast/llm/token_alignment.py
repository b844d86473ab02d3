"""Align the tokens that two tokenizers make of the same texts.

A is a byte-level vocabulary, B a sentence-piece vocabulary with byte
fallback.  Wherever a token of A and a token of B end at the same byte, a cut
is made and the two tokens are linked.

Most groups between two cuts hold one token of each, with the same bytes.
``same_bytes`` maps every id of A to that id of B, so such groups are counted
by A's id alone, in vectors as long as the vocabulary.  Only the links of
other groups are counted as pairs in a shuffle.

Neither tokenizer joins what stands on both sides of a single space between
two visible characters.  Texts are therefore cut there, and each distinct
piece is encoded once and remembered.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.tables import written

SEAM = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"
#: Pieces that a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Pairs whose counts every task holds; the counts of rarer ones are joined.
FREQUENT = 1 << 18
LINKS = ("row long, doc_id string, n_a long, n_b long, n_groups long, groups_sha256 string, "
         "same binary, same_n binary, pairs binary, pairs_n binary")


def visible_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, built from their files' contents when first used; either has 65,536 ids at most."""

    def __init__(self, a: bytes, b: bytes):
        self.files = a, b

    @cached_property
    def a(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        made = Tokenizer.from_str(self.files[0].decode())
        made.encode_special_tokens = True  # their strings in a text are plain text
        return made

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def a_bytes(self) -> list[bytes]:
        """Each id's bytes; special tokens have none."""
        stands_for, model = visible_bytes(), json.loads(self.files[0])
        special = {t["id"] for t in model["added_tokens"]}
        found = {i: b"" if i in special else bytes(map(stands_for.__getitem__, t)) for t, i in model["model"]["vocab"].items()}
        return [found.get(i, b"") for i in range(max([*found, *special]) + 1)]

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary joins words, so texts can't be cut at spaces")
        return [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else
                b"" if self.b.is_control(i) or self.b.is_unknown(i) else p.replace(SPACE, " ").encode()
                for i, p in enumerate(pieces)]

    @cached_property
    def same_bytes(self) -> np.ndarray:
        """For each id of A the id of B with the same bytes, or -1; of several the largest."""
        ids = {t: i for i, t in enumerate(self.b_bytes) if t}
        return np.array([ids.get(t, -1) for t in self.a_bytes])


class Alignments(dict):
    """Piece of text (with the space before it) -> its ids in A and in B, or None where their bytes aren't the text's."""

    def __init__(self, a: bytes, b: bytes):
        super().__init__()
        self.both = both = Tokenizers(a, b)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (both.a_bytes, both.b_bytes)]
        #: Each id as it is listed inside a group and at the end of its side.
        self.listed = [np.array([[f"{i}{mark}" for i in range(len(sizes))] for mark in marks], object)
                       for sizes, marks in zip(self.sizes, (",|", ",;"))]

    def learn(self, texts: list[list[str]]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        new = list({p for pieces in texts for p in pieces if p not in self})
        a_bytes, b_bytes = self.both.a_bytes.__getitem__, self.both.b_bytes.__getitem__
        found = self.both.a.encode_batch_fast(new, add_special_tokens=False)
        for piece, a, b in zip(new, found, self.both.b.encode([p[1:] for p in new], num_threads=1)):
            ids, text = a.ids, piece.encode()
            same = b"".join(map(a_bytes, ids)) == text == b"".join(map(b_bytes, b))
            self[piece] = (array("H", ids).tobytes(), array("H", b).tobytes()) if same else None

    def aligned(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray, np.ndarray]:
        """Number of groups, digest of their list, ids of A in plain groups, and the pairs linked by the others."""
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        meets = np.searchsorted(end_b, end_a)
        cut_a = end_b[meets] == end_a
        at_a, at_b = np.flatnonzero(cut_a), meets[cut_a]
        cut_b = np.zeros(len(b), bool)
        cut_b[at_b] = True
        # In the list, a token follows those of its own side before it and those of the other side's groups so far.
        listed = np.empty(len(a) + len(b), object)
        listed[np.arange(len(a)) + np.append(0, at_b + 1)[np.cumsum(cut_a) - cut_a]] = self.listed[0][cut_a.astype(int), a]
        listed[np.arange(len(b)) + (at_a + 1)[np.cumsum(cut_b) - cut_b]] = self.listed[1][cut_b.astype(int), b]
        last_a, last_b = a[at_a], b[at_b]
        plain = (np.diff(at_a, prepend=-1) == 1) & (np.diff(at_b, prepend=-1) == 1) & (self.both.same_bytes[last_a] == last_b)
        digest = sha256("".join(listed.tolist())[:-1].encode()).hexdigest()
        return len(at_a), digest, last_a[plain], last_a[~plain] << 32 | last_b[~plain]


@lru_cache(1)
def alignments(a: bytes, b: bytes) -> Alignments:
    """What one task has learned serves the next one in the same process."""
    return Alignments(a, b)


def _counted(values: np.ndarray, dtype: str) -> tuple[bytes, bytes]:
    found, n = np.unique(values, return_counts=True)
    return found.astype(dtype).tobytes(), n.astype("<i4").tobytes()


def link_tokens(docs: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """Every document's groups and how often each pair of its tokens is linked, as a stored table.

    ``docs`` holds (doc_id, text); ``a`` and ``b`` are the contents of the
    tokenizers' files.  B puts a space before a text, so A encodes the text
    with one too.  A null or empty text has no tokens, and neither has one
    that a tokenizer doesn't give back byte for byte.  Repeated documents and
    rows without an id each keep a row of their own.
    """
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = alignments(a, b)
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch[start:start + 256]
                texts = [[" " + p for p in SEAM.split(t)] if t else [] for t in some["text"]]
                known.learn(texts)
                rows = []
                for pieces in texts:
                    parts = [known[p] for p in pieces]
                    if not parts or None in parts:
                        rows.append((0, 0, 0, "", b"", b"", b"", b""))
                        continue
                    a_ids, b_ids = (np.frombuffer(b"".join(ids), np.uint16).astype(int) for ids in zip(*parts))
                    n_groups, digest, same, pairs = known.aligned(a_ids, b_ids)
                    rows.append((len(a_ids), len(b_ids), n_groups, digest, *_counted(same, "<i4"), *_counted(pairs, "<i8")))
                made = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups_sha256", "same", "same_n", "pairs", "pairs_n"])
                made.insert(0, "row", some["row"].to_numpy())
                made.insert(1, "doc_id", some["doc_id"].to_numpy())
                yield made

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").cast("string").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    return written(rows.mapInPandas(link, LINKS), "token-links")


def _flat(batch: pd.DataFrame, name: str, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A binary column's values, their counts and the number of values in each row."""
    return (np.frombuffer(b"".join(batch[name]), dtype), np.frombuffer(b"".join(batch[f"{name}_n"]), "<i4").astype(int),
            np.array([len(v) // np.dtype(dtype).itemsize for v in batch[name]], int))


def pair_counts(links: DataFrame, same_bytes: np.ndarray) -> DataFrame:
    """(pair, a, b, n, best) for every pair of ids linked in ``links``, as a stored table.

    ``n`` counts the links of the whole corpus that hold the pair; ``best``
    tells whether no other pair of the same id of B has more.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector = np.zeros(len(same_bytes))
        for batch in batches:
            ids, n, _ = _flat(batch, "same", "<i4")
            vector += np.bincount(ids, n, len(vector))
            pairs, n, _ = _flat(batch, "pairs", "<i8")
            found, at = np.unique(pairs, return_inverse=True)
            yield pd.DataFrame({"pair": found, "n": np.bincount(at, n, len(found)).astype(int)})
        ids = np.flatnonzero(vector)
        yield pd.DataFrame({"pair": ids << 32 | same_bytes[ids], "n": vector[ids].astype(int)})

    counted = links.select("same", "same_n", "pairs", "pairs_n").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = written(counted.select("pair", F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).cast("int").alias("b"), "n"), "token-pairs")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))  # at most one row for each id of the vocabulary
    return written(pairs.join(F.broadcast(most), "b").select("pair", "a", "b", "n", (F.col("n") == F.col("most")).alias("best")), "token-pairs")


def score_links(links: DataFrame, counts: DataFrame, same_bytes: np.ndarray, frequent: int = FREQUENT) -> DataFrame:
    """Every document of ``links`` with ``n_best``, its links by a best pair, and ``count_sum``, the counts of all its links.

    The counts of plain links and of the ``frequent`` most frequent pairs go to
    every task; a document's rarer pairs are joined with their counts.
    """
    held = counts.orderBy(F.desc("n"), "pair").limit(frequent).select("pair", "n", "best").toPandas().sort_values("pair")
    own = links.sparkSession.sparkContext.broadcast(tuple(held[c].to_numpy() for c in ("pair", "n", "best")))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, n_all, best = own.value
        for batch in batches:
            made, rest = batch[["row"]].assign(n_best=0, count_sum=0), [[] for _ in range(len(batch))]
            for name, dtype in (("same", "<i4"), ("pairs", "<i8")):
                keys, n, sizes = _flat(batch, name, dtype)
                if name == "same":
                    keys = keys.astype(int) << 32 | same_bytes[keys]
                of = np.repeat(np.arange(len(batch)), sizes)
                at = np.minimum(np.searchsorted(pair, keys), len(pair) - 1)
                known = pair[at] == keys if len(pair) else np.zeros(len(keys), bool)
                sums = np.zeros((2, len(batch)), int)
                np.add.at(sums[0], of[known], n[known] * best[at[known]])
                np.add.at(sums[1], of[known], n[known] * n_all[at[known]])
                made["n_best"] += sums[0]
                made["count_sum"] += sums[1]
                for k in np.flatnonzero(~known):
                    rest[of[k]].append({"pair": int(keys[k]), "times": int(n[k])})
            made["rest"] = rest
            yield made

    head = links.select("row", F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "groups_sha256")
    scored = written(links.select("row", "same", "same_n", "pairs", "pairs_n").mapInPandas(
        score, "row long, n_best long, count_sum long, rest array<struct<pair: long, times: long>>"), "scored-links")
    rare = scored.select("row", F.inline("rest")).join(counts, "pair").select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = scored.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return head.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_tokens(docs: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """Group and link statistics of every document of ``docs``, see ``link_tokens`` and ``score_links``."""
    links, same_bytes = link_tokens(docs, a, b), Tokenizers(a, b).same_bytes
    return score_links(links, pair_counts(links, same_bytes), same_bytes)
