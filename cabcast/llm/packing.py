"""Pack tokenised documents into full windows that keep each source's share.

Every source is a queue of documents.  In each round a source earns tokens in
proportion to its target share, and it serves the next chunk of its queue as
soon as what it has earned covers the chunk; what is left is carried into the
next round (deficit round-robin).  The served chunks, one after the other, are
cut into windows of equal length, so only the last window is short.

A chunk's round follows from its position in its queue alone: it is the first
round in which the source's earnings reach the chunk's end.  So no task has to
walk the queues in order, and deficits carry over partitions as they do over
windows.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cabcast.llm.tables import written

#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: A space between other white space.
SPACE_RUN = re.compile(r" (?<=\s )\s")
#: Words that a task remembers before it starts afresh.
REMEMBERED = 400_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, source string")


class WordTokens(dict):
    """Token ids of a word with the space before it, as bytes of unsigned 16-bit numbers.

    ``ranks`` are the lines of a byte-pair vocabulary: base64 token, id.  The
    tokenizer never joins what stands on both sides of a space that a word
    follows, so a text's ids are those of its words, one after the other.  It
    does join white space on both sides of a space, such as no-break spaces;
    a text with such a run is encoded as a whole.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        super().__init__()
        ids = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        if len(ids) >= 1 << 16:
            raise ValueError("the vocabulary has more tokens than 16 bits can number")
        self.encoding = tiktoken.Encoding(
            "words", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={END_OF_TEXT: len(ids)})

    def encoded(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u2").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.encoded(" " + word)
        return value

    def text(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not first or "" in words or END_OF_TEXT in text or SPACE_RUN.search(text):
            return self.encoded(text)
        return self.encoded(first) + b"".join(map(self.__getitem__, words))


def tokenised(docs: DataFrame, ranks: bytes, closing: int) -> DataFrame:
    """(row, doc_id, source, tokens, ids) for every document, its ids followed by ``closing``."""
    end = np.array([closing], "<u2").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokens(ranks)
        for batch in batches:
            ids = [words.text(t or "") + end for t in batch["text"]]
            yield pd.DataFrame({
                "row": batch["row"], "doc_id": batch["doc_id"], "source": batch["source"],
                "tokens": [len(i) // 2 for i in ids], "ids": ids})

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    return rows.mapInPandas(encode, "row long, doc_id long, source string, tokens long, ids binary")


def _before(value: str, order: WindowSpec) -> Column:
    """Sum of ``value`` over the rows that come earlier."""
    return F.coalesce(F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def serving_order(
    rows: DataFrame, window: int, quantum: int, mixture: Mapping[str, float] | None = None,
) -> DataFrame:
    """(row, start, length, at): every document's chunks and where each stands among all served tokens.

    ``rows`` holds (row, source, tokens).  ``mixture`` gives target weights by
    source; by default each source's share is its share of all tokens, so all
    queues end together.
    """
    part = F.shiftright("row", 33)  # rows that one task has numbered
    parts = written(rows.groupBy("source", part.alias("part")).agg(F.sum("tokens").alias("held")), "queue-parts")
    sources = parts.groupBy("source").agg(F.sum("held").alias("weight"))
    if mixture is not None:
        weights = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        sources = sources.select("source", F.coalesce(weights[F.col("source")], F.lit(0.0)).alias("weight"))
        # a source without a weight is served as slowly as the slowest
        least = min((w for w in mixture.values() if w > 0), default=1.0)
        sources = sources.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(least))
    total = sources.agg(F.sum("weight")).first()[0]
    starts = (
        parts.withColumn("part_start", _before("held", Window.partitionBy("source").orderBy("part")))
        .join(sources.select("source", (F.col("weight") * window / F.lit(total)).alias("earned")), "source")
        .drop("held"))
    chunks = (
        rows.select("row", "source", "tokens", part.alias("part"))
        .withColumn("row_start", _before("tokens", Window.partitionBy("source", "part").orderBy("row")))
        .join(starts, ["source", "part"])
        .select("row", "source", "tokens", "earned", (F.col("part_start") + F.col("row_start")).alias("from"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(quantum).cast("long"))).alias("start"))
        .withColumn("length", F.least(F.lit(quantum).cast("long"), F.col("tokens") - F.col("start")))
        .withColumn("from", F.col("from") + F.col("start"))
        .withColumn("round", F.ceil((F.col("from") + F.col("length")) / F.col("earned")))
        .select("row", "source", "from", "start", "length", "round")
    )
    rounds = chunks.groupBy("round").agg(F.sum("length").alias("served")).withColumn("era", F.shiftright("round", 10))
    eras = rounds.groupBy("era").agg(F.sum("served").alias("served")).select(
        "era", _before("served", Window.orderBy("era")).alias("era_start"))
    opened = rounds.join(eras, "era").select("round", (F.col("era_start") + _before(
        "served", Window.partitionBy("era").orderBy("round"))).alias("round_start"))
    return chunks.withColumn("in_round", _before("length", Window.partitionBy("round").orderBy("source", "from"))).join(opened, "round").select(
        "row", "start", "length", (F.col("round_start") + F.col("in_round")).alias("at"))


def _pieces(window: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, source, tokens, ids, chunks in zip(
                    batch["doc_id"], batch["source"], batch["tokens"], batch["ids"], batch["chunks"]):
                wide = np.frombuffer(ids, "<u2").astype("<u4")
                runs: list[list[int]] = []
                for start, length, at in sorted((c["start"], c["length"], c["at"]) for c in chunks):
                    if runs and runs[-1][2] + runs[-1][1] == at:
                        runs[-1][1] += length
                    else:
                        runs.append([start, length, at])
                for start, length, at in runs:
                    while length:
                        taken = min(length, window - at % window)
                        out.append((doc, start, taken, crc32(wide[start:start + taken]), tokens, at // window, at % window, source))
                        start, length, at = start + taken, length - taken, at + taken
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])

    return cut


def pack(
    docs: DataFrame, ranks: bytes, window: int = 2048, closing: int = 1, quantum: int | None = None,
    mixture: Mapping[str, float] | None = None,
) -> DataFrame:
    """One row per piece of a document: where it begins in its document and in which window it lies.

    Sources take turns with chunks of ``quantum`` tokens, an eighth of a window
    by default, and ``mixture`` gives their weights; a source without a positive
    one gets the smallest of the others.
    Every token lies in exactly one piece.  A null text is empty and takes its
    closing token only; a null source is a queue of its own; repeated rows are
    packed as often as they occur.
    """
    rows = written(tokenised(docs, ranks, closing), "packing-tokens", "zstd")
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], PIECES)
    placed = serving_order(rows.select("row", "source", "tokens"), window, quantum or max(1, window // 8), mixture)
    chunks = placed.groupBy("row").agg(F.collect_list(F.struct("start", "length", "at")).alias("chunks"))
    joined = rows.join(chunks, "row").select("doc_id", "source", "tokens", "ids", "chunks")
    return joined.mapInPandas(_pieces(window), PIECES)
