"""Score texts for quality with a factorisation machine.

The inputs of a text are its hashed words, statistics of its structure, and
its metadata.  Besides a weight, every input has a short vector, and each pair
of inputs adds the product of their vectors' inner product and their values.
The sum over all pairs equals half of (square of the sum less sum of the
squares), so scoring takes time in proportion to the inputs, not their pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.labelled import Adam, labelled_sample, probability

BUCKETS = 1 << 16
REMEMBERED = 1_000_000
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[]_{|}~"
#: Names of the structure inputs, in the order in which ``structure`` gives them.
STRUCTURE = [
    "upper", "lower", "digits", "spaces", "other bytes", *PUNCTUATION,
    "word length", "distinct words", "line length", "repeated lines", "length", "declared length",
]
CLASSES = np.zeros((256, 5 + len(PUNCTUATION)))
CLASSES[65:91, 0] = CLASSES[97:123, 1] = CLASSES[48:58, 2] = 1
CLASSES[[9, 10, 13, 32], 3] = 1
CLASSES[128:, 4] = 1
CLASSES[[ord(c) for c in PUNCTUATION], 5 + np.arange(len(PUNCTUATION))] = 1


class QualityModel(NamedTuple):
    weights: np.ndarray  # inputs
    vectors: np.ndarray  # inputs x rank
    bias: np.ndarray  # 1


class _Buckets(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = crc32(word.encode("utf-8", "replace")) % BUCKETS
        return value


def structure(text: str, words: Counter, declared: float) -> np.ndarray:
    """Statistics of a text's make-up, each about 0 to 3."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    size, count, lines = max(1, len(raw)), max(1, words.total()), text.split("\n")
    shares = np.sqrt(np.bincount(raw, minlength=256) @ CLASSES / size)
    rest = [
        len(text) / count / 10, len(words) / count, np.log1p(len(text) / len(lines)) / 5,
        1 - len(set(lines)) / len(lines), np.log1p(len(text)) / 5, np.log1p(max(0.0, declared)) / 5,
    ]
    return np.concatenate([shares, np.minimum(rest, 3)])


def inputs(text: str | None, declared: float | None, buckets: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """(positions, values) of a text's inputs: structure first, then its hashed words, scaled to length 1."""
    text = text or ""
    words = Counter(text.split())
    at = np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))
    x = np.fromiter(words.values(), float, len(words))
    made = structure(text, words, declared if declared is not None and np.isfinite(declared) else 0.0)
    return (np.concatenate([np.arange(len(made)), len(made) + at]),
            np.concatenate([made, x / max(1e-9, np.sqrt(x @ x))]).astype(np.float32))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buckets = _Buckets()
    for batch in batches:
        rows = []
        for text, declared, label in zip(batch["text"], batch["declared"], batch["_label"]):
            at, x = inputs(text, declared, buckets)
            rows.append((int(label), at.astype("<i4").tobytes(), x.astype("<f4").tobytes()))
        yield pd.DataFrame(rows, columns=["label", "at", "x"])


def fit(labelled: DataFrame, rank: int = 6, epochs: int = 25, seed: int = 7) -> QualityModel:
    """Learn from (text, declared, _label) rows, a sample that fits in memory.

    Without rows of both classes the model scores every text 1, so nothing is
    rejected.
    """
    rows = labelled.select("text", "declared", "_label").mapInPandas(_features, "label int, at binary, x binary").toPandas()
    rng, size = np.random.default_rng(seed), len(STRUCTURE) + BUCKETS
    arrays = {
        "weights": np.zeros(size, np.float32),
        "vectors": rng.normal(0, 0.02, (size, rank)).astype(np.float32),
        "bias": np.zeros(1, np.float32),
    }
    if rows["label"].nunique() < 2:
        return QualityModel(arrays["weights"], arrays["vectors"] * 0, np.array([30], np.float32))
    rows = rows.sort_values(["label", "x"], ignore_index=True)  # rows arrive in any order
    ids, values = [np.frombuffer(b, "<i4") for b in rows["at"]], [np.frombuffer(b, "<f4") for b in rows["x"]]
    labels, adam = rows["label"].to_numpy(), Adam(arrays, 0.02)
    for epoch in range(epochs):
        adam.rate = 0.02 * (1 - epoch / epochs) + 0.001
        for some in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 128)):
            of = np.repeat(np.arange(len(some)), [len(ids[i]) for i in some])
            at, x = np.concatenate([ids[i] for i in some]), np.concatenate([values[i] for i in some])
            used, at = np.unique(at, return_inverse=True)
            v = arrays["vectors"][used][at] * x[:, None]
            sums = np.stack([np.bincount(of, v[:, k], len(some)) for k in range(rank)], axis=1)
            pairs = 0.5 * ((sums**2).sum(1) - np.bincount(of, (v**2).sum(1), len(some)))
            logits = np.bincount(of, arrays["weights"][used][at] * x, len(some)) + pairs + arrays["bias"]
            error = (probability(logits) - labels[some]) / len(some)
            felt = x * error[of]
            slopes = {k: np.zeros_like(a) for k, a in arrays.items()}
            slopes["weights"][used] = np.bincount(at, felt, len(used)) + 1e-5 * arrays["weights"][used]
            pull = felt[:, None] * (sums[of] - v)
            slopes["vectors"][used] = np.stack([np.bincount(at, pull[:, k], len(used)) for k in range(rank)], axis=1)
            slopes["bias"][0] = error.sum()
            adam.step(slopes)
    return QualityModel(**arrays)


def quality(text: Column, declared: Column, model: QualityModel) -> Column:
    """Probability that a text is good."""
    table = np.concatenate([model.vectors, model.weights[:, None]], axis=1)
    bias = float(model.bias[0])

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        buckets = _Buckets()
        for texts, lengths in batches:
            logits = []
            for text, length in zip(texts, lengths):
                at, x = inputs(text, length, buckets)
                terms = table[at] * x[:, None]
                sums, vectors = terms.sum(0), terms[:, :-1]
                logits.append(sums[-1] + 0.5 * (sums[:-1] @ sums[:-1] - np.vdot(vectors, vectors)) + bias)
            yield pd.Series(probability(np.array(logits, dtype=float)))

    return score(text, declared.cast("double"))


def _scores(docs: DataFrame, labels: DataFrame, unseen: Column, per_class: int, declared: str) -> Column:
    length = F.col(declared).cast("double")
    sample = labelled_sample(docs.select("doc_id", "text", length.alias("declared")), labels, "quality", per_class, unseen)
    return quality(F.col("text"), length, fit(sample))


def score_documents(
    docs: DataFrame, labels: DataFrame, unseen: Column, per_class: int = 4000, good_from: float = 0.3,
    declared: str = "n_chars",
) -> DataFrame:
    """``docs`` with score and predicted (1, good, from ``good_from``), by a model learned from a sample of ``labels``.

    ``labels`` holds (doc_id, quality); rows where ``unseen`` is true are never
    learned from.  ``declared`` names the metadata column with a text's length
    as its source gives it; a null counts as 0.  All columns and rows of
    ``docs`` stay, repeated ones too.
    """
    scored = docs.withColumn("score", _scores(docs, labels, unseen, per_class, declared))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))


def without_poor(
    docs: DataFrame, labels: DataFrame, unseen: Column, per_class: int = 4000, good_from: float = 0.3,
    declared: str = "n_chars",
) -> DataFrame:
    """``docs`` as they are, but for those that score less than ``good_from`` (see ``score_documents``)."""
    return docs.where(_scores(docs, labels, unseen, per_class, declared) >= good_from)
