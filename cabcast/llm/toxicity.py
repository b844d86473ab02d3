"""Score texts for toxicity with averaged subword embeddings and a softmax.

Every word stands for its character n-grams, each with an embedding; a passage
of a few words is the average of them all, and a linear softmax on that
average gives its probability.  A text is as toxic as its worst passage, so an
insult counts as much in a long text as in a short one.  Embeddings and
softmax are learned together.  A misspelled or inflected insult that was never
seen shares most of its n-grams with those that were.

After training, an n-gram matters only through its embedding's share of the
score, so a word's part is a single number that each task keeps for the words
it has met.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.labelled import Adam, labelled_sample, probability

BUCKETS = 1 << 17
SIZES = (3, 4, 5)
#: Words of a passage.
PASSAGE = 2
#: Words that a task remembers before it starts afresh.
REMEMBERED = 400_000


class ToxicityModel(NamedTuple):
    embeddings: np.ndarray  # BUCKETS x width
    softmax: np.ndarray  # width x 2
    bias: np.ndarray  # 2

    def parts(self) -> np.ndarray:
        """Each n-gram's share of the score: toxic less harmless logit."""
        return self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])


def subwords(word: str) -> list[int]:
    """Buckets of a word's n-grams, the word itself included, with marked ends."""
    marked = f"<{word.strip('.,;:!?()[]\"')}>".encode("utf-8", "replace").decode("utf-8")
    grams = [marked[i:i + n] for n in SIZES for i in range(len(marked) - n + 1)]
    return [crc32(g.encode()) % BUCKETS for g in (*grams, marked)]


class _Sample(NamedTuple):
    """Labelled texts as word numbers, and every word as buckets."""

    labels: np.ndarray
    text_of: np.ndarray  # per running word: its text
    words: np.ndarray  # per running word: its number
    grams: np.ndarray  # the buckets of all words, word by word
    sizes: np.ndarray  # per word: how many they are

    def passages(self, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
        """Per passage: its first running word and its score."""
        parts = np.add.reduceat(model.parts()[self.grams], np.cumsum(self.sizes) - self.sizes)
        sums, counts = parts[self.words], self.sizes[self.words].astype(float)
        total, size = sums.copy(), counts.copy()
        for ahead in range(1, PASSAGE):
            same = self.text_of[ahead:] == self.text_of[:-ahead]
            total[:-ahead] += np.where(same, sums[ahead:], 0)
            size[:-ahead] += np.where(same, counts[ahead:], 0)
        return np.arange(len(self.words)), total / size


def _read(labelled: DataFrame) -> _Sample:
    rows = labelled.select("_label", "text").toPandas().sort_values(["_label", "text"], ignore_index=True)
    known: dict[str, int] = {}
    numbers = [[known.setdefault(w, len(known)) for w in (t or "").lower().split()] for t in rows["text"]]
    grams, sizes = array("i"), array("i")
    for word in known:
        own = subwords(word)
        grams.extend(own)
        sizes.append(len(own))
    return _Sample(
        rows["_label"].to_numpy(), np.repeat(np.arange(len(rows)), [len(n) for n in numbers]),
        np.fromiter((n for text in numbers for n in text), np.int64), np.asarray(grams), np.asarray(sizes, np.int64))


def _spread(sample: _Sample, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``words``, bucket) for every n-gram of the given words."""
    sizes = sample.sizes[words]
    of = np.repeat(np.arange(len(words)), sizes)
    starts = (np.cumsum(sample.sizes) - sample.sizes)[words]
    return of, sample.grams[starts[of] + np.arange(len(of)) - (np.cumsum(sizes) - sizes)[of]]


def _leaning(sample: _Sample, doubt: float = 5.0) -> np.ndarray:
    """Per n-gram: log odds of toxic texts among those that hold it, against all texts."""
    counts = [np.full(BUCKETS, doubt * np.mean(sample.labels == c)) for c in (0, 1)]
    pairs = np.unique(sample.text_of * len(sample.sizes) + sample.words)
    for some in np.array_split(np.unique(pairs // len(sample.sizes)), 1 + len(pairs) // 200_000):
        near = pairs[np.searchsorted(pairs, some[0] * len(sample.sizes)):np.searchsorted(pairs, (some[-1] + 1) * len(sample.sizes))]
        of, grams = _spread(sample, near % len(sample.sizes))
        held = np.unique(near[of] // len(sample.sizes) * BUCKETS + grams)
        for c in (0, 1):
            counts[c] += np.bincount(held[sample.labels[held // BUCKETS] == c] % BUCKETS, minlength=BUCKETS)
    share = np.mean(sample.labels)
    return np.log(counts[1] / counts[0] * (1 - share) / share)


def fit(labelled: DataFrame, width: int = 8, rounds: int = 4, steps: int = 60, seed: int = 7) -> ToxicityModel:
    """Learn from (text, _label) rows, a sample that fits in memory (see ``labelled_sample``).

    Embeddings start on one line, placed by how often toxic texts hold the
    n-gram.  Then, in rounds, each text is represented by the passages that
    look worst so far, and embeddings and softmax descend together.  Harmless
    texts weigh three times as much as toxic ones, because they are far more
    common outside the sample.  Without words in both classes the model scores
    every text 0.
    """
    sample, rng = _read(labelled), np.random.default_rng(seed)
    line = rng.normal(0, 1, width)
    line /= np.linalg.norm(line)
    softmax, bias = np.stack([-line, line], axis=1), np.array([1.5, -1.5])
    if len(np.unique(sample.labels[np.unique(sample.text_of)])) < 2:
        return ToxicityModel(np.zeros((BUCKETS, width)), softmax, np.array([30.0, -30.0]))
    model = ToxicityModel(np.outer(_leaning(sample), line) + rng.normal(0, 0.001, (BUCKETS, width)), softmax, bias)
    adam = Adam({"softmax": softmax, "bias": bias}, 0.03)
    for _ in range(rounds):
        first, scores = sample.passages(model)
        order = np.lexsort((-scores, sample.text_of))
        ranks = np.arange(len(order)) - np.searchsorted(sample.text_of, sample.text_of[order])
        chosen = first[order[ranks < np.where(sample.labels[sample.text_of[order]] == 1, 1, 3)]]
        within = chosen[:, None] + np.arange(PASSAGE)
        at = np.minimum(within, len(sample.words) - 1)
        inside = (within < len(sample.words)) & (sample.text_of[at] == sample.text_of[chosen][:, None])
        of, grams = _spread(sample, sample.words[at[inside]])
        of = np.nonzero(inside)[0][of]
        used, grams = np.unique(grams, return_inverse=True)
        size, labels = np.bincount(of, minlength=len(chosen)), sample.labels[sample.text_of[chosen]]
        weight = np.where(labels == 1, 1 / max(1, labels.sum()), 3 / max(1, (1 - labels).sum())) / 4
        for _ in range(steps):
            known = model.embeddings[used]
            average = np.stack([np.bincount(of, known[grams, k], len(chosen)) for k in range(width)], axis=1) / size[:, None]
            logits = average @ softmax + bias
            toxic = probability(logits[:, 1] - logits[:, 0])
            error = np.stack([labels - toxic, toxic - labels], axis=1) * weight[:, None]
            felt = np.bincount(grams, (error[:, 1] / size)[of], len(used))
            model.embeddings[used] -= 20 * np.outer(felt, softmax[:, 1] - softmax[:, 0])
            adam.step({"softmax": average.T @ error, "bias": error.sum(0)})
    return model


class _Words(dict):
    """A word's summed parts, with the number of its n-grams as the imaginary part."""

    def __init__(self, parts: np.ndarray):
        super().__init__()
        self.parts = parts

    def __missing__(self, word: str) -> complex:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = subwords(word)
        value = self[word] = complex(float(self.parts[ids].sum()), len(ids))
        return value


def _worst(text: str | None, words: _Words) -> float:
    """Score of the worst passage; 0 without words."""
    found = (text or "").lower().split()
    parts = np.fromiter(map(words.__getitem__, found), complex, len(found))
    total = parts.copy()
    for ahead in range(1, min(PASSAGE, len(parts))):
        total[:-ahead] += parts[ahead:]
    return float((total.real / total.imag).max()) if len(parts) else 0.0


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; a text without words gets that of the bias alone."""
    parts, bias = model.parts().astype(np.float32), float(model.bias[1] - model.bias[0])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _Words(parts)
        for texts in batches:
            yield pd.Series(probability(np.array([_worst(t, words) for t in texts], dtype=float) + bias))

    return score(text)


def _scores(docs: DataFrame, labels: DataFrame, unseen: Column, per_class: int) -> Column:
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", per_class, unseen)
    return toxicity(F.col("text"), fit(sample))


def score_documents(
    docs: DataFrame, labels: DataFrame, unseen: Column, per_class: int = 2000, toxic_from: float = 0.7,
) -> DataFrame:
    """``docs`` with score and predicted (1 from ``toxic_from``), by a model learned from a sample of ``labels``.

    ``labels`` holds (doc_id, toxic); rows where ``unseen`` is true are never
    learned from.  All columns and rows of ``docs`` stay, repeated ones too.
    """
    scored = docs.withColumn("score", _scores(docs, labels, unseen, per_class))
    return scored.withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))


def without_toxic(
    docs: DataFrame, labels: DataFrame, unseen: Column, per_class: int = 2000, toxic_from: float = 0.7,
) -> DataFrame:
    """``docs`` as they are, but for those that score ``toxic_from`` or more (see ``score_documents``)."""
    return docs.where(_scores(docs, labels, unseen, per_class) < toxic_from)
