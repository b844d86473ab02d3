"""Labelled samples for the text classifiers, and small pieces that both share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model may learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, unseen: Column) -> DataFrame:
    """At most ``per_class`` documents of each class, with their label as ``_label``.

    The labels are chosen first, by the hash of their id, so the join sends at
    most ``2 * per_class`` ids to the executors and moves no other text than
    the chosen ones.  A repeated document counts once.  ``unseen`` marks rows
    to leave out.
    """
    known = labels.where(~unseen).select("doc_id", F.col(label).cast("int").alias("_label"))
    chosen = [known.where(F.col("_label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    return docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").dropDuplicates(["doc_id", "_label"])


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


class Adam:
    """Adam steps for a set of named arrays, changed in place."""

    def __init__(self, arrays: dict[str, np.ndarray], rate: float):
        self.arrays, self.rate, self.steps = arrays, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in arrays.items()}
        self.square = {k: np.zeros_like(v) for k, v in arrays.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            m, s = self.mean[k], self.square[k]
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            self.arrays[k] -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.999**self.steps)) + 1e-8)
