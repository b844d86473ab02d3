"""Toxicity and quality models: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.llm import quality, toxicity
from cabcast.llm.labelled import held_out

SCHEMA = "doc_id long, text string, n_chars long, score string, _label string"


def accuracy(scored, label):
    rows = scored.where("seen = false").select("predicted", label).collect()
    return np.mean([r["predicted"] == r[label] for r in rows])


def test_unseen_spellings_of_insults_are_toxic(spark, prose):
    # "grubble" is a made-up insult; each document spells it in a way of its own
    ends = ["er", "ish", "head", "ox", "y", "ing", "est", "oid"]
    rows = [(i, f"{prose(30)} grubble{ends[i % 8]} {prose(20)}" if i % 4 == 0 else prose(50), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    unseen = held_out(3, 1)
    scored = toxicity.score_documents(docs.drop("toxic"), docs.select("doc_id", "toxic"), unseen)
    known = scored.join(docs.select("doc_id", "toxic"), "doc_id").withColumn("seen", ~unseen)
    assert accuracy(known, "toxic") >= 0.97
    model = toxicity.fit(docs.withColumnRenamed("toxic", "_label"))
    new = spark.createDataFrame([("what a grubblekin " + prose(200),), (prose(200),)], "text string")
    bad, good = [r[0] for r in new.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert bad >= 0.7 > good


def test_junk_is_of_poor_quality(spark, prose):
    rows = [(i, prose(40) if i % 3 else " ".join(w + "%%%" for w in prose(40).split()), 300, int(i % 3 > 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    unseen = held_out(5, 0)
    scored = quality.score_documents(docs.drop("quality"), docs.select("doc_id", "quality"), unseen)
    assert accuracy(scored.join(docs.select("doc_id", "quality"), "doc_id").withColumn("seen", ~unseen), "quality") >= 0.97


def test_score_equals_the_sum_over_all_pairs_of_inputs(spark):
    rng, size = np.random.default_rng(1), len(quality.STRUCTURE) + quality.BUCKETS
    model = quality.QualityModel(rng.normal(0, 0.3, size), rng.normal(0, 0.3, (size, 3)), np.array([0.2]))
    text = "Seven plain words, and a 7% share."
    at, x = quality.inputs(text, 34, quality._Buckets())
    pairs = sum(x[i] * x[j] * (model.vectors[at[i]] @ model.vectors[at[j]]) for i in range(len(at)) for j in range(i))
    row = spark.createDataFrame([(text, 34)], "text string, declared long")
    score = row.select(quality.quality(F.col("text"), F.col("declared"), model)).first()[0]
    assert np.isclose(score, 1 / (1 + np.exp(-(model.weights[at] @ x + pairs + 0.2))), atol=1e-5)


@pytest.mark.parametrize("score, label", [(toxicity.score_documents, "toxic"), (quality.score_documents, "quality")])
def test_odd_rows_keep_their_place_and_get_a_score(spark, score, label):
    rows = [(1, None, None, "kept", "x"), (1, None, None, "kept", "x"), (2, "", 0, None, None), (None, "a " * 50_000, 1, "", ""), (3, "\n \t", 5, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).drop("score", "_label").withColumn("extra", F.lit(1))
    labels = spark.createDataFrame([(2, 1), (3, None)], f"doc_id long, {label} int")
    found = score(docs, labels, F.lit(False)).collect()
    assert len(found) == 5 and all(0 <= r["score"] <= 1 and r["extra"] == 1 for r in found)
    assert score(docs.limit(0), labels.limit(0), F.lit(False)).count() == 0


@pytest.mark.parametrize("kept, label, bad", [(toxicity.without_toxic, "toxic", 1), (quality.without_poor, "quality", 0)])
def test_rejected_documents_go_and_others_stay_as_they_are(spark, prose, kept, label, bad):
    # "grubbler" is a made-up insult; the columns bear names that the models use
    rows = [(i, prose(40) if i % 3 else "grubbler%%% " * 40, 300, "own", i, 1 - bad if i % 3 else bad) for i in range(200)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, n_chars long, score string, _label long, {label} int")
    found = kept(docs, docs.select("doc_id", label), F.lit(False))
    assert found.columns == docs.columns
    assert {(r["doc_id"], r["score"], r["_label"]) for r in found.collect()} == {(i, "own", i) for i in range(200) if i % 3}
