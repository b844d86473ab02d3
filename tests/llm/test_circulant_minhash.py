"""Circulant MinHash against comparing all pairs of documents."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np

from cabcast.llm import circulant_minhash as M
from cabcast.llm import groups


def runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def compared(texts):
    """(number of runs, smallest connected row) for every text."""
    sets, root = [runs(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return list(zip(map(len, sets), root))


def edited(text, places):
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def test_components_equal_all_pairs(spark, prose, monkeypatch):
    bases = [prose(110) for _ in range(5)]
    texts = [edited(b, range(0, 9 * k, 9)) for b in bases for k in range(6)] + [
        bases[0].upper(), "", None, " \n", "three short words", "Three short  words", "É é", "é é", "one word", prose(30_000)]
    want = compared(texts)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    for block in (groups.BLOCK, 3):  # with small blocks, groups are compared in many of them
        monkeypatch.setattr(groups, "BLOCK", block)
        found = {r["doc_id"]: tuple(r)[1:] for r in M.near_duplicates(docs).collect()}
        assert found == {i: (n, root, i == root) for i, (n, root) in enumerate(want)}


def test_texts_with_one_id_are_told_apart(spark, prose):
    a, b = prose(60), prose(60)
    docs = spark.createDataFrame([(1, a), (1, b), (2, a), (3, b), (None, a), (None, "alone")], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in M.near_duplicates(docs).collect())
    assert found == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False)]
    assert M.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_the_similarity():
    chance = np.random.default_rng(4)
    for share in (0.5, 0.8, 0.95):
        agree = []
        for _ in range(200):
            both = chance.integers(0, 1 << 63, 400).astype(np.uint64)
            cut = int(400 * share)
            left = (400 - cut) // 2
            agree.append((M.signature(np.sort(both[:cut + left])) == M.signature(np.sort(np.r_[both[:cut], both[cut + left:]]))).mean())
        assert abs(np.mean(agree) - share) < 0.01 and np.std(agree) < 0.05
