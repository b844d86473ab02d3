"""Near duplicates, benchmark passages, packing and sharding against brute force."""

from __future__ import annotations

import os
import random
from inspect import signature
from itertools import combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.llm import decontamination, groups, near_duplicates, packing, sharding


def shingled(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def changed(text, places):
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def test_classes_and_links_equal_brute_force(spark, prose, monkeypatch):
    base = [prose(120) for _ in range(6)]
    texts = [changed(b, range(0, 7 * k, 7)[:k]) for b in base for k in range(6)] + [base[0], base[0], "", " ", "short text", None, prose(20_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    links, root = dict.fromkeys(range(len(texts)), 0), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if texts[a] is None or texts[b] is None:
            continue
        x, y = shingled(texts[a]), shingled(texts[b])
        if len(x & y) / len(x | y) >= 0.8:
            links[a], links[b] = links[a] + 1, links[b] + 1
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    found = {r["doc_id"]: r for r in near_duplicates.join_near_duplicates(docs).collect()}
    assert {i: r["links"] for i, r in found.items()} == links
    assert {i: r["class_id"] for i, r in found.items()} == dict(enumerate(root))
    monkeypatch.setattr(groups, "BLOCK", 3)  # groups are compared in many blocks
    again = {r["doc_id"]: (r["class_id"], r["links"]) for r in near_duplicates.join_near_duplicates(docs).collect()}
    assert again == {i: (root[i], links[i]) for i in links}
    assert near_duplicates.join_near_duplicates(docs.limit(0)).count() == 0
    unnamed = docs.where("doc_id < 2").withColumn("doc_id", F.lit(None).cast("long"))
    assert near_duplicates.one_of_each(docs.union(docs).union(unnamed)).count() == len(set(root)) + 2


def test_different_texts_with_one_id_keep_their_class_and_links(spark, prose):
    first, second = prose(100), prose(100)
    rows = [(1, first), (1, second), (2, changed(second, [5])), (3, changed(first, [5])), (4, prose(100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.join_near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["class_id"], r["links"]) for r in found) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 4, 0)]
    assert {tuple(r) for r in near_duplicates.one_of_each(docs).collect()} == {rows[0], rows[1], rows[4]}


def test_pruning_keeps_pairs_at_the_threshold():
    tolerance = signature(near_duplicates.join_near_duplicates).parameters["tolerance"].default
    matches = (np.random.default_rng(1).random((100_000, near_duplicates.HASHES), "float32") < 0.8).cumsum(1)
    least = near_duplicates.least_matches(0.8, tolerance)
    assert not np.any([matches[:, n - 1] < needed for n, needed in least.items()], axis=0).sum()


def test_passages_are_found_with_edits_and_clean_texts_are_not(spark, prose):
    passages = [prose(30) for _ in range(4)]
    typo = passages[1][:60] + "x" + passages[1][62:100] + passages[1][101:]
    texts = [f"{prose(50)}, {passages[0].upper()}! {prose(9)}", f"{prose(20)} {typo}", prose(400), None, "", passages[2] * 2, prose(90_000) + passages[3]]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*enumerate(passages), (8, None), (9, "too short"), (10, "?!")], "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (5, 2), (6, 3)}
    exact = next(r for r in found if r["doc_id"] == 0)
    assert texts[0][exact["start"]:exact["end"]] == passages[0].upper() and exact["edits"] == 0
    assert next(r for r in found if r["doc_id"] == 1)["edits"] == 3
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0
    same_id = docs.withColumn("doc_id", F.lit(None).cast("long"))
    for some in (docs, same_id):
        assert {r["item_id"] for r in decontamination.without_benchmark(some, benchmark).collect()} == {2, 3, 4}


def least_edits(text, wanted):
    """Fewest edits that turn a part of ``text`` into ``wanted``."""
    row = [0] * (len(text) + 1)
    for i, w in enumerate(wanted, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (t != w), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_passages_of_any_length_equal_an_edit_distance_search():
    chance = random.Random(2)
    for _ in range(1500):
        length, letters = chance.choice([10, 12, 13, 20, 25, 39, 60, 100]), chance.choice(["ab", "abcdefgh", "0"])
        wanted = "".join(chance.choices(letters, k=length))
        copy = list(wanted)
        for _ in range(chance.randrange(length // 12 + 3)):
            place = chance.randrange(len(copy))
            copy[place:place + chance.randrange(2)] = chance.choice(["", "x", "y"])
            copy = copy or ["x"]
        text = f"{''.join(chance.choices(letters + 'q', k=chance.randrange(60)))} {''.join(copy)} {''.join(chance.choices(letters, k=9))}"
        found = decontamination._search(text, decontamination.Passages.of([(1, wanted)], 0.08, 1))
        assert bool(found) == (least_edits(text, wanted) <= int(0.08 * length)), (wanted, text)


def test_short_passages_count_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "The cat sat."), (2, "concatenated"), (3, "In 1984?")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "cat"), (2, "1984!"), (3, "?"), (4, "")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.find_passages(docs, benchmark).collect()} == {(1, 1, 4, 7, 0), (3, 2, 3, 7, 0)}
    assert decontamination.without_benchmark(docs, benchmark).count() == 3


def test_one_run_repeated_throughout_a_long_text(monkeypatch):
    passages = decontamination.Passages.of([(1, "0" * 400), (2, "ab" * 200)], 0.08, 1)[0]
    zeros = np.searchsorted(passages.hashes, decontamination._runs(np.full(1009, 48, np.uint32), 10))
    assert len(passages._strips(np.arange(1000), zeros)) <= 14 * 1000
    text = "0" * 50_000 + " " + "ab" * 5_000
    whole = passages.search(text)
    assert {m[0] for m in whole} == {1, 2}
    monkeypatch.setattr(decontamination, "PORTION", 5_000)  # strips are counted in many portions
    assert passages.search(text) == whole


@pytest.fixture
def vocabulary():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()


def test_word_by_word_tokens_equal_the_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = packing.WordTokens(vocabulary)
    for text in ["It's  here\n\n now ", " a\t b\n c", "x <|endoftext|> y", "日本 🎉 é 12,5 'll  z", "", " ", "a \n", "\n \n b"]:
        assert np.frombuffer(words.text(text), "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_runs_of_any_white_space_are_tokenised_as_a_whole(vocabulary):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words, chance = packing.WordTokens(vocabulary), random.Random(1)
    parts = ["a", "b.", "'s", "7", " ", " ", " ", "\u00a0", "\u00a0", "\n", "\t", "\r", "\u2003", "\u3000", "\u0085", "\u200b", "\x1c"]
    texts = ["a" + " \u00a0" * n + " b" for n in range(1, 20)] + ["".join(chance.choices(parts, k=12)) for _ in range(20_000)]
    wrong = [t for t in texts if np.frombuffer(words.text(t), "<u2").tolist() != whole.encode(t, add_special_tokens=False).ids]
    assert not wrong, (len(wrong), wrong[:5])


def test_packing_is_gapless_whole_and_keeps_the_mixture(spark, prose, vocabulary):
    rows = [(i, prose(20 + i % 90), ["web", "web", "web", "books", None][i % 5]) for i in range(400)] + [(400, None, "web"), (401, prose(6000), "books"), (7, "again", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(docs, vocabulary, window=512, quantum=64).toPandas()
    words = packing.WordTokens(vocabulary)
    ids = {i: np.append(np.frombuffer(words.text(t or ""), "<u2"), 1).astype("<u4") for i, t, _ in rows[:-1] if i != 7}
    for doc, own in pieces[pieces["doc_id"] != 7].groupby("doc_id"):
        own = own.sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids[doc])
        assert [crc32(ids[doc][s:s + n].tobytes()) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    fill = pieces.groupby("sequence_id")["length"].sum()
    assert (fill.iloc[:-1] == 512).all() and fill.index.tolist() == list(range(len(fill)))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
    served = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0).cumsum()
    target = np.outer(fill.cumsum(), served.iloc[-1] / served.iloc[-1].sum())
    assert np.abs(served.to_numpy() - target).max() <= 512
    assert packing.pack(docs.limit(0), vocabulary).count() == 0


def test_every_window_keeps_the_given_mixture(spark, prose, vocabulary):
    rows = [(i, prose(30 + i % 50), ["web", "books"][i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(docs, vocabulary, window=256, mixture={"web": 3, "books": 1}).toPandas()
    served = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    both = served.iloc[:int(len(served) * 0.6)]  # later the web documents run out
    assert both["web"].between(192 - 64, 192 + 64).all() and abs(both["web"].mean() - 192) < 4
    unweighted = packing.pack(docs, vocabulary, window=256, mixture={"web": 1, "books": 0}).toPandas()
    assert unweighted["length"].sum() == pieces["length"].sum()


def test_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.lit("é")).alias("text"), F.lit(1).alias("shard"))
    rows = sharding.place_documents(docs.union(docs.limit(5)), sharding.even_tree()).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {16} and 120 < len(moved) < 360
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in rows.groupby("shard"))
    assert rows.groupby("shard").size().between(170, 340).all() and set(rows["size"]) == {1, 3}
    assert sharding.place_documents(docs.limit(0), sharding.even_tree()).count() == 0


def test_weights_move_rows_only_within_their_subtree(spark):
    tree = sharding.even_tree()
    heavier = {**tree, "region1": {**tree["region1"], "rack0": {8: 3.0, 9: 1.0, 10: 0.0, 11: 1.0}}}
    both = spark.range(5000).select(
        sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), heavier).alias("new")).toPandas()
    kept_out = both[(both["old"] // 8 == 0) & (both["new"] // 8 == 0)]
    assert (kept_out["old"] == kept_out["new"]).all() and 10 not in set(both["new"])
    assert (both["new"] == 8).sum() > 2 * (both["new"] == 9).sum()
