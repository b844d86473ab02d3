"""Token alignment against whole texts encoded at once."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pytest

from cabcast.llm import token_alignment as T


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()


def expected(texts, files):
    """Statistics of every text, from its tokens' byte ranges."""
    both, found = T.Tokenizers(*files), []
    for text in texts:
        a = both.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(both.a_bytes[i] for i in a) != whole or b"".join(both.b_bytes[i] for i in b) != whole:
            a = b = []
        ends_a = list(accumulate(len(both.a_bytes[i]) for i in a))
        ends_b = list(accumulate(len(both.b_bytes[i]) for i in b))
        cuts = sorted(set(ends_a) & set(ends_b))
        groups, start = [], 0
        for cut in cuts:
            sides = [",".join(str(i) for i, end in zip(ids, ends) if start < end <= cut) for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(sides))
            start = cut
        links = [(a[ends_a.index(c)], b[ends_b.index(c)]) for c in cuts]
        found.append((len(a), len(b), links, sha256(";".join(groups).encode()).hexdigest() if a else ""))
    count = Counter(pair for _, _, links, _ in found for pair in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, len(links), len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links), digest)
            for n_a, n_b, links, digest in found]


def test_statistics_equal_those_of_whole_texts(spark, prose, files):
    texts = [prose(40), prose(300), None, "", " ", "  two  spaces ", "tab\tand\n\nlines", "naïve façade 東京 🙂 été", "a <|endoftext|> b <s> <0x0A>",
             "a lower block ▁ is read as a space", "x" * 3000, "no  break   space", prose(40)] + [prose(20) for _ in range(9)]
    docs = spark.createDataFrame([(2**60 + i if i else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    want = expected(texts, files)
    assert want[9][0] == 0 and want[8][0] > 0
    links, same = T.link_tokens(docs, *files), T.Tokenizers(*files).same_bytes
    counts = T.pair_counts(links, same)
    for frequent in (T.FREQUENT, 20, 0):  # with few or no counts in every task, the others are joined
        found = {r["doc_id"]: tuple(r)[1:] for r in T.score_links(links, counts, same, frequent).collect()}
        assert found == {2**60 + i if i else None: w for i, w in enumerate(want)}


def test_repeated_rows_stay_and_no_rows_give_none(spark, files):
    docs = spark.createDataFrame([(1, "Twice the same."), (1, "Twice the same.")], "doc_id long, text string")
    first, second = T.align_tokens(docs, *files).collect()
    assert first == second and first["count_sum"] == 2 * first["n_links"]
    assert T.align_tokens(docs.limit(0), *files).count() == 0
