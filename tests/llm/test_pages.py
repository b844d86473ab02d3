"""Archives, host reputation, licences and nearest neighbours."""

from __future__ import annotations

import base64
from collections import Counter
from hashlib import sha1

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.llm import host_reputation, licences, nearest_neighbours, queries, warc

PAGES = "page_id long, url string, html string, record_type int"


def test_archives_round_trip(spark, scratch):
    hard = ["a\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\nb", None, "", "WARC/1.1\r\n" * 3, "é日🎉" * 40_000, "x\r\n\r\n", "é日🎉" * 40_000, "\r\n\r\nWARC"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.b/{i}\r\nX: y", t, 0) for i, t in enumerate(hard)], PAGES)
    warc.write_archives(pages.coalesce(1), f"{scratch}/one")
    found = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/one").collect()}
    raw = [(t or "").encode() for t in hard]
    assert {i: (r["payload_bytes"], r["payload_digest"]) for i, r in found.items()} == {
        i: (len(b), base64.b32encode(sha1(b).digest()).decode()) for i, b in enumerate(raw)}
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {1: 2, 4: 6}
    warc.write_archives(pages, f"{scratch}/large", least_bytes=10)
    assert warc.read_archives(spark, f"{scratch}/large").where("record_type = 'revisit'").count() == 1
    warc.write_archives(pages.limit(0), f"{scratch}/none")


def test_no_record_is_missed_where_payloads_are_empty(spark, scratch):
    pages = spark.range(0, 150_000, 1, 1).select(
        F.col("id").alias("page_id"), F.lit("http://a.b/WARC/1.1").alias("url"), F.lit("").alias("html"))
    warc.write_archives(pages, scratch + "/empty")
    assert warc.read_archives(spark, scratch + "/empty").select("page_id").distinct().count() == 150_000


def test_repeated_rows_and_rows_without_an_id_are_archived(spark, scratch):
    long, last = "long page " * 9_000, (1 << 60) + 1
    rows = [(3, long), (3, long), (3, long + "!"), (2, long), (None, long), (None, "alone" * 9_000), (None, "alone" * 9_000), (last, "x"), (-4, "x")]
    pages = spark.createDataFrame([(i, None, t, 0) for i, t in rows], PAGES)
    warc.write_archives(pages, f"{scratch}/repeated")
    found = warc.read_archives(spark, f"{scratch}/repeated").collect()
    assert Counter((r["page_id"], r["payload_bytes"], r["refers_to"]) for r in found) == Counter([
        (3, 90_000, None), (3, 90_000, None), (3, 90_001, None), (2, 90_000, 3), (None, 90_000, 3),
        (None, 45_000, None), (None, 45_000, None), (last, 1, None), (-4, 1, last)])
    heads = spark.read.text(f"{scratch}/repeated").where("value like 'WARC-Record-ID: %'")
    assert heads.count() == heads.distinct().count()


def test_a_host_with_few_pages_is_judged_by_its_domain(spark):
    bad = [(f"http://Spam{i % 5}.Bad.com/x", 1) for i in range(300)] + [("http://new.bad.com", 1), ("http://one.good.org/", 1)]
    good = [(f"https://h{i % 7}.good.org/p?q=1", 0) for i in range(300)]
    rows = [(i, u, str(b), 0) for i, (u, b) in enumerate(bad + good)] + [(900, None, None, 0), (901, "no host", "0", 0), (900, None, None, 0)]
    found = host_reputation.judge_pages(spark.createDataFrame(rows, PAGES), F.col("html").cast("int")).collect()
    by_host = {r["host"]: r["verdict"] for r in found}
    assert len(found) == len(rows) and by_host[""] == "allow"
    assert by_host["new.bad.com"] == by_host["spam1.bad.com"] == "block" and by_host["one.good.org"] == by_host["h1.good.org"] == "allow"
    assert host_reputation.judge_pages(spark.createDataFrame([], PAGES), F.lit(1)).count() == 0


def test_domains_under_a_shared_suffix_are_judged_apart(spark, scratch):
    bad = [f"http://spam{i % 5}.bad.co.uk/x" for i in range(300)] + ["http://new.bad.co.uk/"]
    good = [f"http://h{i % 7}.good.co.uk/" for i in range(300)] + ["http://one.good.co.uk/"]
    rows = [(i, u, "!!!!" if u in bad else "plain words", 0) for i, u in enumerate(bad + good)]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{scratch}/pages.parquet")
    by_host = {r["host"]: r["verdict"] for r in queries.page_verdicts(spark, scratch).collect()}
    assert by_host["new.bad.co.uk"] == "block" and by_host["one.good.co.uk"] == "allow"


def test_registered_domains(spark):
    domains = {
        "a.b.com": "b.com", "a.b.co.uk": "b.co.uk", "co.uk": "co.uk", "x.y.any.ck": "y.any.ck", "a.www.ck": "www.ck",
        "a.b.c.kobe.jp": "b.c.kobe.jp", "a.city.kobe.jp": "city.kobe.jp", "a.b.xn--55qx5d.cn": "b.xn--55qx5d.cn", "": "",
        "a.b.com:8080": "b.com", "a.b.co.uk:81": "b.co.uk", "10.0.0.7": "10.0.0.7", "10.0.0.7:80": "10.0.0.7", "[2001:db8::1]:80": "[2001:db8::1]"}
    found = spark.createDataFrame([(h,) for h in domains], "host string").select(
        "host", host_reputation.registered_domain(F.col("host"), host_reputation.public_suffixes()).alias("domain"))
    assert {r["host"]: r["domain"] for r in found.collect()} == domains


@pytest.mark.parametrize("url, rule", [
    ("http://a.example.net/en/1", "example.net/en/"), ("http://net/x", "net/"), ("http://a.net?x=/", None),
    ("http://internet/en/", None), ("HTTP://X.NET/EN/", "net/"), ("http://example.net/en", "net/")])
def test_longest_fitting_rule_wins(spark, url, rule):
    rules = [host_reputation.Rule("block", "net", "/"), host_reputation.Rule("allow", "example.net", "/en/")]
    page = spark.range(1).select(F.lit(url).alias("u"))
    host, path = host_reputation.host_of(F.col("u")), host_reputation.path_of(F.col("u"))
    found = page.select(host_reputation.matching_rule(host, path, rules).alias("r")).first()["r"]
    assert (found and found["text"]) == rule


def test_addresses_share_no_suffix(spark):
    outcomes = spark.createDataFrame([("10.0.0.7", 1), ("11.0.0.7:80", 0), ("a.b.com:80", 0)], "host string, bad int")
    found = {r["host"]: (r["domain"], r["suffix"]) for r in host_reputation.host_reputations(outcomes).collect()}
    assert found == {"10.0.0.7": ("10.0.0.7", ""), "11.0.0.7:80": ("11.0.0.7", ""), "a.b.com:80": ("b.com", "com")}


def test_blank_lines_are_no_licence(spark):
    known = spark.createDataFrame([("Own", "Use it as you like"), ("Blank", " \n--")], "licence string, text string")
    docs = spark.createDataFrame([(1, "\n\n--\nUse it, as you like!\n\n"), (2, "\n\n"), (3, "prose\n\nuse it as you like\n\nUSE IT AS YOU LIKE")], "doc_id long, text string")
    found = {tuple(r) for r in licences.find_licences(docs, known).collect()}
    assert found == {(1, "Own", "text", 1), (1, "Own", "line", 1), (3, "Own", "line", 2)}


def test_licences_are_found_in_any_dress(spark):
    known = licences.known_licences(spark)
    mit = known.where("licence = 'MIT'").first()["text"]
    texts = ["Copyright (c) 2001 A. Nobody\n\n" + mit.upper().replace("\n\n", "\n").replace(",", " ,"), "Prose.\n* released under the MIT Licence *\nprose", mit + " but not for you", None, "", "\n\n"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    found = {(r["doc_id"], r["licence"], r["scope"]) for r in licences.find_licences(docs, known).collect()}
    assert found == {(0, "MIT", "text"), (1, "MIT-notice", "line")}


def test_full_licence_files_are_found_with_their_titles(spark):
    known = licences.known_licences(spark)
    plain = {r["licence"]: r["text"] for r in reversed(known.collect())}
    owner = "Copyright (c) 2001 A. Nobody"  # made up for the test
    texts = {
        "MIT": f"MIT License\n\n{owner}\n\n{plain['MIT']}",
        "BSD-3-Clause": f"# BSD 3-Clause License\n\n{owner}\nAll rights reserved.\n\n{plain['BSD-3-Clause']}",
        "Apache-2.0": "Apache License\nVersion 2.0, January 2004\nhttps://www.apache.org/licenses/\n" + plain["Apache-2.0"].replace(
            "http:", "https:").replace("[yyyy] [name of copyright owner]", "2001 A. Nobody"),
        "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n" + plain["GPL-3.0"].partition("How to Apply")[0],
        **{name: plain[name] for name in ["GPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]},
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = licences.find_licences(docs, known).where("scope = 'text'").collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == sorted((name, name) for name in texts)


def test_neighbours_are_nearly_all_found(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype("float32")
    vectors[100:400] = vectors[100]  # a hot group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    exact = vectors.astype(float)
    for block in (nearest_neighbours.BLOCK_ROWS, 100):
        monkeypatch.setattr(nearest_neighbours, "BLOCK_ROWS", block)
        found = nearest_neighbours.nearest(table, F.col("id") % 50 == 0, 10).toPandas()
        hits = 0
        for query, own in found.groupby("query_id"):
            scores = exact @ exact[query]
            scores[query] = -np.inf
            hits += len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(own["vec_id"]))
            assert np.allclose(own.sort_values("rank")["score"], exact[own.sort_values("rank")["vec_id"]] @ exact[query])
        assert found["query_id"].nunique() == 60 and hits >= 0.9 * 600
    few = nearest_neighbours.nearest(table.where("id < 4"), F.col("id") == 0, 10).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]
    assert nearest_neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
