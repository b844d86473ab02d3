"""Named jobs over the standard tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm import circulant_minhash, decontamination, host_reputation, licences, near_duplicates, nearest_neighbours, packing, quality, sharding, token_alignment, toxicity, warc
from cabcast.llm.labelled import held_out
from cabcast.sources.store import default_store_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    unseen = held_out(3, 1)
    scored = toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"), unseen)
    return scored.select("doc_id", unseen.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    unseen = held_out(5, 0)
    scored = quality.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"), unseen)
    return scored.select("doc_id", unseen.alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 16 shards in two regions of two racks."""
    return sharding.place_documents(table(spark, folder, "documents"), sharding.even_tree(2, 2, 4))


PAGE_RULES = [
    host_reputation.Rule("block", "net", "/"),
    host_reputation.Rule("allow", "example.net", "/en/"),
    host_reputation.Rule("block", "example.com", "/de/"),
    host_reputation.Rule("allow", "org", "/fr/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by fixed rules and by how noisy its host's pages are."""
    pages = table(spark, folder, "pages")
    return host_reputation.judge_pages(pages, host_reputation.noisy_page(F.col("html")), PAGE_RULES, suffixes=host_reputation.public_suffixes())


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices that documents hold."""
    return licences.find_licences(table(spark, folder, "documents"), licences.known_licences(spark))


def vocabulary() -> bytes:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2048-token windows that keep each source's share."""
    return packing.pack(table(spark, folder, "documents"), vocabulary())


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours.nearest(vectors, F.col("id") % 20 == 0)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read from them."""
    path = default_store_root(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and how many it is linked to."""
    return near_duplicates.join_near_duplicates(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold benchmark passages."""
    return decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-equal documents, and whether it is the one to keep."""
    return circulant_minhash.near_duplicates(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How well the byte-level and the sentence-piece tokens of every document fit together."""
    tokenizers = Path(os.environ["TOKENIZER_DIR"])
    return token_alignment.align_tokens(
        table(spark, folder, "documents"), (tokenizers / "byte_bpe_50k.json").read_bytes(), (tokenizers / "piece_bpe_32k.model").read_bytes())
