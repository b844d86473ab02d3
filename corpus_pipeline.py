"""Turn raw documents into packed training windows.

Toxic and poor documents go, then all but one of each group of near
duplicates, then those that hold benchmark passages; the rest is packed.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

FOLDER holds documents.parquet, labels.parquet and benchmark.parquet.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from cabcast.llm import decontamination, near_duplicates, packing, quality, toxicity
from cabcast.llm.labelled import held_out
from cabcast.llm.queries import table, vocabulary
from cabcast.llm.tables import mark, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.without_toxic(docs, table(spark, sf_dir, "labels"), held_out(3, 1))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.without_poor(docs, table(spark, sf_dir, "labels"), held_out(5, 0))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of training windows."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the written result of the one before.

    When a stage is written, the tables that led to it are removed.
    """
    start = mark()
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}", since=start)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
