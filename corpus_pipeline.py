"""Prepare a corpus for training: quality, repeated passages, near-duplicates, mix, packing.

``run`` applies the stages one after another, each to all that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrecon.llm import mixing, packing, passages, ranking, simhash
from arrecon.session import kept


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return ranking.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of several lines that an earlier document has; every document stays."""
    return passages.without_repeats(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some repeatedly, so that each source gets its share."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("repeated passages", without_repeated_passages),
    ("near-duplicates", one_of_each_group),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
