"""The operators applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrecon.llm import (
    inner_products,
    language_model,
    lexical,
    minhash,
    mixing,
    neighbours,
    packing,
    passages,
    pseudonyms,
    ranking,
    reputation,
    simhash,
)


#: The setting that holds the secret key of pseudonyms.
KEY_SETTING = "spark.arrecon.pseudonymKey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, and whether rules or its host's reputation allow it."""
    return reputation.judge_urls(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from labelled pairs."""
    return ranking.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest whole-number inner products of every fiftieth vector with all others."""
    return inner_products.largest_inner_products(_table(spark, folder, "embeddings"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found, by cosine, of every fiftieth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def pseudonymized_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms.

    The secret key is ``key``, or else the session's setting :data:`KEY_SETTING`; there is no other.
    """
    key = key or spark.conf.get(KEY_SETTING, None)
    if not key:
        raise ValueError(f"pass a key or set {KEY_SETTING}")
    return pseudonyms.pseudonymize(_table(spark, folder, "documents").select("doc_id", "text"), key)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What to remove of every document because another one has the same lines."""
    return passages.passage_report(_table(spark, folder, "documents"))


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the attention model."""
    return language_model.score_texts(_table(spark, folder, "documents"))


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that hold most of each benchmark item's terms, by weight."""
    return lexical.best_documents(_table(spark, folder, "benchmark"), _table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group by the word shingles that documents share, and whether it stays."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))
