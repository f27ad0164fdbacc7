"""Each operator with its production parameters over a data folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.llm import (codec, conversation_trie, decontamination, exact_copies, language,
                            lexical_search, lm_scoring, near_copies, packing, quality_classifier,
                            quality_rules, surrogates, token_counts)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file of ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether it exceeds 512 of them."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"),
                                     vocabulary_file("byte_bpe_50k.json"), limit=512)


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded, as digests of both results."""
    return codec.round_trip(_table(spark, data_dir, "documents"),
                            vocabulary_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"),
                        vocabulary_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of equal documents and which document of each stays."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by the quality rules."""
    return quality_rules.judge(_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    return quality_classifier.classify(_table(spark, data_dir, "documents"),
                                       _table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identify(_table(spark, data_dir, "documents"))


def document_target_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document resembles those labelled good than the rest."""
    return lm_scoring.score_by_difference(
        _table(spark, data_dir, "documents"),
        _table(spark, data_dir, "labels").where("quality = 1").select("doc_id"))


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with personal data and secrets replaced."""
    return surrogates.pseudonymise(_table(spark, data_dir, "documents"), key, count_col="n_replaced")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"))


def document_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages in every document, as counts and a digest of the items."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                          _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, data_dir, "documents"),
                                           _table(spark, data_dir, "benchmark"))
