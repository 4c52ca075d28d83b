"""Corpus jobs over a folder of Parquet tables, each returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import (decontamination, exact_dedup, language_model, line_dedup, mixing, ngram_join, private_data,
                          token_output, toxicity, vector_dedup, warc)
from wardlake.session import fresh_dir, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def language_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model trained on six folds of seven."""
    return language_model.language_model_scores(_table(spark, tables_dir, "documents"), _fold(7) == 2, rounds=4)


def toxicity_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document and its toxic sentences, learned from the labels of four folds of five."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.where(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model, _fold(5) == 0)


def repeated_line_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, but for a changed word at most."""
    return line_dedup.repeated_lines(_table(spark, tables_dir, "documents"))


def ngram_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return ngram_join.ngram_groups(_table(spark, tables_dir, "documents"), size=3, percent=90)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken so that its source meets its share of the mix."""
    return mixing.mixture(_table(spark, tables_dir, "documents"))


def binary_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token ids and summarise what the files hold."""
    path = fresh_dir(spark, "tokens")
    token_output.write_tokens(_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_output.read_tokens(spark, path, summary=True)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    index = decontamination.build_index(_table(spark, tables_dir, "documents"))
    return decontamination.contamination(index, _table(spark, tables_dir, "benchmark"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return private_data.personal_data(_table(spark, tables_dir, "documents"))


def web_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records that the archives hold."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    whole = F.when(F.col("problem").isNull(), True).otherwise(F.raise_error(F.concat(F.lit("Damaged archive: "), "problem")))
    return warc.read_archives(spark, path, payloads=False).where(whole).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of nine tenths or more."""
    return vector_dedup.near_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.9)
