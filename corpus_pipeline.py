"""From raw documents to training tokens: filter, thin out, decontaminate, mix and encode.

Every stage takes the documents that the one before kept. Rows that repeat a
document id stay or go together. Decisions grow with the documents, so they are
joined by merging at every size and never sent to all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.decontamination import build_index, contamination
from wardlake.llm.mixing import mixture
from wardlake.llm.ngram_join import ngram_groups
from wardlake.llm.queries import tokenizer_file
from wardlake.llm.tables import freed_shuffles
from wardlake.llm.token_output import read_tokens, write_tokens
from wardlake.llm.toxicity import train_toxicity, without_toxic
from wardlake.session import fresh_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    return without_toxic(docs, train_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their runs of five words, keep the one with the smallest id."""
    groups = ngram_groups(docs, size=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id").distinct().hint("merge"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = contamination(build_index(docs), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return docs.join(found.where("contaminated").select("doc_id").distinct().hint("merge"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its share of the mix."""
    copies = mixture(docs).where("copies > 0").groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    return (docs.join(copies.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as binary token ids and return what the files hold of each."""
    path = fresh_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer_file())
    return read_tokens(spark, path, summary=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token output", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        with freed_shuffles(spark):
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
