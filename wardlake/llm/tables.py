"""Helpers that several operators share: written intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.session import fresh_dir
from wardlake.sources.files import remove_folder


#: Makes Spark delete the shuffle files of a job as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, shuffle files do not outlast the job that wrote them."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder, or to ``path``, and read it back.

    The written table survives lost executors, is computed once however often
    it is read, and gives joins above it exchanges of their own, whose skewed
    partitions Spark can split.
    """
    path = path or fresh_dir(df.sparkSession, name)
    with freed_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (``a``, ``b``).

    Returns one row (``node``, ``component``) for each node with an edge to
    another node; ``component`` is the smallest node that it reaches. Each
    round links every node to the smallest of its neighbours, first upwards
    and then downwards, which shortens long chains exponentially; rounds end
    when nothing changes. A round's edges are deleted once the next one has its own.
    """
    spark = edges.sparkSession
    path, before = fresh_dir(spark, "edges"), None
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges", path)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a")
        old, path = path, fresh_dir(spark, "edges")
        edges = stored(down.select("a", F.col("least").alias("b"))
                       .unionByName(down.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .distinct(), "edges", path)
        remove_folder(spark, old)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
