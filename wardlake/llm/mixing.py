"""Mix sources to target sizes: whole epochs first, then a weighted draw without replacement.

Each document draws an exponential key, scaled by its quality, and the smallest
keys of a source are taken until its word budget is used up (Efraimidis and
Spirakis). Keys fall into buckets with known totals, so the running sum of a
source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def plain_quality(text: Column, size: Column) -> Column:
    """From 0 to 1: how near the mean length of a text's words is to that of ordinary prose."""
    return F.when(size > 0, 6 / (6 + F.abs(F.length(text) / size - 7))).otherwise(0.5)


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, have the ``weights`` in turn and
    share ``share`` times all words by weight; none gets more than ``most``
    times its size, and what is left over goes to the others by weight. The
    level that all others reach is the highest that any order of filling gives.
    """
    one = F.lit(0)
    ranked = sizes.withColumn("place", F.row_number().over(Window.partitionBy(one).orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", most * F.col("source_size"))
    filled = Window.partitionBy(one).orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy(one)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (ranked.withColumn("level", left / open_weight)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")).cast("double"))
            .select("source", "source_size", "target"))


def with_buckets(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the ``bucket`` of each ``key``.

    Buckets follow the order of the keys and are measured by the source's
    ``mean_key``. With qualities from 0.05 to 1, none gets more than about a
    two-hundredth of a large source, whatever its quality.
    """
    means = sources.select(F.col("source").alias("_source"), "mean_key")
    bucket = F.floor(F.col("key") / (F.col("key") + F.col("mean_key")) * BUCKETS)
    return rows.join(means, F.col("source").eqNullSafe(F.col("_source"))).withColumn("bucket", bucket).drop("_source", "mean_key")


def mixture(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = (5, 2, 1), seed: int = 1,
            quality: Column | None = None) -> DataFrame:
    """Decide how often each document (``doc_id``, ``text``, ``source``) is taken.

    Returns per row ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of
    its source), ``copies`` and ``taken`` (copies times size). The draw depends
    on ids and ``seed`` only, so reruns agree; the document at a budget's end is
    taken if that comes closer to the target. Null and empty texts have size 0.
    A null source is a source of its own. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    rows = docs.select("doc_id", "source", size.alias("size"), "text").select(
        "doc_id", "source", "size", F.greatest(F.lit(0.05), F.coalesce(quality if quality is not None else plain_quality(
            F.col("text"), F.col("size")), F.lit(0.5))).alias("quality"), uniform.alias("uniform"))
    rows = stored(rows.select("doc_id", "source", "size", (-F.log("uniform") / F.col("quality")).alias("key")), "sizes")
    sources = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("key").alias("mean_key")), "sources")
    rows = with_buckets(rows, sources)
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(sources.drop("mean_key"), share, most, weights)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    budget = stored(
        buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))).alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select("b.source", "bucket", "before", "source_size", "target"), "budgets")
    inside = Window.partitionBy("r.source", "r.bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    drawn = F.col("done") + F.col("size") / 2 <= F.col("target") - F.col("epochs") * F.col("source_size")
    return (rows.alias("r").join(budget.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.bucket") == F.col("b.bucket")))
            .withColumn("done", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .withColumn("epochs", epochs)
            .withColumn("copies", (F.col("epochs") + F.when(drawn & (F.col("target") > F.col("epochs") * F.col("source_size")), 1).otherwise(0)).cast("int"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
