"""Exact order statistics (k-th smallest values) without sorting a column in one task.

Spark's exact ``median``/``percentile`` keep every value of a group in one
aggregation buffer. Here equal values are counted first, so a value that fills
half of a column is one row. The counts are dealt into ranges of values and
summed up within each range; a small table with the size of every range says how
many values lie before it. One path serves inputs of every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.session import cut_lineage


def kth_values(long: DataFrame, ranks: dict[str, list[int]]) -> dict[tuple[str, int], float]:
    """Exact k-th smallest values (0-based ``ranks``) per group.

    ``long`` has columns ``group`` (string) and ``value`` (no NULLs). Returns
    ``{(group, rank): value}``. Ranks must be below the group's count.
    """
    counts = long.groupBy("group", "value").agg(F.count(F.lit(1)).alias("n"))
    # Written once, so that both uses below see the same ranges.
    ranged = cut_lineage(counts.repartitionByRange("group", "value").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("group", "range").agg(F.sum("n").alias("size")).select(
        "group", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    wanted = long.sparkSession.createDataFrame([(g, k) for g, ks in ranks.items() for k in ks], "group string, rank long")
    through = F.col("before") + F.sum("n").over(Window.partitionBy("group", "range").orderBy("value"))
    found = (ranged.join(sizes, ["group", "range"]).withColumn("through", through)
             .join(F.broadcast(wanted), "group")  # a few ranks per group
             .where((F.col("rank") < F.col("through")) & (F.col("rank") >= F.col("through") - F.col("n"))))
    return {(r["group"], r["rank"]): r["value"] for r in found.select("group", "rank", "value").collect()}


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(group, value)`` rows: every non-NULL value of ``columns`` as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias("group"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column: the middle value, or the mean of the two middle values."""
    long = long_values(df, columns)
    counts = {r["group"]: r["n"] for r in long.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranks = {c: sorted({(counts[c] - 1) // 2, counts[c] // 2}) for c in columns if counts.get(c)}
    values = kth_values(long, ranks) if ranks else {}
    out: dict[str, float | None] = {}
    for c in columns:
        n = counts.get(c, 0)
        out[c] = None if n == 0 else (values[(c, (n - 1) // 2)] + values[(c, n // 2)]) / 2
    return out
