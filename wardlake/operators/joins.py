"""Join and numbering helpers that stay distributed whatever the data's shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.session import cut_lineage

def sequential_index(df: DataFrame, order_by: Sequence[str] | None, name: str,
                     partitions: int = 64) -> DataFrame:
    """Add a contiguous 0-based index, without a global window.

    With ``order_by`` rows are range-partitioned and sorted first, so the index
    follows that order; without it the index follows the current partitions
    (any order, but each row gets exactly one index). Each row's position in
    its partition comes from ``monotonically_increasing_id`` and each
    partition's offset from a table of partition sizes (one row per
    partition). The input is checkpointed first so both uses see the same rows
    in the same partitions.
    """
    if order_by:
        df = df.repartitionByRange(partitions, *order_by).sortWithinPartitions(*order_by)
    ranged = df.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + local)
    return out.drop("_pid", "_mid", "_offset")
