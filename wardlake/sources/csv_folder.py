"""Reading a folder of CSV exports as numbered records.

Files may be of any size: they are read in blocks, and a record may begin in one
block and end in the next. A line break belongs to a record if it stands inside
double quotes, which the number of quotes before it in the file tells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _escaped_path(spark: SparkSession, path: str) -> str:
    """The folder's full path without scheme and host, with special characters escaped as in file addresses."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toUri().getRawPath()


def csv_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all CSV files under ``folder``: ``file_name``, ``record_no`` and the raw ``record``.

    ``file_name`` is relative to the folder and ``record_no`` counts from 0, the
    header. Blank lines between records do not count. Lines may end in LF or
    CRLF. A missing folder is an error. A quote that is never closed makes the
    rest of its file one record.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), quotes.alias("quotes"),
                     (~F.col("value").isin("", "\r")).alias("filled")))
    # A block has a bounded size, so the windows over its lines have one too.
    in_block = Window.partitionBy("file", "block").orderBy("at")
    lines = lines.withColumn("odd", (F.sum("quotes").over(in_block) - F.col("quotes")) % 2)

    blocks = lines.groupBy("file", "block").agg(
        (F.sum("quotes") % 2).alias("quotes"),
        F.count_if(F.col("filled") & (F.col("odd") == 0)).alias("outside"),
        F.count_if(F.col("filled") & (F.col("odd") == 1)).alias("inside"))
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = blocks.withColumn("quoted", (F.sum("quotes").over(in_file) - F.col("quotes")) % 2)
    begun = F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside"))
    blocks = blocks.withColumn("begun", begun).select(
        "file", "block", "quoted", (F.sum("begun").over(in_file) - F.col("begun")).alias("before"))

    begins = F.col("filled") & (F.col("odd") == F.col("quoted"))
    numbered = (lines.join(blocks, ["file", "block"])
                .where(F.col("filled") | (F.col("odd") != F.col("quoted")))
                .withColumn("record_no", F.col("before") + F.sum(begins.cast("bigint")).over(in_block) - 1))
    records = numbered.groupBy("file", "record_no").agg(
        F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("lines"))
    root = _escaped_path(spark, folder).rstrip("/")
    path = F.regexp_replace("file", "^[^:/]+:(//[^/]*)?", "")
    name = F.url_decode(F.replace(F.substring(path, len(root) + 2, 1 << 20), F.lit("+"), F.lit("%2B")))
    return records.select(
        name.alias("file_name"), "record_no",
        F.regexp_replace(F.array_join("lines.value", "\n"), r"\r\z", "").alias("record"))
