"""File scans and sinks for the pipeline's layers.

Bronze is NDJSON under hourly folders, silver and gold are partitioned Parquet,
and the published reports are single ordered CSV files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_scan(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Read every NDJSON file under ``path`` (or several), at any depth.

    Without ``schema`` one union schema is inferred from all files (a full
    extra pass; pass a schema on large inputs). Directory names such as
    ``year=2025`` do not become columns. ``columns`` puts known fields first, in
    that order; other inferred fields follow.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    df = reader.schema(schema).json(path) if schema is not None else reader.json(path)
    df = df.drop("_corrupt_record") if "_corrupt_record" in df.columns else df
    if columns:
        known = [c for c in columns if c in df.columns]
        df = df.select(*known, *[c for c in df.columns if c not in set(known)])
    return df


def write_ndjson(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 mode: str = "overwrite", dynamic: bool = True, clustered: bool = False,
                 compression: str = "none") -> None:
    """Write NDJSON, keeping NULL fields as ``null``.

    With ``dynamic`` an overwrite replaces only the partitions present in
    ``df``, so re-writing a batch replaces its own files and nothing else.
    Rows are clustered by the partition columns first (AQE splits hot ones),
    so each folder gets few files; ``clustered`` says that ``df`` needs no such
    shuffle.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by and not clustered else df
    writer = (writer_df.write.mode(mode).option("ignoreNullFields", "false").option("compression", compression)
              .option("partitionOverwriteMode", "dynamic" if dynamic else "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_partitioned_parquet(df: DataFrame, path: str, partition_by: Sequence[str],
                              replace_all: bool = True,
                              clustered: bool = False) -> None:
    """Write a Parquet layer partitioned by ``partition_by``.

    ``replace_all`` replaces the whole table; otherwise only partitions present
    in ``df`` are replaced. Rows are rebalanced on the partition columns so
    each folder gets few, evenly sized files even when one value is hot.
    ``clustered`` says that ``df`` is already rebalanced on the partition
    columns, or comes from an aggregate whose few rows need no other shuffle.
    """
    shaped = df if clustered else df.hint("rebalance", *partition_by)
    (shaped.write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
     .partitionBy(*partition_by).parquet(path))


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned Parquet table with its partition columns restored.

    Passing the table's ``schema`` keeps partition column types (for example
    ``event_date`` as date, text values with leading zeros as text) and lets an
    empty table be read.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        df = reader.schema(schema).parquet(path)
        return df.select(*schema.fieldNames())
    return reader.parquet(path)


def publish_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Publish a small result as one CSV file with a header, replacing the last one.

    Rows are written in ``order_by`` order, ascending with NULLs last. Only for
    aggregates whose size is bounded by their groups, since one task writes it.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*[F.asc_nulls_last(c) for c in order_by])
    (one.write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_published_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by :func:`publish_csv` back with its schema, in file order."""
    return (spark.read.schema(schema).option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", "true").csv(path))


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV with every column as text; quoted newlines allowed."""
    return (spark.read.option("header", "true").option("escape", '"')
            .option("multiLine", "true").csv(path))


# Folder name Spark gives a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def date_folder(path: str, date: date | None, column: str = "event_date") -> str:
    """Folder of one date in a table partitioned first by ``column``."""
    return f"{path}/{column}={NULL_PARTITION if date is None else date.isoformat()}"


def sub_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in files.listStatus(target) if s.isDirectory()] if files.exists(target) else []


def disk_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a disk, or None where only Spark reaches the storage."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    place = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    return place.getPath() if place.getScheme() == "file" else None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote earlier in the same run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def read_date_partitions(spark: SparkSession, path: str, dates: Sequence, schema: T.StructType,
                         column: str = "event_date") -> DataFrame:
    """Read only the ``column=<date>`` folders of a table partitioned first by a date.

    Listing just those folders keeps the cost of reading a few touched dates
    independent of how many dates the table holds. A ``None`` date reads the
    NULL partition. Every listed folder must exist.
    """
    folders = [date_folder(path, d, column) for d in dates]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())
