"""Expose layer folders as named catalog tables.

Registration behaves like a crawler: the table takes the folder's current
schema and partitions. A schema change re-creates the table definition (the
data stays, the tables are external); partitions that disappeared since the
last registration are reported, never silently dropped from the report.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


@dataclass
class Registration:
    """Outcome of registering one table."""

    name: str
    path: str
    data_format: str
    partition_columns: list[str]
    schema_changed: bool
    removed_partitions: list[str]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def table_schema(spark: SparkSession, path: str, data_format: str,
                 partition_columns: Sequence[str],
                 partition_types: dict[str, T.DataType] | None = None) -> T.StructType:
    """Data columns inferred from the files, then the partition columns.

    Partition columns are text unless ``partition_types`` says otherwise, so
    zero-padded folder values such as ``month=01`` keep their padding.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    data = reader.format(data_format).load(path).schema
    types = partition_types or {}
    fields = [f for f in data.fields if f.name not in set(partition_columns) and f.name != "_corrupt_record"]
    fields += [T.StructField(c, types.get(c, T.StringType())) for c in partition_columns]
    return T.StructType(fields)


def folder_columns(spark: SparkSession, path: str, data_format: str) -> list[str]:
    """Partition columns that the ``name=value`` folders under ``path`` hold, outermost first."""
    placeholder = "no column"
    files = spark.read.schema(T.StructType([T.StructField(placeholder, T.StringType())])).format(data_format).load(path)
    return [c for c in files.columns if c != placeholder]


def register_table(spark: SparkSession, name: str, path: str, data_format: str,
                   partition_columns: Sequence[str] = (), schema: T.StructType | None = None,
                   partition_types: dict[str, T.DataType] | None = None) -> Registration:
    """Register (or refresh) ``name`` as an external table over ``path``."""
    schema = schema or table_schema(spark, path, data_format, partition_columns, partition_types)
    previous = None
    schema_changed = True
    if spark.catalog.tableExists(name):
        old = spark.table(name).schema
        schema_changed = [(f.name, f.dataType) for f in old.fields] != [
            (f.name, f.dataType) for f in schema.fields]
        if partition_columns:
            # Partition specs are catalog metadata; keep the old list to compare.
            previous = {r[0] for r in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()}
        spark.sql(f"DROP TABLE {_quote(name)}")
    parts = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_columns)})" if partition_columns else ""
    spark.sql(f"CREATE TABLE {_quote(name)} ({_ddl(schema)}) USING {data_format}{parts} "
              f"LOCATION '{path}'")
    removed: list[str] = []
    if partition_columns:
        spark.catalog.recoverPartitions(name)
        if previous is not None:
            current = {r[0] for r in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()}
            removed = sorted(previous - current)
            if removed:
                log.warning("table %s lost %d partitions since its last registration: %s",
                            name, len(removed), ", ".join(removed))
    return Registration(name, path, data_format, list(partition_columns), schema_changed, removed)


def registration_summary(spark: SparkSession, layer: str, reg: Registration) -> DataFrame:
    """One row describing a registered layer table: partitions and rows it serves.

    ``partition_count`` is the number of distinct partition value combinations
    present in the table's rows, a NULL value counting as one value.
    """
    table = spark.table(_quote(reg.name))
    if reg.partition_columns:
        parts = F.count_distinct(F.struct(*[F.col(_quote(c)) for c in reg.partition_columns]))
    else:
        parts = F.lit(0)
    return table.agg(
        F.lit(layer).alias("layer"),
        F.lit(reg.name).alias("table_name"),
        F.lit(reg.data_format).alias("data_format"),
        F.array(*[F.lit(c) for c in reg.partition_columns]).cast("array<string>").alias("partition_columns"),
        parts.cast("bigint").alias("partition_count"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )
