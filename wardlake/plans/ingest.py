"""Ingest jobs over raw source CSV records: parsing, headers, cells, types, ids.

``csv_to_bronze`` is the whole ingest: it turns every data record into one
bronze event (source columns typed, pseudonymous id and provenance added) and
lands the events as hourly NDJSON batches of 25.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators import ingest
from wardlake.operators.joins import sequential_index
from wardlake.operators.reports import running_total
from wardlake.plans.tables import csv_records
from wardlake.session import fresh_dir
from wardlake.sources.files import json_scan
from wardlake.sources.landing import land_run

# Provenance defaults of the ingest.
DEFAULT_SOURCE_NAME = "Ward Deterioration Feed"
DEFAULT_SIMULATION_TYPE = "iot_csv_replay"
BATCH_SIZE = 25

PROVENANCE_COLUMNS = ("source_dataset", "simulation_type", "batch_id", "cycle", "ingestion_time")


def iso_utc(moment: datetime) -> str:
    """ISO-8601 UTC text ending in 'Z' (microseconds kept when present)."""
    text = moment.astimezone(timezone.utc).replace(tzinfo=None).isoformat()
    return f"{text}Z"


def csv_record_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data record and header position, with the unquoted cell text."""
    return ingest.record_cells(ingest.aligned_records(csv_records(spark, tables_dir)))


def header_sanitize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file and header position: raw name and unique sanitized name."""
    return ingest.headers(csv_records(spark, tables_dir))


def _values(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = csv_record_parse(spark, tables_dir)
    return cells.select("file_name", "record_no", "column_name",
                        ingest.clean_value(F.col("cell")).alias("value"))


def null_token_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data cell: stripped text, NULL for missing-value tokens."""
    return _values(spark, tables_dir)


def cell_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One inferred type per source file and column, with value counts; files without records have text columns."""
    types = ingest.infer_column_types(_values(spark, tables_dir))
    names = ingest.headers(csv_records(spark, tables_dir)).select("file_name", "column_name").distinct()
    return names.join(types, ["file_name", "column_name"], "left").fillna(
        {"inferred_type": "string", "non_null_values": 0, "null_values": 0})


def patient_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudonymous patient id of every data record, from its row number."""
    data = csv_records(spark, tables_dir).filter(F.col("record_no") >= 1)
    row = (F.col("record_no") - 1).cast("bigint")
    return data.select("file_name", "record_no", row.alias("csv_row_number"),
                       ingest.patient_surrogate_key(row).alias("sim_patient_id"))


PATIENT_SURROGATE_KEY_SQL = """
SELECT file_name, record_no, record_no - 1 AS csv_row_number,
  'P-' || substr(sha256('hospital_clinical_deterioration:' || CAST(record_no - 1 AS VARCHAR)), 1, 12)
    AS sim_patient_id
FROM csv_records WHERE record_no >= 1
"""


def provenance(aligned: DataFrame, source_name: str, simulation_type: str, batch_id: Column,
               ingestion_time: str) -> dict[str, Column]:
    """Provenance columns for records with cleaned cells.

    A non-NULL source value of a column of the same name wins over the default.
    """
    defaults = {
        "source_dataset": (F.lit(source_name), "string"),
        "simulation_type": (F.lit(simulation_type), "string"),
        "batch_id": (batch_id.cast("bigint"), "bigint"),
        "cycle": (F.lit(0).cast("bigint"), "bigint"),
        "ingestion_time": (F.lit(ingestion_time), "string"),
    }
    out = {}
    for name, (default, dtype) in defaults.items():
        source = ingest.lookup(F.col("column_names"), F.col("cells"), name)
        out[name] = F.coalesce(source.try_cast(dtype), default)
    return out


def provenance_stamp(spark: SparkSession, tables_dir: str, source_name: str = DEFAULT_SOURCE_NAME,
                     simulation_type: str = DEFAULT_SIMULATION_TYPE, batch_id: int = 1,
                     now: datetime | None = None) -> DataFrame:
    """Every data record with source name, ingest mode, batch id, cycle and ingestion time."""
    aligned = ingest.aligned_records(csv_records(spark, tables_dir)).withColumn(
        "cells", F.transform("cells", lambda c: ingest.clean_value(c)))
    stamp = iso_utc(now or datetime.now(timezone.utc))
    cols = provenance(aligned, source_name, simulation_type, F.lit(batch_id), stamp)
    return aligned.select("file_name", "record_no", *[cols[c].alias(c) for c in PROVENANCE_COLUMNS])


def _merge_types(types: list[str]) -> str:
    """How the column types of the files that have values combine into one."""
    kinds = set(types)
    if len(kinds) == 1:
        return kinds.pop()
    if kinds <= {"bigint", "double"}:
        return "double"
    return "string"


def _typed(value: Column, dtype: str) -> Column:
    """A cleaned cell value as the column's type; text columns keep a canonical text."""
    kind = ingest.value_kind(value)
    if dtype == "boolean":
        return F.lower(value) == "true"
    if dtype in ("bigint", "double"):
        return value.try_cast(dtype)
    return (F.when(kind == "boolean", F.lower(value))
            .when(kind == "integer", F.coalesce(value.try_cast("bigint").cast("string"), value))
            .when(kind == "decimal", value.try_cast("double").cast("string"))
            .otherwise(value))


def batch_numbers(aligned: DataFrame, records: DataFrame, batch_size: int = BATCH_SIZE,
                  first_batch: int = 1) -> DataFrame:
    """Number aligned records in batches of ``batch_size`` in (file, record) order.

    Files are indexed in name order and each file's first batch follows the
    batches of the files before it, so the numbering needs only a table of one
    row per file (counted from the raw ``records``, no parsing) rather than a
    global window over records.
    """
    files = records.where(F.col("record_no") >= 1).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_records"))
    files = files.withColumn("_batches", F.ceil(F.col("_records") / F.lit(batch_size)))
    indexed = sequential_index(files, ["file_name"], "_file_index")
    offsets = running_total(indexed, "_file_index", "_batches", "_through").select(
        "file_name", (F.col("_through") - F.col("_batches")).alias("_offset"))
    numbered = aligned.join(offsets, "file_name")
    # Data records of a file are numbered from 1 (repeated records keep their own number).
    return numbered.withColumn(
        "batch_id", (F.col("_offset") + F.floor((F.col("record_no") - 1) / F.lit(batch_size))
                     + F.lit(first_batch)).cast("bigint")).drop("_offset")


# The ingest's own number of an event's batch. It names the landing folder and is not landed.
LANDING_BATCH = "_landing_batch"

ENVELOPE_ORDER = ("source_dataset", "simulation_type", "batch_id", "cycle", "csv_row_number",
                  "sim_patient_id", "ingestion_time")


def csv_events(records: DataFrame, source_name: str = DEFAULT_SOURCE_NAME,
               simulation_type: str = DEFAULT_SIMULATION_TYPE, now: datetime | None = None,
               first_batch: int = 1, aligned: DataFrame | None = None) -> DataFrame:
    """Bronze events, one per data record of raw CSV ``records``, and their :data:`LANDING_BATCH`.

    Each column of each file is typed from its cleaned values; a column typed
    differently by different files takes the common type (integers and
    decimals make double, other mixes text), and integers that a bigint cannot
    hold stay text. Events carry the envelope
    (provenance, ``csv_row_number``, a pseudonymous ``sim_patient_id``) and
    then the source columns, whose values win over the envelope's where names
    are equal; batches of 25 are numbered from ``first_batch``. The landing batch
    is that number even where a source value replaces ``batch_id``.
    """
    aligned = aligned if aligned is not None else ingest.aligned_records(records)
    values = ingest.record_cells(aligned).select(
        "file_name", "column_name", ingest.clean_value(F.col("cell")).alias("value"))
    too_long = (ingest.value_kind(F.col("value")) == "integer") & F.col("value").try_cast("bigint").isNull()
    values = values.withColumn("value", F.when(too_long, F.lit("text")).otherwise(F.col("value")))
    per_file = ingest.infer_column_types(values)
    # The column vocabulary of the headers: one entry per distinct column name.
    vocabulary = per_file.groupBy("column_name").agg(
        F.collect_set(F.when(F.col("non_null_values") > 0, F.col("inferred_type"))).alias("types")).collect()
    column_types = {r["column_name"]: _merge_types(sorted(r["types"])) for r in vocabulary}

    stamp = iso_utc(now or datetime.now(timezone.utc))
    # Clean every cell once; columns are then looked up by name in the clean array.
    numbered = batch_numbers(aligned, records, first_batch=first_batch).withColumn(
        "cells", F.transform("cells", lambda c: ingest.clean_value(c)))
    row = (F.col("record_no") - 1).cast("bigint")
    envelope = provenance(numbered, source_name, simulation_type, F.col("batch_id"), stamp)
    given_row, given_id = (ingest.lookup(F.col("column_names"), F.col("cells"), c) for c in ("csv_row_number", "sim_patient_id"))
    envelope["csv_row_number"] = F.coalesce(given_row.try_cast("bigint"), row)
    envelope["sim_patient_id"] = F.coalesce(given_id, ingest.patient_surrogate_key(row))
    source = {
        name: _typed(ingest.lookup(F.col("column_names"), F.col("cells"), name), dtype)
        for name, dtype in sorted(column_types.items()) if name not in envelope
    }
    return numbered.select(*[envelope[c].alias(c) for c in ENVELOPE_ORDER],
                           *[col.alias(name) for name, col in source.items()], F.col("batch_id").alias(LANDING_BATCH))


def csv_to_bronze(spark: SparkSession, records: DataFrame, prefix: str,
                  source_name: str = DEFAULT_SOURCE_NAME, simulation_type: str = DEFAULT_SIMULATION_TYPE,
                  now: datetime | None = None, first_batch: int = 1) -> DataFrame:
    """Turn raw CSV records into bronze events, land them under ``prefix``, return them as landed.

    Events land as NDJSON, numbered in batches of 25, in one folder of the run under
    the hourly folder of the run time.
    """
    now = now or datetime.now(timezone.utc)
    # Parsed records are read twice (column types, then events): parse once.
    aligned = ingest.aligned_records(records).persist(StorageLevel.MEMORY_AND_DISK)
    events = csv_events(records, source_name, simulation_type, now, first_batch, aligned)
    land_run(events, prefix, LANDING_BATCH, now, first_batch)
    aligned.unpersist()
    return json_scan(spark, prefix, schema=events.drop(LANDING_BATCH).schema)


def csv_to_bronze_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every source CSV record into landed bronze events; returns them as landed."""
    prefix = f"{out_dir or fresh_dir(spark, 'ingest')}/bronze/clinical_events"
    return csv_to_bronze(spark, csv_records(spark, tables_dir), prefix)
