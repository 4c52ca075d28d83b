"""Readers of the pipeline's input tables and the silver row set derived from them.

Input tables are Parquet files named ``<table>.parquet`` inside a folder:

* ``bronze_events`` - landed events, one row per NDJSON event line, with the
  ``landing_file`` they came from;
* ``csv_records`` - raw source CSV records, one row per physical record;
* ``feature_export`` - an exported hourly feature file, all cells text.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.silver import bronze_to_silver
from wardlake.session import table_path


def bronze_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events with their ``landing_file``."""
    return spark.read.parquet(table_path(tables_dir, "bronze_events"))


def bronze_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed event fields only: ``landing_file`` is a path, not a field."""
    return bronze_events(spark, tables_dir).drop("landing_file")


def silver_rows(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Silver as derived from ``bronze_events`` (not written anywhere)."""
    return bronze_to_silver(bronze_fields(spark, tables_dir), now)


def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw source CSV records: ``file_name``, ``record_no`` (0 = header), ``record``."""
    return spark.read.parquet(table_path(tables_dir, "csv_records"))


def feature_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported hourly features as text cells."""
    return spark.read.parquet(table_path(tables_dir, "feature_export"))


def _int_text(col: str) -> str:
    stripped = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    return (rf"CASE WHEN regexp_full_match({stripped}, '[+-]?(\d+(\.\d*)?|\.\d+)') "
            rf"THEN TRY_CAST(trunc(TRY_CAST({stripped} AS DECIMAL(38,9))) AS INTEGER) END AS {col}")


# DuckDB definition of silver over the bronze_events table, used as the
# independent statement the Spark silver step is tested against. Other report queries
# start from this common table expression.
SILVER_SQL = f"""
WITH silver AS (
  SELECT
    source_dataset, simulation_type,
    TRY_CAST(batch_id AS INTEGER) AS batch_id,
    TRY_CAST(cycle AS INTEGER) AS cycle,
    TRY_CAST(csv_row_number AS INTEGER) AS csv_row_number,
    sim_patient_id, sim_device_id, sim_gateway_id, department, event_time, ingestion_time,
    TRY_CAST(patient_id AS INTEGER) AS patient_id,
    admission_type,
    TRY_CAST(trunc(hour_from_admission) AS INTEGER) AS hour_from_admission,
    heart_rate, respiratory_rate, spo2_pct, temperature_c, systolic_bp, diastolic_bp,
    oxygen_flow, wbc_count, lactate, creatinine, crp_level, hemoglobin,
    sepsis_risk_score, baseline_risk_score,
    TRY_CAST(mobility_score AS INTEGER) AS mobility_score,
    {_int_text("nurse_alert")},
    TRY_CAST(age AS INTEGER) AS age,
    TRY_CAST(comorbidity_index AS INTEGER) AS comorbidity_index,
    {_int_text("los_hours")},
    TRY_CAST(deterioration_event AS INTEGER) AS deterioration_event,
    TRY_CAST(deterioration_within_12h_from_admission AS INTEGER) AS deterioration_within_12h_from_admission,
    TRY_CAST(deterioration_hour AS INTEGER) AS deterioration_hour,
    TRY_CAST(deterioration_next_12h AS INTEGER) AS deterioration_next_12h,
    ward_note,
    CASE WHEN regexp_full_match(event_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z')
         THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END AS event_timestamp,
    CASE WHEN heart_rate > 120 OR respiratory_rate > 24 OR spo2_pct < 92
              OR temperature_c > 38.0 OR systolic_bp < 90 THEN 1 ELSE 0 END AS abnormal_vitals_flag,
    CASE WHEN sepsis_risk_score >= 0.7 THEN 'HIGH'
         WHEN sepsis_risk_score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS sepsis_risk_category
  FROM bronze_events
  WHERE sim_patient_id IS NOT NULL
),
silver_dated AS (
  SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM silver
)
"""
