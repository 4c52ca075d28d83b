"""Column lists and schemas of the pipeline's layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Vitals, labs and scores that silver stores as double.
DOUBLE_COLUMNS = (
    "heart_rate", "respiratory_rate", "spo2_pct", "temperature_c",
    "systolic_bp", "diastolic_bp", "oxygen_flow", "wbc_count", "lactate",
    "creatinine", "crp_level", "hemoglobin", "sepsis_risk_score",
    "baseline_risk_score",
)

# Ids, counts and labels that silver stores as int.
INT_COLUMNS = (
    "patient_id", "hour_from_admission", "mobility_score", "nurse_alert", "age",
    "comorbidity_index", "los_hours", "deterioration_event",
    "deterioration_within_12h_from_admission", "deterioration_hour",
    "deterioration_next_12h", "batch_id", "cycle", "csv_row_number",
)

# Vitals tested by the abnormal-vitals rule.
VITAL_COLUMNS = ("heart_rate", "respiratory_rate", "spo2_pct", "temperature_c", "systolic_bp")

# Measures averaged into gold: the doubles, then four patient measures.
AVERAGE_COLUMNS = DOUBLE_COLUMNS + ("age", "mobility_score", "comorbidity_index", "los_hours")

# Flags counted into gold, with the silver column each one derives from.
FLAG_NAMES = ("abnormal_vitals", "deterioration_next_12h", "nurse_alert", "high_sepsis_risk")

GOLD_KEYS = ("event_date", "department", "admission_type", "sepsis_risk_category")
DASHBOARD_KEYS = ("department", "admission_type", "sepsis_risk_category")
FEATURE_KEYS = ("time_index", "department", "admission_type")

# Vitals reported on the dashboard and in the hourly features.
DASHBOARD_VITALS = ("heart_rate", "respiratory_rate", "spo2_pct", "temperature_c")

# Envelope fields the ingest adds in front of the source columns.
ENVELOPE_COLUMNS = (
    "source_dataset", "simulation_type", "batch_id", "cycle", "csv_row_number",
    "sim_patient_id", "sim_device_id", "sim_gateway_id", "department",
    "event_time", "ingestion_time",
)

# Landed event fields in their usual order, with the types JSON inference
# gives them.
BRONZE_SCHEMA = T.StructType([
    T.StructField("source_dataset", T.StringType()),
    T.StructField("simulation_type", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("cycle", T.LongType()),
    T.StructField("csv_row_number", T.LongType()),
    T.StructField("sim_patient_id", T.StringType()),
    T.StructField("sim_device_id", T.StringType()),
    T.StructField("sim_gateway_id", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("ingestion_time", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("admission_type", T.StringType()),
    T.StructField("hour_from_admission", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in DOUBLE_COLUMNS],
    T.StructField("mobility_score", T.LongType()),
    T.StructField("nurse_alert", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("comorbidity_index", T.LongType()),
    T.StructField("los_hours", T.StringType()),
    T.StructField("deterioration_event", T.LongType()),
    T.StructField("deterioration_within_12h_from_admission", T.LongType()),
    T.StructField("deterioration_hour", T.LongType()),
    T.StructField("deterioration_next_12h", T.LongType()),
    T.StructField("ward_note", T.StringType()),
])

# The same with clinical values as text. An ingest lands a column as quoted text
# once a single file fills it with text, and silver converts numbers and text alike.
STREAM_SCHEMA = T.StructType([
    T.StructField(f.name, f.dataType if f.name in ENVELOPE_COLUMNS else T.StringType()) for f in BRONZE_SCHEMA.fields])

BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

# Clinical columns that source files bring, whatever their order or spelling.
SOURCE_COLUMNS = tuple(c for c in BRONZE_COLUMNS if c not in ENVELOPE_COLUMNS and c != "ward_note")


def _silver_type(field: T.StructField) -> T.DataType:
    if field.name in DOUBLE_COLUMNS:
        return T.DoubleType()
    if field.name in INT_COLUMNS:
        return T.IntegerType()
    return field.dataType


# Silver: bronze fields cast, then the derived columns.
SILVER_SCHEMA = T.StructType(
    [T.StructField(f.name, _silver_type(f)) for f in BRONZE_SCHEMA.fields]
    + [
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("abnormal_vitals_flag", T.IntegerType()),
        T.StructField("sepsis_risk_category", T.StringType()),
        T.StructField("silver_processed_at", T.TimestampType()),
    ]
)

DASHBOARD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in DASHBOARD_KEYS]
    + [T.StructField("total_records", T.LongType())]
    + [T.StructField(f"{f}_count", T.LongType()) for f in FLAG_NAMES]
    + [T.StructField(f"{f}_rate", T.DoubleType()) for f in FLAG_NAMES]
    + [T.StructField(f"avg_{v}", T.DoubleType()) for v in DASHBOARD_VITALS]
    + [T.StructField("avg_sepsis_risk_score", T.DoubleType())]
)

FEATURE_DATASET_SCHEMA = T.StructType(
    [T.StructField("time_index", T.IntegerType()),
     T.StructField("department", T.StringType()),
     T.StructField("admission_type", T.StringType()),
     T.StructField("total_records", T.LongType()),
     T.StructField("deterioration_cases", T.LongType()),
     T.StructField("abnormal_vitals_cases", T.LongType()),
     T.StructField("nurse_alert_cases", T.LongType()),
     T.StructField("high_sepsis_risk_cases", T.LongType()),
     T.StructField("avg_sepsis_risk_score", T.DoubleType())]
    + [T.StructField(f"avg_{v}", T.DoubleType()) for v in DASHBOARD_VITALS]
)
