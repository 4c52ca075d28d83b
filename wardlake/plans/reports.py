"""Row-level views and monitoring reports over bronze and silver.

Each job takes the folder holding the input tables and returns a DataFrame.
Where a job's result is fully determined, a DuckDB statement over the same
tables states it independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.clinical import (
    abnormal_vitals_flag,
    parse_event_date,
    parse_event_time,
    sepsis_risk_category,
)
from wardlake.operators import reports
from wardlake.operators.gold import outcome_flags
from wardlake.plans.tables import SILVER_SQL, bronze_events, silver_rows
from wardlake.schemas import AVERAGE_COLUMNS, FLAG_NAMES, VITAL_COLUMNS

_AVG_SQL = ",\n  ".join(f"round(avg({m}), 4) AS avg_{m}" for m in AVERAGE_COLUMNS)
_FLAG_SUMS_SQL = """
  CAST(sum(abnormal_vitals_flag) AS BIGINT) AS abnormal_vitals_count,
  CAST(sum(deterioration_next_12h) AS BIGINT) AS deterioration_next_12h_count,
  CAST(sum(nurse_alert) AS BIGINT) AS nurse_alert_count,
  CAST(sum(CASE WHEN sepsis_risk_score >= 0.7 THEN 1 ELSE 0 END) AS BIGINT) AS high_sepsis_risk_count"""


def abnormal_vitals_flagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed observation with its five vitals and the abnormal-vitals flag."""
    return bronze_events(spark, tables_dir).select(
        "landing_file", "batch_id", "csv_row_number", "patient_id", *VITAL_COLUMNS,
        abnormal_vitals_flag().alias("abnormal_vitals_flag"))


ABNORMAL_VITALS_FLAGGING_SQL = """
SELECT landing_file, batch_id, csv_row_number, patient_id,
  heart_rate, respiratory_rate, spo2_pct, temperature_c, systolic_bp,
  CASE WHEN heart_rate > 120 OR respiratory_rate > 24 OR spo2_pct < 92
            OR temperature_c > 38.0 OR systolic_bp < 90 THEN 1 ELSE 0 END AS abnormal_vitals_flag
FROM bronze_events
"""


def sepsis_risk_banding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed observation with its sepsis risk band."""
    return bronze_events(spark, tables_dir).select(
        "landing_file", "batch_id", "csv_row_number", "sepsis_risk_score",
        sepsis_risk_category().alias("sepsis_risk_category"))


SEPSIS_RISK_BANDING_SQL = """
SELECT landing_file, batch_id, csv_row_number, sepsis_risk_score,
  CASE WHEN sepsis_risk_score >= 0.7 THEN 'HIGH'
       WHEN sepsis_risk_score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS sepsis_risk_category
FROM bronze_events
"""


def event_time_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed event time with its parsed UTC timestamp and date."""
    return bronze_events(spark, tables_dir).select(
        "landing_file", "batch_id", "csv_row_number", "event_time",
        parse_event_time("event_time").alias("event_timestamp"),
        parse_event_date("event_time").alias("event_date"))


EVENT_TIME_PARSING_SQL = r"""
WITH parsed AS (
  SELECT landing_file, batch_id, csv_row_number, event_time,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END AS event_timestamp
  FROM bronze_events
)
SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM parsed
"""


def gold_outcome_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver row, the three 0/1 outcome flags that gold counts."""
    return outcome_flags(silver_rows(spark, tables_dir)).select(
        "batch_id", "csv_row_number", "event_date", "deterioration_next_12h_flag",
        "nurse_alert_flag", "high_sepsis_risk_flag")


GOLD_OUTCOME_FLAGS_SQL = SILVER_SQL + """
SELECT batch_id, csv_row_number, event_date,
  deterioration_next_12h AS deterioration_next_12h_flag,
  nurse_alert AS nurse_alert_flag,
  CASE WHEN sepsis_risk_score >= 0.7 THEN 1 ELSE 0 END AS high_sepsis_risk_flag
FROM silver_dated
"""


def unique_patients_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patient and device ids per event date and department."""
    return reports.unique_entities(silver_rows(spark, tables_dir), ("event_date", "department"), exact=False)


def unique_patients_devices_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct patient and device ids per event date and department."""
    return reports.unique_entities(silver_rows(spark, tables_dir), ("event_date", "department"), exact=True)


UNIQUE_PATIENTS_DEVICES_EXACT_SQL = SILVER_SQL + """
SELECT event_date, department, count(*) AS total_records,
  count(DISTINCT sim_patient_id) AS unique_patients,
  count(DISTINCT sim_device_id) AS unique_devices
FROM silver_dated GROUP BY event_date, department
"""


def measure_averages_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the 18 measures per department and admission type, whole period."""
    return reports.measure_averages(silver_rows(spark, tables_dir), ("department", "admission_type"))


MEASURE_AVERAGES_BY_DEPARTMENT_SQL = SILVER_SQL + f"""
SELECT department, admission_type, count(*) AS total_records,
  {_AVG_SQL}
FROM silver_dated GROUP BY department, admission_type
"""


def flag_rates_by_admission_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag counts and rates per admission type."""
    out = reports.flag_summary(silver_rows(spark, tables_dir), ("admission_type",))
    return out.select("admission_type", "total_records", *[f"{f}_count" for f in FLAG_NAMES],
                      *[f"{f}_rate" for f in FLAG_NAMES])


_RATES_SQL = ",\n  ".join(
    f"round({f}_count / total_records, 4) AS {f}_rate" for f in FLAG_NAMES)

FLAG_RATES_BY_ADMISSION_TYPE_SQL = SILVER_SQL + f"""
, grouped AS (
  SELECT admission_type, count(*) AS total_records, {_FLAG_SUMS_SQL}
  FROM silver_dated GROUP BY admission_type
)
SELECT *, {_RATES_SQL} FROM grouped
"""


def risk_category_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and abnormal-vitals rows per event date and sepsis band."""
    return reports.risk_category_daily_mix(silver_rows(spark, tables_dir))


RISK_CATEGORY_DAILY_MIX_SQL = SILVER_SQL + """
SELECT event_date, sepsis_risk_category, count(*) AS total_records,
  CAST(sum(abnormal_vitals_flag) AS BIGINT) AS abnormal_vitals_count
FROM silver_dated GROUP BY event_date, sepsis_risk_category
"""


def department_risk_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments and admission types ranked by next-12-hour deterioration rate."""
    return reports.department_risk_ranking(silver_rows(spark, tables_dir))


DEPARTMENT_RISK_RANKING_SQL = SILVER_SQL + """
, grouped AS (
  SELECT department, admission_type, count(*) AS total_records,
    CAST(sum(deterioration_next_12h) AS BIGINT) AS deterioration_next_12h_count,
    CAST(sum(abnormal_vitals_flag) AS BIGINT) AS abnormal_vitals_count
  FROM silver_dated GROUP BY department, admission_type
), rated AS (
  SELECT *, round(deterioration_next_12h_count / total_records, 4) AS deterioration_next_12h_rate,
    round(abnormal_vitals_count / total_records, 4) AS abnormal_vitals_rate
  FROM grouped
)
SELECT *, CAST(rank() OVER (ORDER BY deterioration_next_12h_rate DESC NULLS LAST) AS INTEGER)
  AS deterioration_rank
FROM rated
ORDER BY deterioration_rank, department NULLS LAST, admission_type NULLS LAST
"""


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in bronze, silver and gold, from one scan of bronze."""
    # Silver's row filter and gold's grouping keys, evaluated on bronze rows:
    # silver passes department and admission type through unchanged.
    return reports.layer_row_counts(
        bronze_events(spark, tables_dir),
        F.col("sim_patient_id").isNotNull(),
        [parse_event_date("event_time"), F.col("department"), F.col("admission_type"),
         sepsis_risk_category()])


LAYER_ROW_COUNTS_SQL = SILVER_SQL + """
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_events
UNION ALL SELECT 'silver', count(*) FROM silver_dated
UNION ALL SELECT 'gold', count(*) FROM (
  SELECT DISTINCT event_date, department, admission_type, sepsis_risk_category FROM silver_dated)
"""


def ingest_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch: events, files, last ingestion time and running total."""
    return reports.ingest_batch_audit(bronze_events(spark, tables_dir))


INGEST_BATCH_AUDIT_SQL = """
WITH per_batch AS (
  SELECT batch_id, count(*) AS events, count(DISTINCT landing_file) AS landing_files,
    max(TRY_CAST(replace(ingestion_time, 'Z', '') AS TIMESTAMP)) AS last_ingestion_time
  FROM bronze_events GROUP BY batch_id
)
SELECT batch_id, events, landing_files, last_ingestion_time,
  CAST(sum(events) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS running_total
FROM per_batch ORDER BY batch_id
"""


# Landing folder of a landed file: .../year=YYYY/month=MM/day=DD/hour=HH/...
_LANDING_DAY = r"year=(\d{4})/month=(\d{2})/day=(\d{2})"


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day and department: how many landed events belong to earlier days.

    Late events make the incremental refresh rebuild old gold dates; this
    report shows how much of each day's landing is late and by how many days.
    The landing day comes from the landed file's folder; events without a
    parseable event time count as landed but not as dated.
    """
    bronze = bronze_events(spark, tables_dir)
    landing_day = F.make_date(*[F.regexp_extract("landing_file", _LANDING_DAY, i).try_cast("int") for i in (1, 2, 3)])
    days_late = F.datediff(landing_day, parse_event_date("event_time"))
    return bronze.select(landing_day.alias("landing_date"), "department", days_late.alias("_late")).groupBy(
        "landing_date", "department").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("_late").alias("dated_events"),
        F.count_if(F.col("_late") >= 1).alias("late_events"),
        F.max("_late").alias("max_days_late"),
    ).withColumn("late_share", F.round(F.col("late_events") / F.col("dated_events"), 4))


LATE_LANDING_REPORT_SQL = r"""
WITH landed AS (
  SELECT make_date(CAST(regexp_extract(landing_file, 'year=(\d{4})', 1) AS INTEGER),
                   CAST(regexp_extract(landing_file, 'month=(\d{2})', 1) AS INTEGER),
                   CAST(regexp_extract(landing_file, 'day=(\d{2})', 1) AS INTEGER)) AS landing_date,
    department,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         THEN CAST(TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) AS DATE) END AS event_date
  FROM bronze_events
), lateness AS (
  SELECT landing_date, department, date_diff('day', event_date, landing_date) AS late FROM landed
)
SELECT landing_date, department, count(*) AS events, count(late) AS dated_events,
  count(*) FILTER (WHERE late >= 1) AS late_events, CAST(max(late) AS INTEGER) AS max_days_late,
  round(count(*) FILTER (WHERE late >= 1) / count(late) + 1e-9, 4) AS late_share
FROM lateness GROUP BY landing_date, department
"""

# Values devices report instead of a measurement (heart rate 999, SpO2 -1,
# temperature 0); the abnormal-vitals rule compares them like real values.
HEART_RATE_SENTINEL = 999.0
SPO2_SENTINEL = -1.0
TEMPERATURE_SENTINEL = 0.0


def sentinel_vitals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date and device: silver rows carrying device sentinel vitals.

    ``sentinel_only_alerts`` counts rows flagged abnormal only because of a
    sentinel: with the sentinels read as missing, no threshold is crossed.
    """
    silver = silver_rows(spark, tables_dir)
    hr = F.col("heart_rate") == HEART_RATE_SENTINEL
    spo2 = F.col("spo2_pct") == SPO2_SENTINEL
    temp = F.col("temperature_c") == TEMPERATURE_SENTINEL
    without = abnormal_vitals_flag(
        F.when(~hr, F.col("heart_rate")), "respiratory_rate", F.when(~spo2, F.col("spo2_pct")),
        F.when(~temp, F.col("temperature_c")), "systolic_bp")
    return silver.groupBy("event_date", "sim_device_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(hr).alias("heart_rate_sentinels"),
        F.count_if(spo2).alias("spo2_sentinels"),
        F.count_if(temp).alias("temperature_sentinels"),
        F.count_if((F.col("abnormal_vitals_flag") == 1) & (without == 0)).alias("sentinel_only_alerts"))


SENTINEL_VITALS_REPORT_SQL = SILVER_SQL + """
SELECT event_date, sim_device_id, count(*) AS total_records,
  count(*) FILTER (WHERE heart_rate = 999) AS heart_rate_sentinels,
  count(*) FILTER (WHERE spo2_pct = -1) AS spo2_sentinels,
  count(*) FILTER (WHERE temperature_c = 0) AS temperature_sentinels,
  count(*) FILTER (WHERE abnormal_vitals_flag = 1 AND NOT coalesce(
      (CASE WHEN heart_rate = 999 THEN NULL ELSE heart_rate END) > 120
      OR respiratory_rate > 24
      OR (CASE WHEN spo2_pct = -1 THEN NULL ELSE spo2_pct END) < 92
      OR (CASE WHEN temperature_c = 0 THEN NULL ELSE temperature_c END) > 38.0
      OR systolic_bp < 90, FALSE)) AS sentinel_only_alerts
FROM silver_dated GROUP BY event_date, sim_device_id
"""


def landing_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch: repeated event lines and rows that a retried file landed again.

    Silver keeps every landed row, so both kinds of repeats are counted twice
    in silver and gold; this report measures how many. Identical lines are
    grouped first (one row per distinct line per file, with its copies), which
    also collapses a line repeated many times before any shuffle.
    """
    bronze = bronze_events(spark, tables_dir)
    fields = [c for c in bronze.columns if c != "landing_file"]
    lines = bronze.groupBy("batch_id", "landing_file", *[c for c in fields if c != "batch_id"]).agg(
        F.count(F.lit(1)).alias("_copies"))
    retry = F.col("landing_file").endswith("_retry.json")
    return lines.groupBy("batch_id").agg(
        F.sum("_copies").alias("events"),
        F.count_distinct("landing_file").alias("landing_files"),
        F.sum(F.col("_copies") - 1).alias("repeated_lines"),
        F.coalesce(F.sum(F.when(retry, F.col("_copies"))), F.lit(0)).alias("retried_rows"))


LANDING_DUPLICATES_REPORT_SQL = """
WITH lines AS (
  SELECT *, count(*) AS copies FROM bronze_events GROUP BY ALL
)
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS events, count(DISTINCT landing_file) AS landing_files,
  CAST(sum(copies - 1) AS BIGINT) AS repeated_lines,
  CAST(coalesce(sum(CASE WHEN ends_with(landing_file, '_retry.json') THEN copies END), 0) AS BIGINT)
    AS retried_rows
FROM lines GROUP BY batch_id
"""
