"""Ward monitoring over landed events: patient status, alert episodes, warning quality, repeated deliveries.

Each job takes the folder holding the input tables. The DuckDB statements state
the same results independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.clinical import HIGH_RISK_FROM, abnormal_vitals_flag, sepsis_risk_category
from wardlake.plans.tables import SILVER_SQL, bronze_events, silver_rows
from wardlake.schemas import BRONZE_COLUMNS, VITAL_COLUMNS
from wardlake.session import fresh_dir

STATUS_COLUMNS = ("department", "admission_type", *VITAL_COLUMNS, "sepsis_risk_score")

# Abnormal readings of a patient at most this far apart belong to one episode.
EPISODE_GAP_HOURS = 12

# What a new delivery of the same event changes, in the order that tells which came first.
DELIVERY_COLUMNS = ("ingestion_time", "landing_file", "event_time")


def _latest_known(name: str) -> Column:
    """The value at the latest time at which it is known; the largest one if several share that time."""
    known = F.when(F.col(name).isNotNull(), F.struct("event_timestamp", name))
    return F.max(known)[name].alias(name)


def patient_status(silver: DataFrame) -> DataFrame:
    """One row per patient: each measure's last known value, and the flag and risk band of the values shown."""
    known = silver.where("patient_id is not null and event_timestamp is not null")
    latest = known.groupBy("patient_id").agg(
        F.max("event_timestamp").alias("last_event_timestamp"), *[_latest_known(c) for c in STATUS_COLUMNS])
    return latest.withColumns({"abnormal_vitals_flag": abnormal_vitals_flag(), "sepsis_risk_category": sepsis_risk_category()})


def patient_status_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known vitals, risk and ward of every patient."""
    return patient_status(silver_rows(spark, tables_dir))


PATIENT_STATUS_BOARD_SQL = SILVER_SQL + """, latest AS (
  SELECT patient_id, max(event_timestamp) AS last_event_timestamp,
""" + ",\n".join(
    f"    (max({{'at': event_timestamp, 'v': {c}}}) FILTER (WHERE {c} IS NOT NULL)).v AS {c}" for c in STATUS_COLUMNS) + """
  FROM silver WHERE patient_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY patient_id
)
SELECT *,
  CASE WHEN heart_rate > 120 OR respiratory_rate > 24 OR spo2_pct < 92
            OR temperature_c > 38.0 OR systolic_bp < 90 THEN 1 ELSE 0 END AS abnormal_vitals_flag,
  CASE WHEN sepsis_risk_score >= 0.7 THEN 'HIGH'
       WHEN sepsis_risk_score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS sepsis_risk_category
FROM latest
"""


def vitals_episodes(silver: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """Join abnormal readings of a patient that are at most ``gap_hours`` apart into episodes.

    Readings within one slot of ``gap_hours`` always belong together, so they are
    added up before the shuffle, and the window over a patient holds one row per
    slot, however many readings the patient has.
    """
    abnormal = silver.where("abnormal_vitals_flag = 1 and patient_id is not null and event_timestamp is not null")
    slots = abnormal.groupBy("patient_id", F.floor(F.unix_seconds("event_timestamp") / (gap_hours * 3600)).alias("slot")).agg(
        F.min("event_timestamp").alias("begin"), F.max("event_timestamp").alias("end"),
        F.count("*").alias("readings"), F.max("sepsis_risk_score").alias("risk"))
    in_time = Window.partitionBy("patient_id").orderBy("slot")
    pause = F.unix_micros("begin") - F.unix_micros(F.lag("end").over(in_time))
    marked = slots.withColumn("starts", F.coalesce(pause > gap_hours * 3_600_000_000, F.lit(True)).cast("int"))
    return (marked.withColumn("episode", F.sum("starts").over(in_time)).groupBy("patient_id", "episode")
            .agg(F.min("begin").alias("episode_start"), F.max("end").alias("episode_end"),
                 F.sum("readings").alias("abnormal_readings"), F.max("risk").alias("max_sepsis_risk_score"))
            .drop("episode"))


def abnormal_vitals_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of abnormal vitals of every patient."""
    return vitals_episodes(silver_rows(spark, tables_dir))


ABNORMAL_VITALS_EPISODES_SQL = SILVER_SQL + """, marked AS (
  SELECT patient_id, event_timestamp, sepsis_risk_score,
    CASE WHEN event_timestamp <= lag(event_timestamp) OVER w + INTERVAL 12 HOUR THEN 0 ELSE 1 END AS starts
  FROM silver
  WHERE abnormal_vitals_flag = 1 AND patient_id IS NOT NULL AND event_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY event_timestamp)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY patient_id ORDER BY event_timestamp RANGE UNBOUNDED PRECEDING) AS episode
  FROM marked
)
SELECT patient_id, min(event_timestamp) AS episode_start, max(event_timestamp) AS episode_end,
  count(*) AS abnormal_readings, max(sepsis_risk_score) AS max_sepsis_risk_score
FROM numbered GROUP BY patient_id, episode
"""


def warning_quality(silver: DataFrame) -> DataFrame:
    """How often each warning signal was raised before deterioration, and without it, per department."""
    signals = {
        "abnormal_vitals": F.col("abnormal_vitals_flag") == 1,
        "nurse_alert": F.col("nurse_alert") == 1,
        "high_sepsis_risk": F.col("sepsis_risk_score") >= HIGH_RISK_FROM,
    }
    worse = F.col("deterioration_next_12h") == 1
    counts = []
    for name, signal in signals.items():
        raised = F.coalesce(signal, F.lit(False))
        counts.append(F.struct(
            F.lit(name).alias("signal"),
            F.count_if(raised & worse).alias("true_positives"), F.count_if(raised & ~worse).alias("false_positives"),
            F.count_if(~raised & worse).alias("false_negatives"), F.count_if(~raised & ~worse).alias("true_negatives")))
    rows = (silver.where("deterioration_next_12h in (0, 1)").groupBy("department").agg(F.array(*counts).alias("signals"))
            .select("department", F.inline("signals")))

    def share(part: str, other: str) -> Column:
        return F.try_divide(F.col(part), F.col(part) + F.col(other))

    return rows.select(
        "signal", "department", "true_positives", "false_positives", "false_negatives", "true_negatives",
        share("true_positives", "false_negatives").alias("sensitivity"),
        share("true_negatives", "false_positives").alias("specificity"),
        share("true_positives", "false_positives").alias("precision"))


def warning_signal_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensitivity, specificity and precision of three warning signals per department."""
    return warning_quality(silver_rows(spark, tables_dir))


WARNING_SIGNAL_EVALUATION_SQL = SILVER_SQL + """, raised AS (
  SELECT department, deterioration_next_12h = 1 AS worse, unnest([
    {'signal': 'abnormal_vitals', 'up': coalesce(abnormal_vitals_flag = 1, false)},
    {'signal': 'nurse_alert', 'up': coalesce(nurse_alert = 1, false)},
    {'signal': 'high_sepsis_risk', 'up': coalesce(sepsis_risk_score >= 0.7, false)}]) AS s
  FROM silver WHERE deterioration_next_12h IN (0, 1)
), counted AS (
  SELECT s.signal AS signal, department,
    count(*) FILTER (WHERE s.up AND worse) AS true_positives,
    count(*) FILTER (WHERE s.up AND NOT worse) AS false_positives,
    count(*) FILTER (WHERE NOT s.up AND worse) AS false_negatives,
    count(*) FILTER (WHERE NOT s.up AND NOT worse) AS true_negatives
  FROM raised GROUP BY ALL
)
SELECT *,
  true_positives / nullif(true_positives + false_negatives, 0) AS sensitivity,
  true_negatives / nullif(true_negatives + false_positives, 0) AS specificity,
  true_positives / nullif(true_positives + false_positives, 0) AS precision
FROM counted
"""


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event, as first delivered, with the number of its ``deliveries``.

    Rows are deliveries of one event if they agree in all but the
    :data:`DELIVERY_COLUMNS`; NULL agrees with NULL and comes last in time.
    """
    content = [c for c in events.columns if c not in DELIVERY_COLUMNS]
    order = [part for c in DELIVERY_COLUMNS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    grouped = events.groupBy(*content).agg(F.min(F.struct(*order)).alias("first"), F.count("*").alias("deliveries"))
    return grouped.select(*[F.col(f"first.{c}" if c in DELIVERY_COLUMNS else c) for c in events.columns], "deliveries")


def clean_redeliveries(events: DataFrame, kept_path: str, removed_path: str) -> DataFrame:
    """Write the first delivery of every event to one table and all other deliveries to another; return the first."""
    first_deliveries(events).write.parquet(kept_path)
    kept = events.sparkSession.read.parquet(kept_path)
    events.exceptAll(kept.select(events.columns)).write.parquet(removed_path)
    return kept


def redelivery_cleanup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed events without their repeated deliveries, which go to a side table."""
    root = out_dir or fresh_dir(spark, "deliveries")
    return clean_redeliveries(bronze_events(spark, tables_dir), f"{root}/events", f"{root}/removed")


_CONTENT_SQL = ", ".join(c for c in BRONZE_COLUMNS if c not in DELIVERY_COLUMNS)
REDELIVERY_CLEANUP_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY {_CONTENT_SQL}) AS deliveries
FROM bronze_events
QUALIFY row_number() OVER (PARTITION BY {_CONTENT_SQL}
  ORDER BY ingestion_time NULLS LAST, landing_file NULLS LAST, event_time NULLS LAST) = 1
"""
