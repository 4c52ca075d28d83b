"""Reports over silver and gold: dashboard, hourly features and monitoring views.

All of them are single ``groupBy().agg()`` plans with partial aggregation. The
two that need an order over groups (the risk ranking and the running ingest
total) work on bounded pre-aggregates so no window ever pulls an unbounded
input into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.casts import round_half_up
from wardlake.operators.gold import average_columns, flag_count_columns, outcome_flags, rate_columns
from wardlake.schemas import AVERAGE_COLUMNS, DASHBOARD_KEYS, DASHBOARD_VITALS, FEATURE_KEYS, FLAG_NAMES
from wardlake.session import cut_lineage


def dashboard_metrics(gold: DataFrame) -> DataFrame:
    """Re-aggregate gold over all dates, one row per department, admission type and band.

    Counts are summed. Rates and the sepsis score average are the unweighted
    mean of the already rounded daily gold values (4 places); the vital
    averages likewise, to 2 places. Distinct-count estimates are not summable
    and are left out.
    """
    sums = [F.sum("total_records").cast("bigint").alias("total_records")] + [
        F.sum(f"{f}_count").cast("bigint").alias(f"{f}_count") for f in FLAG_NAMES
    ]
    rates = [round_half_up(F.avg(f"{f}_rate"), 4).alias(f"{f}_rate") for f in FLAG_NAMES]
    vitals = [round_half_up(F.avg(f"avg_{v}"), 2).alias(f"avg_{v}") for v in DASHBOARD_VITALS]
    score = [round_half_up(F.avg("avg_sepsis_risk_score"), 4).alias("avg_sepsis_risk_score")]
    return gold.groupBy(*DASHBOARD_KEYS).agg(*sums, *rates, *vitals, *score)


def forecast_dataset(silver: DataFrame) -> DataFrame:
    """Hourly feature table per hour since admission, department and admission type.

    Rows without ``hour_from_admission`` are left out. Counts of next-12-hour
    deteriorations (the model's target), abnormal vitals, nurse alerts and HIGH
    risk rows; mean sepsis score (4 places) and four mean vitals (2 places).
    """
    df = silver.filter(F.col("hour_from_admission").isNotNull()).withColumn(
        "time_index", F.col("hour_from_admission").cast("int"))
    aggs = [
        F.count(F.lit(1)).alias("total_records"),
        F.sum(F.col("deterioration_next_12h").try_cast("int")).cast("bigint").alias("deterioration_cases"),
        F.sum(F.col("abnormal_vitals_flag").try_cast("int")).cast("bigint").alias("abnormal_vitals_cases"),
        F.sum(F.col("nurse_alert").try_cast("int")).cast("bigint").alias("nurse_alert_cases"),
        F.sum(F.when(F.col("sepsis_risk_category") == "HIGH", 1).otherwise(0))
        .cast("bigint").alias("high_sepsis_risk_cases"),
        round_half_up(F.avg("sepsis_risk_score"), 4).alias("avg_sepsis_risk_score"),
    ] + [round_half_up(F.avg(v), 2).alias(f"avg_{v}") for v in DASHBOARD_VITALS]
    return df.groupBy(*FEATURE_KEYS).agg(*aggs)


def flag_summary(silver: DataFrame, keys) -> DataFrame:
    """Row count, the four flag counts and their rates per ``keys``."""
    df = outcome_flags(silver)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_records"), *flag_count_columns())
    return out.withColumns(rate_columns())


def measure_averages(silver: DataFrame, keys) -> DataFrame:
    """Row count and the rounded mean of each of the 18 measures per ``keys``."""
    cols = set(silver.columns)
    return silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_records"), *average_columns(cols, AVERAGE_COLUMNS))


def unique_entities(silver: DataFrame, keys, exact: bool, rsd: float = 0.02) -> DataFrame:
    """Rows and distinct non-NULL patient and device ids per ``keys``."""
    if exact:
        ids = [F.count_distinct("sim_patient_id").alias("unique_patients"),
               F.count_distinct("sim_device_id").alias("unique_devices")]
    else:
        ids = [F.approx_count_distinct("sim_patient_id", rsd).alias("estimated_unique_patients"),
               F.approx_count_distinct("sim_device_id", rsd).alias("estimated_unique_devices")]
    return silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_records"), *ids)


def risk_category_daily_mix(silver: DataFrame) -> DataFrame:
    """Rows and abnormal-vitals rows per event date and sepsis band."""
    return silver.groupBy("event_date", "sepsis_risk_category").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum("abnormal_vitals_flag").cast("bigint").alias("abnormal_vitals_count"))


def competition_rank_desc(groups: DataFrame, value: str, rank_name: str) -> DataFrame:
    """Competition rank of ``value`` descending (equal values share, NULL last).

    ``value`` must have few distinct values (here a rate rounded to 4 places in
    [0, 1], so at most 10,002 including NULL). The ranking is computed over that
    bounded table of distinct values and broadcast back, so the window never
    sees the grouped rows themselves.
    """
    per_value = groups.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.desc_nulls_last(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        F.col(value).alias("_value"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(rank_name))
    joined = groups.join(F.broadcast(ranks), groups[value].eqNullSafe(ranks["_value"]), "left")
    return joined.drop("_value")


def department_risk_ranking(silver: DataFrame) -> DataFrame:
    """Department and admission type ranked by next-12-hour deterioration rate."""
    summary = flag_summary(silver, ("department", "admission_type")).select(
        "department", "admission_type", "total_records",
        "deterioration_next_12h_count", "abnormal_vitals_count",
        "deterioration_next_12h_rate", "abnormal_vitals_rate")
    # One row per department and admission type: materialise it once so the
    # rank table and the ranked rows do not each rescan silver.
    summary = cut_lineage(summary)
    ranked = competition_rank_desc(summary, "deterioration_next_12h_rate", "deterioration_rank")
    return ranked.orderBy(F.asc("deterioration_rank"), F.asc_nulls_last("department"),
                          F.asc_nulls_last("admission_type"))


def running_total(per_key: DataFrame, key: str, value: str, name: str,
                  block_size: int = 1 << 16) -> DataFrame:
    """Running sum of ``value`` in ``key`` order, without a single-partition window.

    ``per_key`` has one row per integer ``key``. Keys are cut into blocks of
    ``block_size`` consecutive values; a window per block gives the sum within
    the block, and a small table of block totals (one row per block) gives each
    block's offset. Each window partition holds at most ``block_size`` rows.
    """
    blocked = per_key.withColumn("_block", F.floor(F.col(key) / F.lit(block_size)))
    totals = blocked.groupBy("_block").agg(F.sum(value).alias("_block_total"))
    offsets = totals.select(
        "_block",
        F.coalesce(F.sum("_block_total").over(
            Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    within = Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = blocked.join(offsets, "_block").withColumn(
        name, (F.col("_offset") + F.sum(value).over(within)).cast("bigint"))
    return out.drop("_block", "_offset")


def ingest_batch_audit(bronze: DataFrame) -> DataFrame:
    """Per landed batch: events, landing files, last ingestion time, running total."""
    per_batch = bronze.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("landing_file").alias("landing_files"),
        F.max(F.col("ingestion_time").try_cast("timestamp")).alias("last_ingestion_time"))
    # The running total reads the rows twice, one per batch: write them once instead of scanning all events again.
    audit = running_total(cut_lineage(per_batch), "batch_id", "events", "running_total")
    return audit.select("batch_id", "events", "landing_files", "last_ingestion_time",
                        "running_total").orderBy("batch_id")


def layer_row_counts(bronze: DataFrame, silver_filter: Column, gold_keys: list[Column]) -> DataFrame:
    """Rows of bronze, silver and gold in one scan of bronze.

    ``silver_filter`` is the predicate that keeps a bronze row in silver and
    ``gold_keys`` the expressions gold groups silver rows by. Bronze is grouped
    once by (kept, gold keys); the three counts fall out of that aggregate.
    """
    keyed = bronze.select(silver_filter.alias("_kept"), *[k.alias(f"_k{i}") for i, k in enumerate(gold_keys)])
    groups = keyed.groupBy("_kept", *[f"_k{i}" for i in range(len(gold_keys))]).agg(
        F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.sum("_n").cast("bigint").alias("bronze"),
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("_n"))), F.lit(0)).cast("bigint").alias("silver"),
        F.count_if(F.col("_kept")).cast("bigint").alias("gold"))
    return totals.select(F.expr(
        "stack(3, 'bronze', bronze, 'silver', silver, 'gold', gold) as (layer, row_count)"))
