"""Bronze to silver: typed, flagged observation rows.

Every step is a narrow projection or filter, so the whole refinement runs in
one whole-stage-codegen pipeline with no shuffle. Steps look at the input's
columns while the plan is built: absent columns get documented fallbacks,
present ones are converted whatever type JSON inference gave them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.casts import to_double, to_int
from wardlake.functions.clinical import (
    abnormal_vitals_flag,
    parse_event_date,
    parse_event_time,
    sepsis_risk_category,
)
from wardlake.schemas import DOUBLE_COLUMNS, INT_COLUMNS, VITAL_COLUMNS


def _now_col(now: datetime | None) -> Column:
    return F.lit(now) if now is not None else F.current_timestamp()


def cast_measures(df: DataFrame, double_columns=DOUBLE_COLUMNS, int_columns=INT_COLUMNS) -> DataFrame:
    """Cast whichever of the known double and int columns are present."""
    types = {f.name: f.dataType for f in df.schema.fields}
    casts = {c: to_double(F.col(c), types[c]) for c in double_columns if c in types}
    casts.update({c: to_int(F.col(c), types[c]) for c in int_columns if c in types})
    return df.withColumns(casts) if casts else df


def add_event_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """``event_timestamp`` and ``event_date`` from ``event_time``.

    Without an ``event_time`` column the run time stands in.
    """
    if "event_time" in df.columns:
        return df.withColumns({
            "event_timestamp": parse_event_time("event_time"),
            "event_date": parse_event_date("event_time"),
        })
    ts = _now_col(now)
    return df.withColumns({"event_timestamp": ts, "event_date": F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))})


def add_abnormal_vitals_flag(df: DataFrame) -> DataFrame:
    """0/1 abnormal-vitals flag; NULL when any of the five vitals is absent."""
    if all(c in df.columns for c in VITAL_COLUMNS):
        return df.withColumn("abnormal_vitals_flag", abnormal_vitals_flag())
    return df.withColumn("abnormal_vitals_flag", F.lit(None).cast("int"))


def add_risk_category(df: DataFrame) -> DataFrame:
    """Sepsis risk band; UNKNOWN when there is no score column."""
    if "sepsis_risk_score" in df.columns:
        return df.withColumn("sepsis_risk_category", sepsis_risk_category())
    return df.withColumn("sepsis_risk_category", F.lit("UNKNOWN"))


def drop_missing_id(df: DataFrame, id_column: str = "sim_patient_id") -> DataFrame:
    """Keep rows that carry a pseudonymous id (if the column exists)."""
    if id_column in df.columns:
        return df.filter(F.col(id_column).isNotNull())
    return df


def default_dimension(df: DataFrame, name: str, value: str = "Unknown") -> DataFrame:
    """Add a constant dimension column when it is absent; NULL values stay NULL."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(value))


def bronze_to_silver(bronze: DataFrame, now: datetime | None = None, keep_missing_id: bool = False) -> DataFrame:
    """Refine landed events into silver rows.

    Source columns pass through by name, with the known measures cast; then
    ``event_timestamp``, ``event_date``, ``abnormal_vitals_flag``,
    ``sepsis_risk_category`` and ``silver_processed_at`` are added. Rows without
    a pseudonymous patient id are dropped. There is no de-duplication and no
    range check: repeated and sentinel values are kept as landed.
    ``keep_missing_id`` leaves the id filter to the caller.
    """
    df = cast_measures(bronze)
    df = add_event_time(df, now)
    df = add_abnormal_vitals_flag(df)
    df = add_risk_category(df)
    df = df.withColumn("silver_processed_at", _now_col(now))
    if not keep_missing_id:
        df = drop_missing_id(df)
    return default_dimension(df, "department")
