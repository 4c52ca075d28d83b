"""Clinical rules as column expressions: abnormal vitals, sepsis bands, times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abnormal-vitals thresholds. Each comparison is strict.
HEART_RATE_ABOVE = 120
RESPIRATORY_RATE_ABOVE = 24
SPO2_PCT_BELOW = 92
TEMPERATURE_C_ABOVE = 38.0
SYSTOLIC_BP_BELOW = 90

# Sepsis risk bands: score >= 0.7 is HIGH, >= 0.4 MEDIUM, anything else LOW.
HIGH_RISK_FROM = 0.7
MEDIUM_RISK_FROM = 0.4

# Landed event times: 'YYYY-MM-DDTHH:MM:SS', optional 1-6 fraction digits, 'Z'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def abnormal_vitals_flag(heart_rate: Column | str = "heart_rate",
                         respiratory_rate: Column | str = "respiratory_rate",
                         spo2_pct: Column | str = "spo2_pct",
                         temperature_c: Column | str = "temperature_c",
                         systolic_bp: Column | str = "systolic_bp") -> Column:
    """1 when any vital crosses its threshold, else 0; a NULL vital never fires."""
    col = _as_col
    crossed = (
        (col(heart_rate) > HEART_RATE_ABOVE)
        | (col(respiratory_rate) > RESPIRATORY_RATE_ABOVE)
        | (col(spo2_pct) < SPO2_PCT_BELOW)
        | (col(temperature_c) > TEMPERATURE_C_ABOVE)
        | (col(systolic_bp) < SYSTOLIC_BP_BELOW)
    )
    return F.when(crossed, F.lit(1)).otherwise(F.lit(0))


def sepsis_risk_category(score: Column | str = "sepsis_risk_score") -> Column:
    """HIGH, MEDIUM or LOW; a NULL score is LOW."""
    s = _as_col(score)
    return (F.when(s >= HIGH_RISK_FROM, F.lit("HIGH"))
            .when(s >= MEDIUM_RISK_FROM, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def high_sepsis_risk_flag(score: Column | str = "sepsis_risk_score") -> Column:
    """1 for a HIGH score, else 0 (also for NULL)."""
    s = _as_col(score)
    return F.when(s >= HIGH_RISK_FROM, F.lit(1)).otherwise(F.lit(0))


def parse_event_time(text: Column | str = "event_time") -> Column:
    """Strict ISO-8601 UTC text to a timestamp; anything else is NULL.

    The pattern admits only the landed format; the cast then rejects impossible
    calendar values such as month 13 or 30 February. The trailing 'Z' pins the
    instant to UTC whatever the session time zone.
    """
    t = _as_col(text)
    return F.when(t.rlike(EVENT_TIME_PATTERN), t.try_cast("timestamp"))


def parse_event_date(text: Column | str = "event_time") -> Column:
    """UTC calendar date of a landed event time, NULL when it does not parse."""
    t = _as_col(text)
    return F.when(parse_event_time(t).isNotNull(), F.substring(t, 1, 10).try_cast("date"))
