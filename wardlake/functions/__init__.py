"""Column expressions used across the pipeline; all are built-in Spark SQL."""

from wardlake.functions.casts import (
    NUMBER_PATTERN,
    numeric_text_to_double,
    round_half_up,
    strip_spaces,
    to_double,
    to_int,
)
from wardlake.functions.clinical import (
    abnormal_vitals_flag,
    high_sepsis_risk_flag,
    parse_event_date,
    parse_event_time,
    sepsis_risk_category,
)

__all__ = [
    "NUMBER_PATTERN",
    "abnormal_vitals_flag",
    "high_sepsis_risk_flag",
    "numeric_text_to_double",
    "parse_event_date",
    "parse_event_time",
    "round_half_up",
    "sepsis_risk_category",
    "strip_spaces",
    "to_double",
    "to_int",
]
