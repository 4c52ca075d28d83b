"""Deterioration cases of each department one day ahead, from earlier days only.

A forecast is the department's mean over a span of days before. The span is the
one that did best on the training days, each forecast from its own earlier days.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.casts import round_half_up
from wardlake.session import cut_lineage

# Days that a mean may span; 0 stands for all earlier days.
SPANS = (0, 28, 14, 7, 3, 1)
TEST_SHARE = 0.25


def daily_cases(silver: DataFrame) -> DataFrame:
    """``cases`` per event date and department; a day without known outcomes has none."""
    return silver.groupBy("event_date", "department").agg(
        F.coalesce(F.sum("deterioration_next_12h"), F.lit(0)).cast("bigint").alias("cases"))


def complete_calendar(daily: DataFrame, first: date, last: date) -> DataFrame:
    """One row per department and day from ``first`` to ``last``, with 0 cases where ``daily`` has no row."""
    days = daily.select(F.col("department").alias("_department")).distinct().withColumn(
        "_day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    known = F.col("department").eqNullSafe(F.col("_department")) & (F.col("event_date") == F.col("_day"))
    return days.join(daily, known, "left").select(
        F.col("_day").alias("event_date"), F.col("_department").alias("department"), F.coalesce("cases", F.lit(0)).alias("cases"))


def _mean_before(span: int) -> Column:
    days = Window.partitionBy("department").orderBy("event_date")
    return F.coalesce(F.avg("cases").over(days.rowsBetween(-span if span else Window.unboundedPreceding, -1)), F.lit(0.0))


def next_day_forecasts(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecasts of the last quarter of complete days, and of the day after the last complete one.

    Complete are all days from the earliest event date up to the latest, which may
    still be filling. Both results have ``event_date``, ``department`` and
    ``forecasted_deterioration_cases``; the first also has
    ``actual_deterioration_cases``. Silver without any event date gives no rows.
    """
    daily = cut_lineage(daily_cases(silver))  # one row per day and department
    first, last = daily.agg(F.min("event_date"), F.max("event_date")).first()
    if first is None:
        first = last = date(1970, 1, 1)
        daily = daily.limit(0)
    tests = last - timedelta(days=math.ceil(TEST_SHARE * (last - first).days))
    means = cut_lineage(complete_calendar(daily, first, last).select("*", *[_mean_before(s).alias(f"over_{s}") for s in SPANS]))
    errors = means.where((F.col("event_date") > F.lit(first)) & (F.col("event_date") < F.lit(tests))).agg(
        *[F.avg((F.col("cases") - F.col(f"over_{s}")) ** 2).alias(str(s)) for s in SPANS]).first()
    best = min(SPANS, key=lambda s: errors[str(s)] or 0.0)
    forecast = round_half_up(F.col(f"over_{best}"), 2).alias("forecasted_deterioration_cases")
    tested = means.where((F.col("event_date") >= F.lit(tests)) & (F.col("event_date") < F.lit(last)))
    return (tested.select("event_date", "department", F.col("cases").alias("actual_deterioration_cases"), forecast),
            means.where(F.col("event_date") == F.lit(last)).select("event_date", "department", forecast))
