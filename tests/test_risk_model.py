"""The patient risk model, its live scores and the next-day forecast."""

import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from wardlake.operators.daily_forecast import next_day_forecasts
from wardlake.plans.tables import silver_rows


def silver_of(events):
    from wardlake.operators.silver import bronze_to_silver

    return bronze_to_silver(events)


def test_forecast_of_few_or_no_days(spark):
    silver = silver_rows(spark, data_dir("sf0.001"))
    assert [df.count() for df in next_day_forecasts(silver.limit(0))] == [0, 0]
    one_day = silver.where(F.col("event_date") == silver.agg(F.max("event_date")).first()[0])
    tested, following = next_day_forecasts(one_day)
    assert tested.count() == 0 and {r.forecasted_deterioration_cases for r in following.collect()} == {0.0}
