"""Edge cases of the column rules, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.functions.casts import to_int
from wardlake.functions.clinical import (
    abnormal_vitals_flag,
    parse_event_date,
    parse_event_time,
    sepsis_risk_category,
)
from wardlake.operators.reports import dashboard_metrics
from wardlake.operators.silver import bronze_to_silver

VITALS = "heart_rate double, respiratory_rate double, spo2_pct double, temperature_c double, systolic_bp double"


def test_abnormal_vitals_thresholds_are_strict(spark):
    rows = [
        (120.0, 24.0, 92.0, 38.0, 90.0, 0),
        (121.0, 20.0, 95.0, 37.0, 110.0, 1),
        (80.0, 25.0, 95.0, 37.0, 110.0, 1),
        (80.0, 20.0, 91.0, 37.0, 110.0, 1),
        (80.0, 20.0, 95.0, 38.1, 110.0, 1),
        (80.0, 20.0, 95.0, 37.0, 89.0, 1),
        (None, None, None, None, None, 0),
        (121.0, None, None, None, None, 1),
        (999.0, 20.0, -1.0, 0.0, 110.0, 1),  # device sentinels compare like any value
    ]
    df = spark.createDataFrame(rows, VITALS + ", expected int")
    got = df.select(abnormal_vitals_flag().alias("flag"), "expected").collect()
    assert [r.flag for r in got] == [r.expected for r in got]


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.7,), (0.6999,), (0.4,), (0.3999,), (None,), (1.0,), (0.0,)], "s double")
    got = [r[0] for r in df.select(sepsis_risk_category("s")).collect()]
    assert got == ["HIGH", "MEDIUM", "MEDIUM", "LOW", "LOW", "HIGH", "LOW"]


def test_event_time_parsing_is_strict_utc(spark):
    texts = ["2024-01-01T23:59:59Z", "2024-01-01T23:59:59.123456Z", "2024-01-01T23:59:59.5Z",
             "bad", "", None, "2025-02-30T10:00:00Z", "2025-13-01T00:00:00Z", "31/01/2025 08:15",
             "2024-01-01 23:59:59Z", "2024-01-01T23:59:59", "2024-01-01T23:59:59.1234567Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_event_time("t").alias("ts"), parse_event_date("t").alias("d")).collect()
    day = dt.date(2024, 1, 1)
    assert [r.d for r in got] == [day, day, day] + [None] * 9
    assert got[0].ts == dt.datetime(2024, 1, 1, 23, 59, 59)
    assert got[1].ts == dt.datetime(2024, 1, 1, 23, 59, 59, 123456)


def test_event_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024-01-01T01:00:00Z",)], "t string")
        assert df.select(parse_event_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_int_conversion_keeps_integer_part(spark):
    df = spark.createDataFrame([("3.7",), ("-3.7",), ("x",), ("true",), (" 96 ",), ("101.5",), (None,),
                                ("99999999999",), ("unknown",)], "s string")
    got = [r[0] for r in df.select(to_int(F.col("s"), T.StringType())).collect()]
    assert got == [3, -3, None, None, 96, 101, None, None, None]
    nums = spark.createDataFrame([(3.9,), (-2.5,), (1e12,), (None,)], "d double")
    assert [r[0] for r in nums.select(to_int(F.col("d"), T.DoubleType())).collect()] == [3, -2, None, None]
    big = spark.createDataFrame([(5,), (2 ** 40,)], "b bigint")
    assert [r[0] for r in big.select(to_int(F.col("b"), T.LongType())).collect()] == [5, None]
    flags = spark.createDataFrame([(True,), (False,)], "b boolean")
    assert [r[0] for r in flags.select(to_int(F.col("b"), T.BooleanType())).collect()] == [1, 0]


def _bronze(spark, rows, ddl):
    return spark.createDataFrame(rows, ddl)


def test_silver_rules_for_absent_and_null_columns(spark):
    ddl = "sim_patient_id string, department string, event_time string, " + VITALS + ", sepsis_risk_score double"
    rows = [
        ("P-1", None, "2024-01-01T00:00:00Z", 80.0, 20.0, 95.0, 37.0, 110.0, None),
        (None, "ICU", "2024-01-01T00:00:00Z", 80.0, 20.0, 95.0, 37.0, 110.0, 0.9),
        ("P-2", " Surgery", "bad", None, None, None, None, None, 0.5),
    ]
    silver = bronze_to_silver(_bronze(spark, rows, ddl)).collect()
    assert len(silver) == 2  # the row without an id is dropped
    first, second = silver
    assert first.department is None and first.sepsis_risk_category == "LOW"
    assert first.abnormal_vitals_flag == 0 and first.event_date == dt.date(2024, 1, 1)
    assert second.department == " Surgery" and second.event_timestamp is None
    assert second.sepsis_risk_category == "MEDIUM" and second.abnormal_vitals_flag == 0

    no_vitals = bronze_to_silver(_bronze(spark, [("P-1", "x")], "sim_patient_id string, event_time string"))
    row = no_vitals.first()
    assert row.abnormal_vitals_flag is None
    assert row.sepsis_risk_category == "UNKNOWN"
    assert row.department == "Unknown"


def test_dashboard_takes_unweighted_mean_of_daily_rates(spark):
    gold = spark.createDataFrame(
        [("ICU", "Urgent", "LOW", 1, 1, 0, 0, 0, 1.0, 0.0, 0.0, 0.0, 80.0, 20.0, 95.0, 37.0, 0.1),
         ("ICU", "Urgent", "LOW", 9, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 90.0, 22.0, 96.0, 37.5, 0.2)],
        "department string, admission_type string, sepsis_risk_category string, total_records bigint, "
        "abnormal_vitals_count bigint, deterioration_next_12h_count bigint, nurse_alert_count bigint, "
        "high_sepsis_risk_count bigint, abnormal_vitals_rate double, deterioration_next_12h_rate double, "
        "nurse_alert_rate double, high_sepsis_risk_rate double, avg_heart_rate double, "
        "avg_respiratory_rate double, avg_spo2_pct double, avg_temperature_c double, avg_sepsis_risk_score double")
    row = dashboard_metrics(gold).first()
    assert row.total_records == 10 and row.abnormal_vitals_count == 1
    assert row.abnormal_vitals_rate == 0.5
    assert row.avg_heart_rate == 85.0 and row.avg_temperature_c == 37.25
