"""File sources and sinks on small files written by the tests."""

from pyspark.sql import types as T
from wardlake.sources.files import publish_csv, read_published_csv

HEADER = ("time_index,department,admission_type,total_records,deterioration_cases,abnormal_vitals_cases,"
          "nurse_alert_cases,high_sepsis_risk_cases,avg_sepsis_risk_score,avg_heart_rate,"
          "avg_respiratory_rate,avg_spo2_pct,avg_temperature_c")


def test_published_csv_keeps_spaces_nulls_and_order(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame([(" Surgery", 1.5), ("Elective ", None), (None, 2.0), ("a,b", 0.1)], schema)
    out = str(tmp_path / "published")
    publish_csv(df, out, ["k"])
    got = [tuple(r) for r in read_published_csv(spark, out, schema).collect()]
    assert got == [(" Surgery", 1.5), ("Elective ", None), ("a,b", 0.1), (None, 2.0)]
    assert len([p for p in (tmp_path / "published").iterdir() if p.name.endswith(".csv")]) == 1
