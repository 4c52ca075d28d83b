"""Layer writes, catalog registration, landing and the touched-date gold upsert."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from wardlake.plans.tables import bronze_events, bronze_fields
from wardlake.schemas import BRONZE_SCHEMA
from wardlake.sources.catalog import register_table
from wardlake.sources.files import json_scan, write_ndjson

GOLD_EXACT_COLUMNS_DROPPED = ("gold_processed_at", "estimated_unique_patients", "estimated_unique_devices")


def _land_bronze(spark, tables, path):
    hour = r"year=(\d{4})/month=(\d{2})/day=(\d{2})/hour=(\d{2})"
    df = bronze_events(spark, tables).withColumns(
        {n: F.regexp_extract("landing_file", hour, i + 1) for i, n in enumerate(("year", "month", "day", "hour"))})
    write_ndjson(df.drop("landing_file"), path, ("year", "month", "day", "hour"))


def test_json_scan_round_trips_bronze(spark, tmp_path):
    tables = data_dir("odd")
    _land_bronze(spark, tables, str(tmp_path / "bronze"))
    scanned = json_scan(spark, str(tmp_path / "bronze"), columns=[f.name for f in BRONZE_SCHEMA.fields])
    original = bronze_fields(spark, tables)
    assert "year" not in scanned.columns
    assert [(f.name, f.dataType) for f in scanned.schema.fields] == \
        [(f.name, f.dataType) for f in original.schema.fields]
    assert scanned.exceptAll(original).count() == 0 and original.exceptAll(scanned).count() == 0


def test_registration_reports_removed_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    df.write.partitionBy("p").parquet(path)
    first = register_table(spark, "reg_t", path, "parquet", ["p"])
    assert first.schema_changed
    spark.createDataFrame([(3, "a")], "v int, p string").write.mode("overwrite").partitionBy("p").parquet(path)
    second = register_table(spark, "reg_t", path, "parquet", ["p"])
    assert not second.schema_changed
    assert second.removed_partitions == ["p=b"]
    assert spark.table("reg_t").count() == 1


def _close(a, b):
    keys = ["event_date", "department", "admission_type", "sepsis_risk_category"]
    ra = {tuple(r[k] for k in keys): r for r in a.collect()}
    rb = {tuple(r[k] for k in keys): r for r in b.collect()}
    if ra.keys() != rb.keys():
        return False
    for k in ra:
        for c in a.columns:
            x, y = ra[k][c], rb[k][c]
            if isinstance(x, float) and y is not None:
                # Averages summed in another order may settle a rounding tie the other way.
                if abs(x - y) > 1.0001e-4:
                    return False
            elif x != y:
                return False
    return True
