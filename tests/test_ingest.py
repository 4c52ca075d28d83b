"""CSV ingest: record splitting, header names, cell cleanup, kinds and ids.

Record splitting is checked against Python's own CSV reader on made-up records
and on the whole csv_records table at the smallest scale.
"""

import csv
import io
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from wardlake.operators import ingest
from wardlake.plans import ingest as jobs


def _py_cells(record: str) -> list[str]:
    return next(csv.reader(io.StringIO(record, newline="")))


# Made-up records: quoting, doubled quotes, quoted newlines, empty cells.
RECORDS = [
    'a,b,c',
    'a,"b,c",d',
    '"x ""quoted"" y",2,',
    ',,',
    '"line one\nline two",5',
    '',
    ' padded , "q" ,x',
    '"",""',
]


def test_split_matches_python_csv(spark):
    df = spark.createDataFrame([(r,) for r in RECORDS], "record string")
    got = [r[0] for r in df.select(ingest.split_cells(F.col("record"))).collect()]
    assert got == [_py_cells(r) if r else [""] for r in RECORDS]


@pytest.mark.parametrize("raw,expected", [
    ("Heart Rate (bpm)", "heart_rate_bpm"), ("12h risk", "col_12h_risk"), ("%%", "column"),
    ("__a--b__", "a_b"), ("  SpO2 Pct ", "spo2_pct"), ("los (hours)", "los_hours"), ("", "column"),
])
def test_sanitize_name(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "n string")
    assert df.select(ingest.sanitize_name(F.col("n"))).first()[0] == expected


def test_header_names_are_unique_in_order(spark):
    records = spark.createDataFrame(
        [("f1", 0, "\ufeffSpO2,spo2,SPO2,Ward,ward ,"), ("f1", 1, "1,2,3,4,5,6"),
         ("f2", 0, "x,x"), ("f2", 1, "7")],
        "file_name string, record_no bigint, record string")
    heads = ingest.headers(records).orderBy("file_name", "position").collect()
    assert [(h.file_name, h.column_name) for h in heads] == [
        ("f1", "spo2"), ("f1", "spo2_2"), ("f1", "spo2_3"), ("f1", "ward"), ("f1", "ward_2"),
        ("f1", "column"), ("f2", "x"), ("f2", "x_2")]
    assert heads[0].raw_name == "SpO2"
    cells = ingest.record_cells(ingest.aligned_records(records, ingest.headers(records)))
    f2 = cells.where("file_name = 'f2'").orderBy("position").collect()
    assert [(c.column_name, c.cell) for c in f2] == [("x", "7"), ("x_2", None)]


def test_null_tokens_and_kinds(spark):
    values = ["", " NA ", "n/a", "None", " NaN ", "null", "\tNULL\n", None, " x y ", "TRUE", "007",
              "-1.50", "1e3", "+5", ".5", "false"]
    df = spark.createDataFrame([(v,) for v in values], "c string").select(
        ingest.clean_value(F.col("c")).alias("v"))
    got = [r.v for r in df.collect()]
    assert got[:8] == [None] * 8
    assert got[8] == "x y"
    kinds = [r[0] for r in df.where(F.col("v").isNotNull()).select(ingest.value_kind(F.col("v"))).collect()]
    assert kinds == ["text", "boolean", "integer", "decimal", "text", "text", "text", "boolean"]


def test_column_type_inference(spark):
    values = spark.createDataFrame(
        [("f", "a", "true"), ("f", "a", "FALSE"), ("f", "b", "007"), ("f", "b", "-3"),
         ("f", "c", "1"), ("f", "c", "1.5"), ("f", "d", "1"), ("f", "d", "true"),
         ("f", "e", None), ("f", "g", "1e3")],
        "file_name string, column_name string, value string")
    got = {r.column_name: (r.inferred_type, r.non_null_values, r.null_values)
           for r in ingest.infer_column_types(values).collect()}
    assert got == {"a": ("boolean", 2, 0), "b": ("bigint", 2, 0), "c": ("double", 2, 0),
                   "d": ("string", 2, 0), "e": ("string", 0, 1), "g": ("string", 1, 0)}


def test_surrogate_key_of_row_zero(spark):
    df = spark.createDataFrame([(0,)], "r bigint")
    assert df.select(ingest.patient_surrogate_key(F.col("r"))).first()[0] == "P-54d3fbcbe800"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_record_parse_matches_python_csv(spark, scale):
    tables = data_dir(scale)
    rows = jobs.csv_records(spark, tables).collect()
    headers = {}
    for r in rows:
        if r.record_no == 0:
            headers[r.file_name] = len(_py_cells(r.record.lstrip("\ufeff")))
    expected = []
    for r in rows:
        if r.record_no >= 1:
            cells = _py_cells(r.record) if r.record else [""]
            width = headers[r.file_name]
            cells = (cells + [None] * width)[:width]
            expected += [(r.file_name, r.record_no, i + 1, c) for i, c in enumerate(cells)]
    got = [(r.file_name, r.record_no, r.position, r.cell)
           for r in jobs.csv_record_parse(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_provenance_prefers_source_values(spark):
    records = spark.createDataFrame(
        [("f", 0, "batch_id,Source Dataset,v"), ("f", 1, "7,feed-a,1"), ("f", 2, ",,2")],
        "file_name string, record_no bigint, record string")
    aligned = ingest.aligned_records(records).withColumn(
        "cells", F.transform("cells", lambda c: ingest.clean_value(c)))
    cols = jobs.provenance(aligned, "default-feed", "iot_csv_replay", F.lit(3), "2025-01-01T00:00:00Z")
    got = aligned.select(*[cols[c].alias(c) for c in jobs.PROVENANCE_COLUMNS]).orderBy("batch_id").collect()
    assert [(r.batch_id, r.source_dataset) for r in got] == [(3, "default-feed"), (7, "feed-a")]
    assert {r.ingestion_time for r in got} == {"2025-01-01T00:00:00Z"}


def test_csv_to_bronze_lands_every_record(spark, tmp_path):
    tables = data_dir("sf0.001")
    landed = jobs.csv_to_bronze(spark, jobs.csv_records(spark, tables), str(tmp_path / "bronze"))
    data = jobs.csv_records(spark, tables).where("record_no >= 1").count()
    assert landed.count() == data
    batches = landed.groupBy("batch_id").count()
    assert batches.agg(F.max("count")).first()[0] <= jobs.BATCH_SIZE
    ids = landed.select("csv_row_number", "sim_patient_id").where("csv_row_number = 0").first()
    assert ids.sim_patient_id == "P-54d3fbcbe800"


def _records(spark, *files):
    """Records of made-up files, each a list of lines with the header first."""
    rows = [(f"f{k}", n, line) for k, lines in enumerate(files) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, record_no bigint, record string")


def test_files_without_records_have_text_columns(spark, tmp_path):
    _records(spark, ["a,b"], ["a", "1"]).write.parquet(str(tmp_path / "csv_records.parquet"))
    got = {tuple(r) for r in jobs.cell_type_inference(spark, str(tmp_path)).collect()}
    assert got == {("f0", "a", "string", 0, 0), ("f0", "b", "string", 0, 0), ("f1", "a", "bigint", 1, 0)}


def test_source_values_win_and_long_codes_stay(spark):
    records = _records(spark, ["sim_patient_id,csv_row_number,code", "P-own,70,12345678901234567890", ",,5"])
    got = [(r.sim_patient_id, r.csv_row_number, r.code) for r in jobs.csv_events(records).orderBy("code").collect()]
    key = spark.range(1).select(ingest.patient_surrogate_key(F.lit(1))).first()[0]
    assert got == [("P-own", 70, "12345678901234567890"), (key, 1, "5")]


def test_a_run_lands_in_few_files_and_replaces_them(spark, tmp_path):
    """Made-up records that make 40 batches."""
    records = spark.createDataFrame([("a.csv", 0, "age")] + [("a.csv", k, str(k)) for k in range(1, 1001)],
                                    "file_name string, record_no long, record string").repartition(4)
    path, now = tmp_path / "bronze", datetime(2025, 1, 1, tzinfo=timezone.utc)
    for _ in range(2):
        landed = jobs.csv_to_bronze(spark, records, str(path), now=now)
        assert landed.count() == 1000 and landed.select("batch_id").distinct().count() == 40
        assert len(list(path.rglob("*.json"))) < 20
