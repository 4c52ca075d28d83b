"""Folders of CSV files, written by the tests with made-up cells, read in one and in many blocks."""

import csv
import io

import pytest
from pyspark.errors import AnalysisException

from wardlake.operators.ingest import split_cells
from wardlake.sources.csv_folder import csv_file_records


@pytest.mark.parametrize("block", ["128m", "300b"])
def test_records_match_python_csv(spark, tmp_path, block):
    (tmp_path / "in" / "feeds").mkdir(parents=True)
    cells = [[f"{k}", 'say "hi"\n\nthere, ' * (k % 3), "é" * (k % 7), ""] for k in range(200)]
    expected = []
    for name, end in (("feeds/a b.csv", "\n"), ("c.csv", "\r\n")):
        text = io.StringIO()
        csv.writer(text, lineterminator=end).writerows([["id", "note", "x", "y"], *cells])
        (tmp_path / "in" / name).write_text("﻿" + text.getvalue().replace(f"{end}7,", f"{end}{end}7,"), newline="")
        expected += [(name, k, row) for k, row in enumerate([["id", "note", "x", "y"], *cells])]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        records = csv_file_records(spark, str(tmp_path / "in"))
        got = [(r.file_name, r.record_no, [c.lstrip("﻿") for c in r.cells])
               for r in records.select("file_name", "record_no", split_cells(records.record).alias("cells")).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == sorted(expected)


def test_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        csv_file_records(spark, str(tmp_path / "nothing"))
