"""Streaming jobs on files landed by the test in two phases with a restart between."""

from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import functions as F
from wardlake.plans.tables import bronze_events
from wardlake.sources.files import json_scan
from wardlake.streaming import ingest
from wardlake.streaming.bronze import LISTING_TASKS, bronze_stream, foreach_batch_writer, run_to_completion
from wardlake.operators.reports import ingest_batch_audit

HOUR = r"year=(\d{4})/month=(\d{2})/day=(\d{2})/hour=(\d{2})"


def assert_same_gold(got, full):
    """All measures of two gold tables agree; distinct counts within the error of an estimate."""
    keys = ["event_date", "department", "admission_type", "sepsis_risk_category"]
    rows = [{tuple(r[k] for k in keys): r.asDict() for r in df.drop("gold_processed_at").collect()} for df in (got, full)]
    assert rows[0].keys() == rows[1].keys()
    for key, row in rows[0].items():
        for name, value in row.items():
            want = rows[1][key][name.replace("estimated_", "")]
            if isinstance(value, float) and want is not None:
                assert abs(value - want) <= 1.0001e-4, (key, name)
            elif name.startswith("estimated_"):
                assert abs(value - want) <= 1 + 0.06 * want, (key, name)
            else:
                assert value == want, (key, name)


def _land(events, prefix):
    """Each landing_file's rows as one NDJSON file of its own."""
    named = events.withColumns(
        {n: F.regexp_extract("landing_file", HOUR, i + 1) for i, n in enumerate(("year", "month", "day", "hour"))}
    ).withColumn("landing", F.regexp_extract("landing_file", r"([^/]+)\.json$", 1))
    (named.repartition("landing_file").drop("landing_file").write.mode("append")
     .option("ignoreNullFields", "false").partitionBy("year", "month", "day", "hour", "landing").json(prefix))


def _two_phases(spark, tables, prefix):
    events = bronze_events(spark, tables)
    cut = events.approxQuantile("batch_id", [0.5], 0.001)[0]
    return (lambda: _land(events.where(F.col("batch_id") <= cut), prefix),
            lambda: _land(events.where(F.col("batch_id") > cut), prefix))


def test_replayed_ingest_keeps_its_number_and_time(spark, tmp_path, monkeypatch):
    class Clock(datetime):
        hour_now = 10

        @classmethod
        def now(cls, tz=None):
            return datetime(2025, 1, 1, cls.hour_now, 59, tzinfo=timezone.utc)

    monkeypatch.setattr(ingest, "datetime", Clock)
    handler = ingest.IngestBatch(str(tmp_path / "bronze"), str(tmp_path / "ledger"))
    first = handler._begin(spark, 0)
    Clock.hour_now = 11
    assert handler._begin(spark, 0) == first


def test_ingest_keeps_events_whose_source_numbers_repeat(spark, tmp_path, monkeypatch):
    """Two arrivals of made-up records that all claim batch 7 land side by side, also when one is replayed."""
    class Clock(datetime):
        hour_now = 10

        @classmethod
        def now(cls, tz=None):
            return datetime(2025, 1, 1, cls.hour_now, 59, tzinfo=timezone.utc)

    monkeypatch.setattr(ingest, "datetime", Clock)
    handler = ingest.IngestBatch(str(tmp_path / "bronze"), str(tmp_path / "ledger"))
    arrivals = [spark.createDataFrame([(name, 0, "batch_id,ingestion_time,age")] + [(name, k, f"7,2020-01-01T00:00:00Z,{k}") for k in range(1, n + 1)],
                                      "file_name string, record_no long, record string") for name, n in (("a.csv", 5), ("b.csv", 3))]
    for at, records in enumerate(arrivals):
        handler(records, at)
    Clock.hour_now = 11
    handler(arrivals[1], 1)  # as after a failure before its commit, an hour later
    landed = json_scan(spark, str(tmp_path / "bronze"))
    assert sorted((r.batch_id, r.age) for r in landed.collect()) == sorted([(7, k) for k in range(1, 6)] + [(7, k) for k in range(1, 4)])
    assert [(r.first_batch, r.records) for r in ingest.read_ledger(spark, str(tmp_path / "ledger")).orderBy("stream_batch").collect()] == [(1, 5), (2, 3)]


def test_small_files_are_listed_in_few_tasks(spark, tmp_path):
    spark.createDataFrame([(1,)], "batch_id long").write.json(str(tmp_path / "bronze"))
    seen, before = [], spark.conf.get(LISTING_TASKS)
    stream = bronze_stream(spark, str(tmp_path / "bronze"))
    run_to_completion(foreach_batch_writer(
        stream, lambda batch, _: seen.append(int(batch.sparkSession.conf.get(LISTING_TASKS))), str(tmp_path / "progress")))
    assert seen == [2 * spark.sparkContext.defaultParallelism]
    assert spark.conf.get(LISTING_TASKS) == before


def test_a_stream_keeps_its_settings_while_another_session_is_active(spark, tmp_path):
    spark.createDataFrame([(1,)], "batch_id long").write.json(str(tmp_path / "bronze"))
    seen, stream = [], bronze_stream(spark, str(tmp_path / "bronze"))
    writer = foreach_batch_writer(stream, lambda batch, _: seen.append(int(batch.sparkSession.conf.get(LISTING_TASKS))), str(tmp_path / "progress"))
    spark.newSession().createDataFrame([(1,)], "n long")  # makes its session the active one
    run_to_completion(writer, spark)
    spark.createDataFrame([(1,)], "n long")
    assert seen == [2 * spark.sparkContext.defaultParallelism]


def _files_per_folder(path):
    return {str(folder.relative_to(path)): len(list(folder.glob("*.parquet"))) for folder in path.rglob("*=*") if list(folder.glob("*.parquet"))}
