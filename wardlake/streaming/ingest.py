"""Incremental CSV ingest: land only source records not landed before, in numbered batches.

Raw CSV records (``file_name``, ``record_no``, ``record``) arrive as files;
each micro-batch must hold whole source files (header and data together),
which holds when each arriving file carries complete source files. A
micro-batch's events are numbered on from the batches landed before it, read
from a small ledger with one row per micro-batch. Its first batch number and
ingestion time are written there before anything lands, so a micro-batch that
is replayed, even hours later, lands into the same folders again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardlake.plans.ingest import LANDING_BATCH, csv_events
from wardlake.sources.files import write_partitioned_parquet
from wardlake.sources.landing import land_run
from wardlake.streaming.bronze import foreach_batch_writer, run_to_completion

CSV_RECORDS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("record_no", T.LongType()),
    T.StructField("record", T.StringType())])

LEDGER_SCHEMA = T.StructType([
    T.StructField("first_batch", T.LongType()), T.StructField("batches", T.LongType()),
    T.StructField("records", T.LongType()), T.StructField("ingestion_time", T.StringType()),
    T.StructField("stream_batch", T.LongType())])


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Ledger rows written so far; empty before the first micro-batch lands."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).option("basePath", ledger_path).parquet(ledger_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


class IngestBatch:
    """``foreachBatch`` handler landing the events of newly arrived records."""

    def __init__(self, bronze_prefix: str, ledger_path: str, source_name: str | None = None):
        self.bronze_prefix = bronze_prefix
        self.ledger_path = ledger_path
        self.source_name = source_name

    def _begin(self, spark: SparkSession, batch_id: int) -> tuple[int, datetime]:
        """First batch number and ingestion time of a micro-batch, as written when it was first tried."""
        ledger = read_ledger(spark, self.ledger_path)
        begun = ledger.where(F.col("stream_batch") == batch_id).first()
        if begun:
            return begun["first_batch"], datetime.strptime(begun["ingestion_time"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
        landed = ledger.where(F.col("stream_batch") < batch_id).agg(F.coalesce(F.sum("batches"), F.lit(0))).first()[0]
        now = datetime.now(timezone.utc).replace(microsecond=0)
        row = spark.createDataFrame([(landed + 1, 0, 0, now.strftime("%Y-%m-%dT%H:%M:%SZ"), batch_id)], LEDGER_SCHEMA)
        write_partitioned_parquet(row, self.ledger_path, ("stream_batch",), replace_all=False)
        return landed + 1, now

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        first_batch, now = self._begin(spark, batch_id)
        kwargs = {"source_name": self.source_name} if self.source_name else {}
        events = csv_events(records, now=now, first_batch=first_batch, **kwargs)
        events = events.persist()
        land_run(events, self.bronze_prefix, LANDING_BATCH, now, first_batch)
        summary = events.agg(
            F.min(LANDING_BATCH).alias("first_batch"),
            (F.max(LANDING_BATCH) - F.min(LANDING_BATCH) + 1).alias("batches"),
            F.count(F.lit(1)).alias("records"),
            F.lit(now.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("ingestion_time"),
        ).where(F.col("records") > 0).withColumn("stream_batch", F.lit(batch_id).cast("bigint"))
        write_partitioned_parquet(summary, self.ledger_path, ("stream_batch",), replace_all=False)
        events.unpersist()


def ingest_new_records(spark: SparkSession, records_path: str, bronze_prefix: str, ledger_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land events of the record files arrived since the last run, then stop."""
    reader = spark.readStream.schema(CSV_RECORDS_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return run_to_completion(foreach_batch_writer(reader.parquet(records_path), IngestBatch(bronze_prefix, ledger_path), checkpoint), spark)
