"""Reading landed bronze files as a stream, and running streams to completion.

File streams need a schema. Landed events are read with the fields and types
that their landing recorded, so a stream sees the same columns as a batch scan of
the same files. Trees without that record are read with the known bronze fields
(:data:`wardlake.schemas.STREAM_SCHEMA`). ``maxFilesPerTrigger`` bounds each
micro-batch, and progress lives in the checkpoint folder so a restarted query
resumes after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlake.schemas import STREAM_SCHEMA
from wardlake.sources.landing import saved_schema

# Column holding the path of the landed file an event was read from.
SOURCE_FILE = "landing_file"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Below this size Spark merges the tasks of a write. Small writes take as long as their number of files,
# so they should use all cores.
SMALL_WRITES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


def bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  schema: T.StructType | None = None, with_source_file: bool = False) -> DataFrame:
    """Landed NDJSON events under ``path`` (any depth) as a streaming DataFrame.

    The schema is read once, when the stream starts.
    """
    schema = schema or saved_schema(spark, path) or STREAM_SCHEMA
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.json(path)
    if with_source_file:
        df = df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
    return df


@contextmanager
def _small_batch_settings(spark: SparkSession) -> Iterator[None]:
    """Start streams with :data:`SMALL_WRITES`, and look up a micro-batch's files in a few tasks per core.

    With many small files, one task per file would take longer than reading the files.
    """
    tasks = min(int(spark.conf.get(LISTING_TASKS)), 2 * spark.sparkContext.defaultParallelism)
    settings = {LISTING_TASKS: str(tasks), **SMALL_WRITES}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_to_completion(writer: DataStreamWriter, spark: SparkSession | None = None) -> StreamingQuery:
    """Process every file available now (in as many micro-batches as the limits need), then stop.

    ``spark`` is the session of the stream. The active session may be another one,
    for example that of an earlier stream's micro-batches.
    """
    with _small_batch_settings(spark or SparkSession.active()):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def foreach_batch_writer(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                         checkpoint: str, name: str | None = None) -> DataStreamWriter:
    """A writer that hands each micro-batch to ``handler(batch, batch_id)``.

    Handlers must be idempotent per ``batch_id``: after a failure the last
    micro-batch is replayed with the same id and the same input files.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.queryName(name) if name else writer
