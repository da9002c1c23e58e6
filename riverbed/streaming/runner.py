"""Structured Streaming plumbing: file and table streams, idempotent batch sinks, runs.

Streams always carry a checkpoint in the shared folder, so a restarted query resumes
from its recorded offsets. Batch sinks write each micro-batch under its batch id and
skip a batch id they have already committed, so a retried batch is written once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riverbed.workspace import fresh_dir

#: Micro-batches in which a run works off the files of a table.
MAX_BATCHES = 4


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None,
                 max_batches: int | None = None) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet`` as a file stream.

    The table may be a single file or a folder of part files; as a glob, the path takes both.
    Without a declared schema the table's own schema is taken from its footer (no data pass).
    With ``max_batches`` the files there now are dealt over so many micro-batches at most: each
    has a fixed cost and may write a whole state again, so their number must not grow with the table.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_batches:
        files = len(spark.read.schema(schema).parquet(path).inputFiles())
        reader = reader.option("maxFilesPerTrigger", max(1, -(-files // max_batches)))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.[p]arquet")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """New files of a folder as micro-batches, ``max_files_per_trigger`` files at a time."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, then surface any failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


def append_to_parquet(stream: DataFrame, path: str, checkpoint: str | None = None,
                      partition_by: list[str] | None = None) -> None:
    """Drain a stream into a Parquet folder with Spark's exactly-once file sink."""
    spark = stream.sparkSession
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint or fresh_dir(spark, "ckpt"))
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_to_end(writer.start(path))


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str | None = None,
                  output_mode: str = "append") -> None:
    """Drain a stream, handing every micro-batch and its id to ``fn``."""
    spark = stream.sparkSession
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
         .option("checkpointLocation", checkpoint or fresh_dir(spark, "ckpt"))
         .trigger(availableNow=True).start())
    run_to_end(q)


def written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The small table at ``path``; ``make`` gives its rows if no earlier run wrote them.

    It is written as one file, so it is there as a whole or not at all.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        make().coalesce(1).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def complete_mode_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function for complete-mode results: each batch replaces the table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write
