"""Helpers for processing micro-batches and backfilling streaming jobs from existing tables."""

from collections.abc import Callable
from functools import partial
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillworks.session import run_concurrently
from tillworks.sources.inputs import read_input
from tillworks.storage.files import Location
from tillworks.storage.scratch import create_scratch_folder, scratch_scope

MAX_BATCH_BYTES = 16 << 30

# A backfill checkpoints roughly this many times, even for small inputs.
MIN_BATCHES = 3

_FILE_BYTES = 128 << 20
_POLL_SECONDS = 0.05


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on each micro-batch, then clears its scratch space."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df)

    return stream.writeStream.foreachBatch(process_batch)


def backfill(
    job: Callable[..., DataStreamWriter],
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Run a streaming job to completion, reading each input table as a file stream.

    A batch reads at most ``max_batch_bytes`` per table, or one file. The job is stopped after its
    first batch and resumed from its checkpoint, so a job that cannot restart fails fast.
    """
    with scratch_scope():
        read_tasks = [
            partial(_read_file_stream, spark, data_dir, name, max_batch_bytes)
            for name in table_names
        ]
        writer = job(*run_concurrently(spark, read_tasks))
        writer = writer.option(
            "checkpointLocation", create_scratch_folder(spark, "checkpoint").path
        )
        initial_query = writer.trigger(processingTime="1 day").start()
        try:
            while initial_query.lastProgress is None:
                initial_query.awaitTermination(_POLL_SECONDS)
        finally:
            initial_query.stop()
        writer.trigger(availableNow=True).start().awaitTermination()


def _read_file_stream(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int
) -> DataFrame:
    """Stream a multi-file export in place; repartition any other table into scratch files first."""
    df = read_input(spark, data_dir, name)
    folder = Location(spark, f"{data_dir}/{name}.parquet")
    if not folder.exists() or len(df.inputFiles()) < MIN_BATCHES:
        size_bytes = sum(
            Location(spark, unquote(path)).size() for path in df.inputFiles()
        )
        num_files = max(
            MIN_BATCHES, ceil(size_bytes / min(max_batch_bytes, _FILE_BYTES))
        )
        folder = create_scratch_folder(spark, "files")
        df.repartition(num_files).write.mode("append").parquet(folder.path)
    bytes_per_trigger = min(max_batch_bytes, ceil(folder.size() / MIN_BATCHES))
    reader = spark.readStream.schema(df.schema).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    return reader.parquet(folder.path)
