"""Pieces shared by the streaming jobs: stream sources and idempotent sinks."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlab.sources import tables


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of ``folder`` read as a stream under a declared schema.

    The files already there are checked against the schema first, so a missing or mistyped
    column fails the job instead of turning into nulls. Files added later are picked up by
    the next run.
    """
    tables.conform(spark.read.parquet(folder), schema, folder)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_glob(data_dir: str, name: str) -> str:
    """A table's path as a pattern: a stream then reads a single file and a folder alike."""
    path = tables.table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink replacing the table at ``path`` with each batch's complete result.

    Replaying a batch after a failure writes the same complete result again, so the table
    is correct whatever the point of failure.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def parquet_sink(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet file sink; its commit log makes each batch land exactly once."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def batch_sink(
    df: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, name: str, available_now: bool = True, mode: str = "append"
) -> StreamingQuery:
    """Hand every batch and its number to ``apply``, which must bear a replay of the last one.

    Batches keep their numbers when a stream resumes or replays.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def complete_sink(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``path`` equal to an aggregation's complete result."""
    return batch_sink(df, overwrite_each_batch(path), checkpoint, name, available_now, mode="complete")


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def stream_folders(root: str, name: str) -> tuple[str, str]:
    """(table path, checkpoint path) of a named stream output below ``root``."""
    return os.path.join(root, name), os.path.join(root, "_checkpoints", name)
