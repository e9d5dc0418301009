"""Shared support for streaming jobs: checkpointing and one table commit per micro-batch.

Corrections can arrive months late and must not be dropped, so there is no watermark to evict
state. Fixed-size per-key aggregates stay in Spark's state store. Records, which are unbounded per
key, are stored in Parquet tables to which each batch appends its changes.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhaul.session import using_shuffle_partitions
from tallyhaul.storage.snapshot import Draft, Snapshot

_QUERY_START_LOCK = threading.Lock()


def read_landing_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory using the declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A job with its checkpoint and tables under ``root``. Reusing the root resumes the job.

    Version n of each table is its state before batch n. When Spark retries an interrupted batch,
    the retry reads the same versions as the first attempt, and ``commit_batch`` skips the commit
    for tables that were already published. This gives exactly-once semantics.
    """

    output_mode = "append"
    state_stores: int | None = None

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        # A query copies the session config at startup and keeps one state store per partition.
        with _QUERY_START_LOCK, using_shuffle_partitions(
            stream.sparkSession, self.state_stores
        ):
            return writer.start()

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Start the job and block until it terminates."""
        self.start(stream, every).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its batches are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of the batches processed so far."""


def commit_batch(table: Snapshot, df: DataFrame, batch_id: int, **notes: Any) -> Draft:
    """Commit a batch's rows exactly once and return the written draft.

    Rows are appended to a merge-on-read table and replace the contents of any other table.
    """
    current_version = table.version().number
    if current_version not in (batch_id, batch_id + 1):
        raise RuntimeError(
            f"{table.path} is at version {current_version}, not at batch {batch_id}"
        )
    draft = table.draft(df)
    if current_version == batch_id:
        table.commit(draft, **notes)
    return draft
