"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhaul.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit."""
    return Folder(spark, _get_checkpoint_root(spark)).temporary_subfolder("tallyhaul")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage of a reused result and gives the optimizer accurate size statistics
    for deciding whether to broadcast it in a join.
    """
    path = f"{create_temp_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with aggregate metrics computed in the same pass."""
    path = f"{create_temp_folder(rows.sparkSession)}/rows"
    metric_values = write_measured(rows, path, metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Unlike scratch tables, nothing accumulates in a stream."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_measured(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    partition_by: str | None = None,
) -> dict[str, Any]:
    """Write Parquet to a new directory and return aggregate metrics computed in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed.write.parquet(path, partitionBy=partition_by)
    return observation.get


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")
