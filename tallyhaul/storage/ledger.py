"""A table that retains the records of every run, partitioned by run."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    desc,
    explode,
    lit,
    split_part,
    substring_index,
)
from pyspark.sql.types import StructType

from tallyhaul.functions.periods import timestamp_literal, utc_now
from tallyhaul.operators.dedup import top_n_per_group
from tallyhaul.operators.skew import lookup_join
from tallyhaul.storage.files import Folder, folder_name
from tallyhaul.storage.scratch import materialize
from tallyhaul.storage.snapshot import Draft, Snapshot, create_empty_df


class Ledger:
    """A table with one directory per run. New runs append; a rerun replaces only its own records.

    ``schema`` describes the records. The ledger adds ``run_id`` and ``loaded_at``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = f"run_id string, {schema}, loaded_at timestamp_ntz"

    def record(
        self,
        run_id: str,
        df: DataFrame,
        loaded_at: datetime | None = None,
        **metrics: Column,
    ) -> Draft:
        """Write and commit a run's records. Empty input still replaces its previous records."""
        draft = self.draft(run_id, df, loaded_at or utc_now(), **metrics)
        self.commit(run_id, [draft])
        return draft

    def draft(
        self, run_id: str, df: DataFrame, loaded_at: datetime, **metrics: Column
    ) -> Draft:
        """Stage part of a run's records without publishing."""
        audit_columns = {
            "run_id": lit(run_id),
            "loaded_at": timestamp_literal(loaded_at),
        }
        return self._run(run_id).draft(df.withColumns(audit_columns), **metrics)

    def commit(self, run_id: str, drafts: Sequence[Draft]) -> None:
        """Publish the drafts as the run's complete set of records."""
        self._run(run_id).publish(
            [folder for draft in drafts for folder in draft.folders]
        )

    def read_run(self, run_id: str | None) -> DataFrame:
        """Read one run without scanning the others. Return no rows if ``run_id`` is None."""
        return self._no_rows() if run_id is None else self._run(run_id).read()

    def read(self) -> DataFrame:
        """Read all runs. Version files are read with Spark, as streams create a run per batch."""
        if not Folder(self.spark, self.path).exists():
            return self._no_rows()
        current_loads = materialize(self._needed_loads(1))
        df = self._files("*.parquet").schema(self.schema).parquet(self.path)
        return lookup_join(
            df.withColumn("_load", _file_path_segment(-2)), current_loads, ["_load"]
        ).drop("_load")

    def unused_folders(self, kept_versions: int = 1) -> Iterator[str]:
        """Return load directories superseded by reruns. A run's latest load is always retained."""
        if kept_versions < 1:
            raise ValueError("The current version must be kept")
        if not Folder(self.spark, self.path).exists():
            return iter(())
        files_df = self._files("*.parquet").load(self.path, "binaryFile")
        unused_df = (
            files_df.select(
                _file_path_segment(-4).alias("run"),
                _file_path_segment(-2).alias("_load"),
            )
            .distinct()
            .join(self._needed_loads(kept_versions), "_load", "left_anti")
            .select(
                concat_ws("/", lit(self.path), "run", lit("data"), "_load").alias(
                    "path"
                )
            )
        )
        return (row.path for row in unused_df.orderBy("path").toLocalIterator())

    def _needed_loads(self, kept_versions: int) -> DataFrame:
        """Return the unique directory names referenced by each run's latest versions."""
        versions = self._files("*.json").json(
            self.path, "folders array<string>", mode="FAILFAST"
        )
        run_versions = versions.select(
            "folders",
            _file_path_segment(-3).alias("run"),
            _file_path_segment(-1).alias("file"),
        )
        retained = top_n_per_group(
            run_versions, ["run"], [desc("file")], kept_versions, "age"
        )
        folders = retained.select(explode("folders").alias("folder"))
        return folders.select(substring_index("folder", "/", -1).alias("_load"))

    def _files(self, pattern: str) -> DataFrameReader:
        return self.spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self.spark, StructType.fromDDL(self.schema))

    def _run(self, run_id: str) -> Snapshot:
        return Snapshot(
            self.spark, f"{self.path}/{folder_name('run', run_id)}", self.schema
        )


def _file_path_segment(index: int) -> Column:
    """Return a segment of a row's source file path: -1 is the file name, -2 its directory."""
    return split_part("_metadata.file_path", lit("/"), lit(index))
