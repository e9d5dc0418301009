"""Versioned tables with write-audit-publish semantics: readers never see a partial update.

Rows are staged in a new Parquet directory, where they can be validated before becoming visible.
Publishing adds a numbered version file listing the table's directories. Nothing is overwritten or
deleted, so a failed job leaves the table unchanged and earlier versions stay readable. Each table
supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyhaul.storage.files import Folder
from tallyhaul.storage.scratch import write_measured

# Replaces the table's root path in version files so the table can be moved or copied.
_TABLE_ROOT_PLACEHOLDER = "<table>"


@dataclass(frozen=True)
class Version:
    """A published table version. Version 0 is the empty table before the first commit."""

    number: int = 0
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Draft:
    """Staged rows that are not yet visible to readers, with the metrics collected on write."""

    folders: Sequence[str]
    rows: DataFrame
    row_count: int
    metrics: Mapping[str, Any]


class Snapshot:
    """A table that is fully replaced on each commit. ``sort_by`` orders rows within each file."""

    _partition_by: str | None = None

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sort_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.sort_by = sort_by
        self._ddl = schema

    @cached_property
    def schema(self) -> StructType:
        """The table schema. Any other columns are dropped when a draft is written."""
        return StructType.fromDDL(self._ddl)

    def version(self, number: int | None = None) -> Version:
        """Load the metadata of the given version, defaulting to the current one."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return Version()
        manifest = json.loads(self._versions.read_text(_version_file_name(number)))
        folders = [
            _rebase_path(folder, _TABLE_ROOT_PLACEHOLDER, self.path)
            for folder in manifest["folders"]
        ]
        return Version(number, folders, manifest["notes"])

    def read(self, number: int | None = None) -> DataFrame:
        """Read the rows of the given version, defaulting to the current one."""
        return self.read_folders(self.version(number).folders)

    def read_folders(
        self, folders: Sequence[str], partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the given table directories, optionally pruned by ``partition_filter``."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if partition_filter is None:
            return reader.parquet(*folders, recursiveFileLookup=True)
        pruned_dfs = (
            reader.parquet(folder).filter(partition_filter) for folder in folders
        )
        return reduce(DataFrame.union, pruned_dfs).select(*self.schema.names)

    def draft(self, df: DataFrame, **metrics: Column) -> Draft:
        """Stage rows without publishing, computing aggregate metrics during the write."""
        path = f"{self.path}/data/{uuid4().hex}"
        output_df = self._arranged(df.to(self.schema))
        metric_exprs = {**metrics, "row_count": count("*")}
        metric_values = write_measured(
            output_df, path, metric_exprs, self._partition_by
        )
        folders = self._leaf_folders(path)
        return Draft(
            folders,
            self.read_folders(folders),
            metric_values.pop("row_count"),
            metric_values,
        )

    def publish(self, folders: Sequence[str], **notes: Any) -> Version:
        """Publish these Parquet directories as a new version, atomically with its ``notes``."""
        version = Version(self._latest_number() + 1, list(folders), notes)
        relative_paths = [
            _rebase_path(folder, self.path, _TABLE_ROOT_PLACEHOLDER)
            for folder in folders
        ]
        manifest = json.dumps({"folders": relative_paths, "notes": notes})
        self._versions.add_text(_version_file_name(version.number), manifest)
        return version

    def commit(self, draft: Draft, **notes: Any) -> Version:
        """Publish a draft as a new version."""
        return self.publish(draft.folders, **notes)

    def replace(self, df: DataFrame, **notes: Any) -> Draft:
        """Write and publish ``df``, replacing the table's entire contents."""
        draft = self.draft(df)
        self.publish(draft.folders, **notes)
        return draft

    def unused_folders(self, kept_versions: int = 1) -> list[str]:
        """List directories not referenced by the latest versions, for a retention job to delete.

        This includes uncommitted drafts, so call it only when no job is writing to the table.
        """
        if kept_versions < 1:
            raise ValueError("The current version must be kept")
        latest = self._latest_number()
        retained = map(
            self.version, range(max(latest - kept_versions, 0) + 1, latest + 1)
        )
        referenced = {folder for version in retained for folder in version.folders}
        data_dir = Folder(self.spark, f"{self.path}/data")
        folders_per_write = (
            self._leaf_folders(f"{data_dir.path}/{name}") for name in data_dir.names()
        )
        return [
            folder
            for folders in folders_per_write
            for folder in folders
            if folder not in referenced
        ]

    @cached_property
    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions")

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.sort_by) if self.sort_by else df

    def _leaf_folders(self, path: str) -> list[str]:
        return [path]

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; consecutive numbers avoid a listing."""

        def is_missing(number: int) -> bool:
            return not self._versions.exists(_version_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    nulls = (
        f"cast(null as {column.dataType.simpleString()}) {column.name}"
        for column in schema
    )
    return spark.range(1).selectExpr(*nulls).limit(0)


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _rebase_path(folder: str, old_base: str, new_base: str) -> str:
    is_under_base = folder.startswith(f"{old_base}/")
    return new_base + folder.removeprefix(old_base) if is_under_base else folder
