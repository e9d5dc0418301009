"""A merge-on-read table that supports frequent small updates without full rewrites."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhaul.storage.snapshot import Draft, Snapshot, Version

MERGE_EVERY = 16


class MergeOnReadTable(Snapshot):
    """A table that appends changes as new directories and merges them to one row per key on read.

    The merge function ``fold`` must give the same result regardless of how its input was partially
    merged before. Keeping the latest row and summing counts both satisfy this.

    Compaction is tiered: every 16th version compacts the directories of the last 16, every 256th
    those of the last 256, and so on. This keeps the directory count and write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema)
        self.fold = fold

    def read(self, number: int | None = None) -> DataFrame:
        """Read the merged rows of the given version, defaulting to the current one."""
        folders = self.version(number).folders
        df = self.read_folders(folders)
        return self.fold(df) if len(folders) > 1 else df

    def draft(self, df: DataFrame, **metrics: Column) -> Draft:
        """Merge changes and stage them without publishing."""
        return super().draft(self.fold(df), **metrics)

    def commit(self, draft: Draft, **notes: Any) -> Version:
        """Publish staged changes on top of the current version, compacting when due."""
        current = self.version()
        folders = [*current.folders, *(draft.folders if draft.row_count else ())]
        compact_from = _digit_sum(current.number + 1, MERGE_EVERY) - 1
        if len(folders[compact_from:]) > 1:
            folders[compact_from:] = self.draft(
                self.read_folders(folders[compact_from:])
            ).folders
        return self.publish(folders, **notes)


def _digit_sum(number: int, base: int) -> int:
    return number % base + _digit_sum(number // base, base) if number else 0
