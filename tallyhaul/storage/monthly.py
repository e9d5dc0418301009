"""A snapshot partitioned by month, so each month can be read and overwritten independently."""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhaul.storage.files import Folder
from tallyhaul.storage.snapshot import Draft, Snapshot


class MonthlySnapshot(Snapshot):
    """A table partitioned by its ``year_month`` column."""

    _partition_by = "month"

    def read_months(self, months: Collection[str]) -> DataFrame:
        """Read the current rows of the given months without listing other partitions."""
        return self.read_folders(
            [f for f in self.version().folders if get_folder_month(f) in months]
        )

    def replace_months(
        self, months: Collection[str], df: DataFrame, **notes: Any
    ) -> Draft:
        """Overwrite the given months with ``df``, whose rows must all belong to those months.

        A listed month with no rows is dropped. Files for all other months are unchanged.
        """
        draft = self.draft(df)
        unexpected = sorted(
            {get_folder_month(folder) for folder in draft.folders} - set(months)
        )
        if unexpected:
            raise ValueError(
                f"Rows lie outside the months to replace: {', '.join(unexpected)}"
            )
        unchanged = [
            f for f in self.version().folders if get_folder_month(f) not in months
        ]
        self.publish([*unchanged, *draft.folders], **notes)
        return draft

    def months_changed_since(self, number: int) -> set[str]:
        """Return the months added, rewritten or removed since the given version."""
        changed_folders = set(self.version(number).folders) ^ set(
            self.version().folders
        )
        return {get_folder_month(folder) for folder in changed_folders}

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by month and sort. Rebalancing splits large months across tasks and files."""
        return (
            df.withColumn(self._partition_by, col("year_month"))
            .hint("rebalance", self._partition_by)
            .sortWithinPartitions(self._partition_by, *self.sort_by)
        )

    def _leaf_folders(self, path: str) -> list[str]:
        names = Folder(self.spark, path).names()
        return [
            f"{path}/{name}"
            for name in names
            if name.startswith(f"{self._partition_by}=")
        ]


def get_folder_month(folder: str) -> str:
    """Extract the month from a monthly snapshot's partition path."""
    return folder.rpartition("=")[2]
