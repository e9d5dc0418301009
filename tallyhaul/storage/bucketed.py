"""A hash-bucketed merge-on-read table that supports key lookups without a full scan."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, expr, lit, pmod, xxhash64

from tallyhaul.operators.bounded import collect_at_most
from tallyhaul.storage.folded import MergeOnReadTable
from tallyhaul.storage.snapshot import Draft

BUCKET_ROWS = 1_000

_FEWEST_BUCKETS, _MOST_BUCKETS = 32, 4_096
# With at least this many keys, the expected number of prunable buckets is below one.
_KEYS_FOR_ALL_BUCKETS = _MOST_BUCKETS * math.log(_MOST_BUCKETS)
_MARK = "-bucketed"


class BucketedTable(MergeOnReadTable):
    """A table whose large Parquet directories are partitioned by a hash of ``key``.

    Each directory's bucket count n is a power of two based on its size. Bucket IDs range from n to
    2n - 1, so one partition filter works for all directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        key: str,
    ) -> None:
        super().__init__(spark, path, schema, fold)
        self.key = key

    def read_buckets(
        self, wanted: DataFrame, number: int | None = None, key_count: int = 0
    ) -> DataFrame:
        """Read unmerged rows from at least the buckets that the keys in ``wanted`` hash to.

        Pass an approximate ``key_count`` if known. This avoids scanning the keys when there are
        too many for bucket pruning to help.
        """
        folders = self.version(number).folders
        bucketed = [folder for folder in folders if folder.endswith(_MARK)]
        if not bucketed or key_count >= _KEYS_FOR_ALL_BUCKETS:
            return self.read_folders(folders)
        unbucketed_df = self.read_folders(
            [folder for folder in folders if folder not in bucketed]
        )
        return unbucketed_df.union(
            self.read_folders(bucketed, self._is_touched(wanted))
        )

    def read_matching(
        self, wanted: DataFrame, number: int | None = None, key_count: int = 0
    ) -> DataFrame:
        """Read the unmerged rows that match the keys in ``wanted``.

        Deduplicate the keys first: duplicates do not affect the result, but all go to one task.
        """
        keys = wanted.select(self.key)
        return self.read_buckets(keys, number, key_count).join(
            keys, self.key, "left_semi"
        )

    def draft(self, df: DataFrame, **metrics: Column) -> Draft:
        """Stage merged changes, then write a bucketed copy if the row count is large enough.

        The unbucketed copy backs the draft's rows and later appears in ``unused_folders``.
        The ``key_count`` metric is its approximate number of distinct keys.
        """
        draft = super().draft(df, **metrics, key_count=approx_count_distinct(self.key))
        num_buckets = min(
            1 << (draft.row_count // BUCKET_ROWS).bit_length(), _MOST_BUCKETS
        )
        if num_buckets < _FEWEST_BUCKETS:
            return draft
        folder = f"{draft.folders[0]}{_MARK}"
        bucketed_df = draft.rows.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.sortWithinPartitions("bucket", self.key).write.parquet(
            folder, partitionBy="bucket"
        )
        return replace(draft, folders=[folder])

    def _bucket(self, num_buckets: int) -> Column:
        return num_buckets + pmod(xxhash64(self.key), num_buckets)

    def _is_touched(self, wanted: DataFrame) -> Column:
        """Build a partition filter for the buckets that may contain the keys in ``wanted``."""
        buckets_df = wanted.select(self._bucket(_MOST_BUCKETS)).distinct()
        bucket_ids = [
            row[0] for row in collect_at_most(buckets_df, _MOST_BUCKETS, "buckets")
        ]
        bucket_counts = [1 << power for power in range(_MOST_BUCKETS.bit_length())]
        in_list = ", ".join(
            {str(n + bucket % n) for n in bucket_counts for bucket in bucket_ids}
        )
        return expr(f"bucket IN ({in_list})") if bucket_ids else lit(False)
