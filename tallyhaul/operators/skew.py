"""Hot key detection and salting for skewed data.

Sampling only affects partitioning. Every row is processed, and results are the same regardless of
which keys are classified as hot.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhaul.session import get_shuffle_partitions

HOT_ROWS_SETTING = "spark.tallyhaul.hotKeyRows"
DEFAULT_HOT_ROWS = 25_000
SLICE = "_slice"
MAX_LOOKUP_ROWS = 100_000

# Expected number of sampled rows for a key that is exactly at the hot key threshold.
_SAMPLE_HITS = 50
# Salt buckets are hash-partitioned, so they must be much smaller than a partition to balance load.
_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys``. ``slices`` maps each value's hash to its salt bucket count."""

    keys: tuple[str, ...]
    slices: Mapping[int, int] = field(default_factory=dict)
    estimated_rows: float = 0

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from a sample.

        A hot key has at least ``spark.tallyhaul.hotKeyRows`` rows and fills at least half of an
        average partition, so there are at most two per shuffle partition regardless of table size.
        """
        spark = df.sparkSession
        threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        fraction = min(1.0, _SAMPLE_HITS / threshold)
        num_partitions = get_shuffle_partitions(spark)
        min_count = min(threshold, _SAMPLE_HITS)
        key_counts_df = (
            df.select(*keys)
            .sample(fraction=fraction, seed=0)
            .rollup(xxhash64(*keys).alias("digest"))
            .count()
            .filter(col("count") >= min_count)
            .orderBy(desc("count"), "digest")
        )
        counts = dict(key_counts_df.take(2 * num_partitions + 1))
        avg_partition_size = counts.pop(None, 0) / num_partitions
        hot_counts = {
            digest: count
            for digest, count in counts.items()
            if count >= avg_partition_size / 2
        }
        # Each salt bucket replicates the other side of the join, so enforce a minimum bucket size.
        bucket_size = max(avg_partition_size / _SLICES_PER_TASK, min_count / 2)
        buckets_per_key = {
            digest: math.ceil(count / bucket_size)
            for digest, count in hot_counts.items()
        }
        return cls(tuple(keys), buckets_per_key, sum(hot_counts.values()) / fraction)

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot key."""
        return xxhash64(*self.keys).isin(*self.slices) if self else lit(False)

    @property
    def sliced_keys(self) -> list[str]:
        """The columns to join or partition by after ``spread`` and ``replicate``."""
        return [*self.keys, SLICE] if self else list(self.keys)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of its salt buckets.

        The salt is a deterministic hash of the row, so a task retried after executor loss sends
        every row to the same partition. Identical rows therefore share a bucket: include a unique
        id, or pre-aggregate them into counts.
        """
        if not self:
            return df
        salt = pmod(F.hash(*df.columns), self._slice_count())
        return df.withColumn(SLICE, when(self.is_hot, salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key across all of its salt buckets."""
        if not self:
            return df
        max_salt = when(self.is_hot, self._slice_count() - 1).otherwise(0)
        return df.withColumn(SLICE, explode(sequence(lit(0), max_salt)))

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a skewed side to one with few rows per key; inner, left, left_semi or left_anti."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would return the replicated rows more than once"
            )
        return (
            self.spread(skewed_df)
            .join(self.replicate(lookup_df), self.sliced_keys, how)
            .drop(SLICE)
        )

    def _slice_count(self) -> Column:
        counts = map_from_arrays(
            lit(list(self.slices)), lit(list(self.slices.values()))
        )
        return counts[xxhash64(*self.keys)]


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join, salting the hot keys of ``skewed_df``. Join key types must match on both sides."""
    return HotKeys.find(skewed_df, keys).join(skewed_df, lookup_df, how)


def apply_join_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a join's build side: broadcast if ``max_rows`` is small enough, else shuffle hash."""
    return broadcast(df) if max_rows <= MAX_LOOKUP_ROWS else df.hint("shuffle_hash")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table whose cardinality is so low that every join key is hot.

    Counts the lookup table and broadcasts it if it is small enough; otherwise uses a salted join.
    """
    if lookup_df.count() <= MAX_LOOKUP_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)
