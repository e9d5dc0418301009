"""Skew-tolerant running aggregates over ordered groups.

A plain window processes a whole group in one task. Here, hot groups are range-partitioned into
blocks by their sort order. Each block is aggregated independently and then combined with an offset
from the preceding blocks, computed from one partial aggregate row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_union,
    hll_union_agg,
    last,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from tallyhaul.functions.periods import seconds_between, timestamp_literal
from tallyhaul.operators.skew import HotKeys, apply_join_hint
from tallyhaul.session import get_shuffle_partitions

_BLOCK = "_block"
_POSITION = "_position"
_SAMPLES_PER_BLOCK = 50


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of ``value`` over the preceding rows of the group; zero for the first row."""

    value: Column

    def scan(self, value: Column, window: WindowSpec) -> Column:
        return coalesce(F.sum(value).over(_preceding_rows_frame(window)), lit(0))

    def summarise(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, local: Column, offset: Column) -> Column:
        return local + coalesce(offset, lit(0))


class GroupSum(PrecedingSum):
    """The sum of ``value`` over the whole group."""

    def scan(self, value: Column, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return coalesce(F.sum(value).over(full_frame), lit(0))

    def combine(self, local: Column, offset: Column) -> Column:
        return coalesce(offset, local)


@dataclass(frozen=True)
class PrecedingLastValue:
    """The last non-null ``value`` among the preceding rows of the group."""

    value: Column

    def scan(self, value: Column, window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(_preceding_rows_frame(window))

    def summarise(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def combine(self, local: Column, offset: Column) -> Column:
        return coalesce(local, offset)


@dataclass(frozen=True)
class PrecedingSketchUnion:
    """The union of the preceding rows' HyperLogLog sketches (``value``); null for the first row."""

    value: Column

    def scan(self, value: Column, window: WindowSpec) -> Column:
        frame = _preceding_rows_frame(window)
        return when(count(value).over(frame) > 0, hll_union_agg(value).over(frame))

    def summarise(self, sort_key: Column) -> Column:
        return hll_union_agg(self.value)

    def combine(self, local: Column, offset: Column) -> Column:
        return coalesce(hll_union(local, offset), local, offset)


RunningAggregate = PrecedingSum | PrecedingLastValue | PrecedingSketchUnion


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add running ``aggregates`` to the rows of each group, sorted ascending by ``order_by``.

    The sort key must be unique within a group. Its first column must be a non-null number or
    timestamp_ntz, because hot groups are range-partitioned on it. Pass ``hot_keys`` if they are
    already known.
    """
    hot_keys = HotKeys.find(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return _apply_window_aggregates(df, keys, order_by, aggregates)
    num_blocks = sum(hot_keys.slices.values())
    fraction = min(1.0, _SAMPLES_PER_BLOCK * num_blocks / hot_keys.estimated_rows)
    blocks_df = _assign_range_blocks(
        df, order_by[0], hot_keys.is_hot, num_blocks, fraction
    )
    offsets_df = _compute_block_offsets(
        blocks_df.filter(hot_keys.is_hot), keys, order_by, aggregates
    )
    max_blocks = len(hot_keys.slices) * (num_blocks + 1)
    return _apply_block_aggregates(
        blocks_df, apply_join_hint(offsets_df, max_blocks), keys, order_by, aggregates
    )


def add_global_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    num_blocks: int | None = None,
) -> DataFrame:
    """Like ``add_running_aggregates``, with the whole table as one group. Scans ``df`` three times.

    Callers that already know the row count can size ``num_blocks`` accordingly.
    """
    num_blocks = (
        get_shuffle_partitions(df.sparkSession) if num_blocks is None else num_blocks
    )
    if num_blocks <= 1:
        return _apply_window_aggregates(df, [], order_by, aggregates)
    blocks_df = _assign_range_blocks(df, order_by[0], lit(True), num_blocks)
    offsets_df = _compute_block_offsets(blocks_df, [], order_by, aggregates)
    return _apply_block_aggregates(
        blocks_df, apply_join_hint(offsets_df, num_blocks + 1), [], order_by, aggregates
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: agg.scan(agg.value, window) for name, agg in aggregates.items()}
    )


def _assign_range_blocks(
    df: DataFrame,
    range_col: str,
    should_split: Column,
    num_blocks: int,
    fraction: float = 1.0,
) -> DataFrame:
    """Bucket rows into ranges of ``range_col`` with roughly equal row counts.

    Rows that do not satisfy ``should_split`` stay in block 0. Range boundaries are estimated by
    sampling a ``fraction`` of the rows.
    """
    position = col(range_col)
    if isinstance(df.schema[range_col].dataType, TimestampNTZType):
        position = seconds_between(timestamp_literal(datetime(1970, 1, 1)), position)
    with_position = df.withColumn(_POSITION, position.cast("double"))
    probabilities = [i / num_blocks for i in range(num_blocks)]
    sample = (
        with_position.filter(should_split)
        .select(_POSITION)
        .sample(fraction=fraction, seed=0)
    )
    boundaries = sample.approxQuantile(_POSITION, probabilities, 0.25 / num_blocks) or [
        0.0
    ]
    splits = [float("-inf"), *sorted(set(boundaries)), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=_POSITION, outputCol=_BLOCK
    ).transform(with_position)
    block_id = when(should_split, col(_BLOCK).cast("int")).otherwise(0)
    return bucketed.withColumn(_BLOCK, block_id).drop(_POSITION)


def _compute_block_offsets(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute each block's offset: the contribution from the other blocks in its group."""
    window = Window.partitionBy(*keys).orderBy(_BLOCK)
    offsets_df = (
        blocks_df.groupBy(*keys, _BLOCK)
        .agg(
            *(
                agg.summarise(struct(*order_by)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .withColumns(
            {name: agg.scan(col(name), window) for name, agg in aggregates.items()}
        )
    )
    return offsets_df.toDF(*(f"_carried_{name}" for name in offsets_df.columns))


def _apply_block_aggregates(
    blocks_df: DataFrame,
    offsets_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    block_keys = [*keys, _BLOCK]
    join_condition = [
        col(name).eqNullSafe(col(f"_carried_{name}")) for name in block_keys
    ]
    combined_cols = {
        name: agg.combine(col(name), col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        _apply_window_aggregates(blocks_df, block_keys, order_by, aggregates)
        .join(offsets_df, join_condition, "left")
        .withColumns(combined_cols)
        .drop(_BLOCK, *offsets_df.columns)
    )
