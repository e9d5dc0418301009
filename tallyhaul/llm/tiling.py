"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

Each group is split into blocks, and a task processes a tile: a block paired with itself or with
another block. A group's "core" is the members whose pairs with each other are already resolved; the
remaining members are its "rim". Core blocks are never paired with each other, so the cost is linear
for a group with a small rim.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhaul.llm.ragged import flatten_lists, parent_indices, sums
from tallyhaul.operators.skew import lookup_join
from tallyhaul.storage.scratch import materialize


def assign_blocks(
    members_df: DataFrame, key_col: str, weight: Column, block_size: int
) -> DataFrame:
    """Hash-partition the members of each group into blocks by ``key_col``.

    Expects materialized rows with ``group`` and ``in_core`` columns. The total ``weight`` of a
    block's members is about ``block_size``. Adds ``block`` (from -1 down for the core, from 0 up
    for the rim) and the block counts ``core_blocks`` and ``rim_blocks``.
    """
    in_core = col("in_core")
    key_hash = xxhash64(key_col)

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / block_size)

    counts_df = members_df.groupBy("group").agg(
        count_blocks(in_core).alias("core_blocks"),
        count_blocks(~in_core).alias("rim_blocks"),
    )
    block = when(in_core, -1 - pmod(key_hash, "core_blocks")).otherwise(
        pmod(key_hash, "rim_blocks")
    )
    return lookup_join(members_df, materialize(counts_df), ["group"]).withColumn(
        "block", block
    )


def tiles_of(members_df: DataFrame, fields: list[str]) -> DataFrame:
    """Return one row per block pair to compare in a group, with the lower block's members first.

    Each member is replicated to every tile that pairs its ``block`` with a block in ``meets``.
    """
    member = struct((col("block") > col("other")).alias("is_upper"), *fields)
    lower = least("block", "other")
    upper = greatest("block", "other")
    return (
        members_df.withColumn("other", explode("meets"))
        .groupBy("group", lower.alias("lower"), upper.alias("upper"))
        .agg(sort_array(collect_set(member)).alias("members"))
        .selectExpr("members", "lower = upper AS is_one_block")
    )


def pair_tile_members(
    tiles: pa.RecordBatch,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened members, tile offsets, and each member's comparison range (start, count)."""
    members, offsets = flatten_lists(tiles["members"])
    tile_idx = parent_indices(offsets)
    is_upper = members.field("is_upper").to_numpy(zero_copy_only=False)
    is_one_block = tiles["is_one_block"].to_numpy(zero_copy_only=False)[tile_idx]
    ends = offsets[1:][tile_idx]
    next_idx = np.arange(1, len(members) + 1)
    starts = np.where(is_one_block, next_idx, ends - sums(is_upper, offsets)[tile_idx])
    return members, offsets, starts, np.where(is_upper, 0, ends - starts)
