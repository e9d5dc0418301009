"""Shard assignment by a weighted hash tree of regions, racks and shards, in pure Spark expressions.

Each key traverses the tree from the root. At each level every child scores ``log(hash) / weight``
and the highest score wins, so children are selected in proportion to their weights (the straw
buckets of Weil et al., "CRUSH", 2006). A score depends only on the key and the child. When weights
change, keys therefore move only into or out of reweighted subtrees, never between unchanged ones.

A shard can be reserved in advance by marking it vacant. A key that maps to it is retried with a new
seed. Activating a vacant shard changes no weights: it takes its share of rows from all the other
shards, and no other rows move.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    from_json,
    lit,
    log,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tallyhaul.operators.skew import apply_join_hint
from tallyhaul.session import get_shuffle_partitions

_LEVELS = ("region", "rack", "number")
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. It receives rows in proportion to its ``weight``, unless it is vacant."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False


def build_even_layout(
    num_shards: int, regions: int = 3, racks: int = 4, per_rack: int = 4
) -> list[Shard]:
    """Spread shards 0 to ``num_shards - 1`` evenly over regions and racks; mark the rest vacant."""
    capacity = regions * racks * per_rack
    if not 0 < num_shards <= capacity:
        raise ValueError(f"The layout has room for 1 to {capacity} shards")
    return [
        Shard(
            n,
            f"region-{n % regions}",
            f"rack-{n // regions % racks}",
            vacant=n >= num_shards,
        )
        for n in range(capacity)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null is treated like any other key."""
    active_shards = [shard for shard in layout if not shard.vacant]
    if not active_shards or min(shard.weight for shard in layout) <= 0:
        raise ValueError(
            "A layout needs positive weights and a shard that is not vacant"
        )
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must differ")
    schema = "int"
    for _ in _LEVELS:
        schema = f"array<struct<name: string, weight: double, below: {schema}>>"
    tree = from_json(lit(json.dumps(_build_subtrees(layout))), schema)

    def traverse(attempt: Column) -> Column:
        subtree = tree
        for _ in _LEVELS:
            subtree = _select_child(subtree, xxhash64(key, attempt))
        return subtree

    # Allow enough attempts that fewer than one key in 2 ** 64 hits only vacant shards.
    p_vacant = sum(s.weight for s in layout if s.vacant) / sum(s.weight for s in layout)
    attempts = sequence(lit(0), lit(int(-64 / math.log2(p_vacant)) if p_vacant else 0))
    null_shard = lit(None).cast("int")
    shard_number = aggregate(
        attempts, null_shard, lambda acc, n: coalesce(acc, traverse(n))
    )
    return coalesce(shard_number, lit(active_shards[0].number))


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    id_col: str = "doc_id",
    key_col: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Rows are sharded by id, or by ``key_col`` if they must be co-located. Slots are ordered by a
    hash of the id, so a shard has the same pseudorandom order on any cluster. Numbering runs in
    parallel even for a hot key: each task numbers a hash range and offsets it by the row count of
    the preceding ranges.

    Rows with duplicate or null ids share a shard and get adjacent slots. Existing ``shard`` and
    ``slot`` columns are overwritten, and all other columns are preserved.
    """
    target_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    block_bits = math.ceil(target_blocks / len(layout)).bit_length()
    sort_key = xxhash64(lit("slot"), id_col)
    sharded_df = df.select(
        struct("*").alias("row"),
        shard_for_key(col(key_col or id_col), layout).alias("shard"),
        shiftright(sort_key, 64 - block_bits).alias("block"),
        sort_key.alias("order"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    sizes_df = sharded_df.groupBy("shard", "block").count()
    offsets_df = sizes_df.select(
        "shard", "block", (running_count - col("count")).alias("start")
    )
    block_row_number = row_number().over(
        Window.partitionBy("shard", "block").orderBy("order")
    )
    numbered_df = sharded_df.withColumn("place", block_row_number - 1).join(
        apply_join_hint(offsets_df, len(layout) << block_bits), ["shard", "block"]
    )
    slot = col("start") + col("place")
    output_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return numbered_df.select(output_row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _build_subtrees(
    shards: Sequence[Shard], depth: int = 0, parent: str = ""
) -> list[dict] | int | None:
    """Recursively build a node's subtrees. A leaf returns its shard number, or None if vacant."""
    if depth == len(_LEVELS):
        return None if shards[0].vacant else shards[0].number
    children = defaultdict(list)
    for shard in shards:
        children[f"{parent}/{getattr(shard, _LEVELS[depth])}"].append(shard)
    return [
        {
            "name": name,
            "weight": math.fsum(shard.weight for shard in child_shards),
            "below": _build_subtrees(child_shards, depth + 1, name),
        }
        for name, child_shards in children.items()
    ]


def _select_child(children: Column, seed: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, child["name"]), 11) + 1) / 2.0**53
        return struct(log(uniform) / child["weight"], child["below"].alias("below"))

    return array_max(transform(children, score_child))["below"]
