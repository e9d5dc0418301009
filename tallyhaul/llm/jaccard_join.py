"""An n-gram Jaccard self-join with Bayesian candidate pruning.

1. Identical texts are deduplicated into one node with a MinHash sketch.
2. Nodes that share an LSH band are compared a few MinHash values at a time, and a pair is pruned
   once it is too unlikely to reach the threshold. The connected components of the remaining pairs
   form candidate groups. Up to this point, sketches are shuffled but texts are not.
3. The texts of each candidate group are co-located, and every pair that survives the same pruning
   is verified exactly.

Pairs exist only inside tasks, which emit a count and one spanning forest edge per node. A bucket or
candidate group too large for one task is split into tiles, after a linear pass identifies its core.
A bucket's core is the set of nodes that survive pruning against one hub node and are therefore
connected. A candidate group's core is the set of texts close enough to a common centre that every
pair is guaranteed to be linked. Only pairs with a non-core member are compared individually, so a
template with millions of lightly edited copies takes linear work and still gets exact link counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhaul.llm.minhash import ShingleSets, SimilarityConfig
from tallyhaul.llm.ragged import (
    to_binary_array,
    split_by_weight,
    from_binary_array,
    parent_indices,
    concat_ranges,
)
from tallyhaul.llm.tiling import assign_blocks, pair_tile_members, tiles_of
from tallyhaul.llm.words import select_id_and_text, iter_text_chunks
from tallyhaul.operators.components import connected_components, find_component_roots
from tallyhaul.operators.dedup import top_n_per_group
from tallyhaul.operators.skew import lookup_join, apply_join_hint, salted_join
from tallyhaul.storage.scratch import materialize

_PAIRS_AT_ONCE = 200_000
# Shingles per unit of block capacity. Every text uses at least one unit.
_SHINGLES_PER_PLACE = 512
# Number of texts sampled to estimate an oversized group's centre. Any centre gives the same links.
_VOTERS = 9

_VERIFIED_SCHEMA = "node long, links long, root long, root_id long, cut boolean"


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 2048,
) -> DataFrame:
    """Link near-duplicate documents according to ``similarity`` and return one row per document.

    - ``class_id``: the minimum id in the document's connected component.
    - ``n_links``: the number of other documents linked to it, including exact duplicates.
    - ``copy_of``: the minimum id among documents with identical text.

    Rows with a null id are dropped. Null text is treated as empty, and texts with no words link
    only to each other. Each duplicate row counts as another copy and produces its own output row.
    Only the id and text columns are read. ``block_size`` bounds per-task memory.
    """
    text_key = struct(xxhash64("text").alias("a"), xxhash64(lit(1), "text").alias("b"))
    texts = select_id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    texts = texts.withColumn("text_key", text_key)
    schema = (
        "doc_id long, text_key struct<a: long, b: long>, shingles long, sketch binary"
    )
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity), schema)
    )
    nodes = materialize(
        sketches.groupBy("text_key", "shingles", "sketch")
        .agg(F.min("doc_id").alias("copy_of"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    buckets = _find_shared_buckets(nodes, similarity)
    groups = _find_candidate_groups(buckets, similarity, block_size)
    num_candidates = groups.count()
    candidates = materialize(
        nodes.join(apply_join_hint(groups, num_candidates), "node")
    )
    verified = materialize(
        _verify_links(candidates, buckets, texts, similarity, block_size)
    )
    classes = apply_join_hint(_assign_classes(verified, candidates), num_candidates)
    text_classes = nodes.join(classes, "node", "left").select(
        "text_key",
        coalesce("class_id", "copy_of").alias("class_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        "copy_of",
    )
    return salted_join(
        sketches.select("doc_id", "text_key"), text_classes, ["text_key"]
    ).drop("text_key")


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node``, ``sketch``, ``bucket`` and ``size`` for LSH buckets with multiple nodes."""
    width = similarity.band_values
    bands = (
        xxhash64(lit(band), substring("sketch", band * width + 1, width))
        for band in range(similarity.bands)
    )
    banded = nodes.select("node", explode(array(*bands)).alias("bucket"))
    sizes = banded.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    shared = salted_join(banded, sizes.hint("shuffle_hash"), ["bucket"])
    return materialize(shared.join(nodes.select("node", "sketch"), "node"))


def _find_candidate_groups(
    buckets: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Map each ``node`` with a candidate left after pruning to its connected component, ``group``."""
    members = buckets.withColumnRenamed("bucket", "group")
    is_oversized = col("size") > block_size

    def build_edges(assignments: DataFrame) -> DataFrame:
        tiles = tiles_of(assignments, ["node", "sketch"])
        return tiles.mapInArrow(
            partial(_connect_candidates, similarity), "a long, b long"
        )

    single_tile = _assign_single_tile(members.filter(~is_oversized))
    if (oversized := members.filter(is_oversized)).isEmpty():
        return connected_components(build_edges(single_tile)).toDF("node", "group")
    oversized = _assign_hubs(oversized, similarity)
    blocked_nodes = assign_blocks(oversized, "node", lit(1), block_size).filter(
        "rim_blocks > 0"
    )
    first_block = when(col("in_core"), 0).otherwise(-col("core_blocks"))
    multi_tile = blocked_nodes.withColumn(
        "meets", sequence(first_block, col("rim_blocks") - 1)
    )
    tile_edges = build_edges(
        single_tile.unionByName(multi_tile.select(single_tile.columns))
    )
    hub_edges = oversized.filter("in_core").select("node", "hub")
    return connected_components(tile_edges.union(hub_edges)).toDF("node", "group")


def _assign_single_tile(members: DataFrame) -> DataFrame:
    return members.withColumns({"block": lit(0), "meets": lit([0])})


def _assign_hubs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each bucket a ``hub`` and flag nodes that survive pruning against it as ``in_core``."""
    hub_aggs = F.min("node").alias("hub"), min_by("sketch", "node").alias("hub_sketch")
    with_hubs = lookup_join(
        members, materialize(members.groupBy("group").agg(*hub_aggs)), ["group"]
    )
    schema = with_hubs.drop("hub_sketch").schema.add("in_core", "boolean")
    return materialize(
        with_hubs.mapInArrow(partial(_prune_against_hubs, similarity), schema)
    )


def _verify_links(
    candidates: DataFrame,
    buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return each node's ``links`` count and lowest reachable ``root`` within each tile or core.

    ``cut`` flags candidate groups whose links are split across multiple tiles or cores.
    """
    weight = greatest(col("shingles") / _SHINGLES_PER_PLACE, lit(1))
    shard_counts = candidates.groupBy("group").agg(
        ceil(F.sum(weight) / block_size).alias("lots")
    )
    members = lookup_join(
        candidates, materialize(shard_counts.filter("lots > 1")), ["group"], "left"
    )
    members = members.withColumn("cut", isnotnull("lots"))

    def verify(assignments: DataFrame) -> DataFrame:
        fields = ["copy_of", "node", "copies", "cut", "sketch", "text"]
        tiles = tiles_of(_join_texts(assignments, texts), fields)
        return tiles.mapInArrow(partial(_verify_tiles, similarity), _VERIFIED_SCHEMA)

    single_tile = _assign_single_tile(members.filter("NOT cut"))
    if (oversized := members.filter("cut")).isEmpty():
        return verify(single_tile)
    oversized = _flag_core_nodes(oversized, texts, similarity)
    multi_tile = _find_candidate_blocks(
        assign_blocks(oversized, "text_key", weight, block_size), buckets
    )
    tile_links = verify(single_tile.unionByName(multi_tile.select(single_tile.columns)))
    return tile_links.unionByName(_build_core_links(oversized.filter("in_core")))


def _join_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each node to its ``text``. Duplicate document rows produce duplicate node rows."""
    nodes = materialize(nodes)
    node_texts = texts.withColumnRenamed("doc_id", "copy_of")
    return node_texts.join(
        apply_join_hint(nodes, nodes.count()), ["copy_of", "text_key"]
    )


def _flag_core_nodes(
    oversized: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``in_core``. Every shard of a group gets the same sample, and so the same centre."""

    def route_to_shards(nodes: DataFrame, shards: Column, is_sample: bool) -> DataFrame:
        routing_cols = shards.alias("to"), lit(is_sample).alias("votes")
        return nodes.select("group", "node", "copy_of", "text_key", *routing_cols)

    sample = top_n_per_group(oversized, ["group"], ["text_key"], _VOTERS, "rank")
    members = route_to_shards(
        oversized, array(pmod(xxhash64("text_key"), "lots")), is_sample=False
    )
    members = members.union(
        route_to_shards(sample, sequence(lit(0), col("lots") - 1), is_sample=True)
    )
    core_flags = (
        _join_texts(members, texts)
        .withColumn("lot", explode("to"))
        .groupBy("group", "lot")
        .agg(collect_set(struct("node", "votes", "text")).alias("members"))
        .mapInArrow(partial(_find_cores, similarity), "node long, in_core boolean")
    )
    return materialize(
        core_flags.join(apply_join_hint(oversized, oversized.count()), "node")
    )


def _find_candidate_blocks(blocked_nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return nodes with pairs left to verify, listing the blocks to compare against in ``meets``.

    A node is compared only against blocks containing nodes that share a bucket with it, so a text
    in a large, sparse group, such as a long chain of revisions, is replicated to few tiles. Core
    nodes are compared only against non-core nodes.
    """
    blocked_nodes = apply_join_hint(blocked_nodes, blocked_nodes.count())
    blocks = blocked_nodes.select("node", "group", "in_core", "block")
    bucket_members = materialize(buckets.select("node", "bucket").join(blocks, "node"))
    join_keys = ["bucket", "group", "in_core"]
    partner_core_flags = when(col("in_core"), lit([False])).otherwise(
        lit([False, True])
    )
    blocks_by_bucket = (
        bucket_members.withColumn("in_core", explode(partner_core_flags))
        .groupBy(*join_keys)
        .agg(collect_set("block").alias("meets"))
    )
    blocks_by_node = (
        salted_join(bucket_members, blocks_by_bucket, join_keys)
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("meets"))).alias("meets"))
    )
    return blocks_by_node.join(blocked_nodes, "node")


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Link each core node to the documents of every other node in the same core."""
    totals = cores.groupBy("group").agg(
        F.sum("copies").alias("documents"),
        min_by("node", struct("copy_of", "node")).alias("root"),
        F.min("copy_of").alias("root_id"),
    )
    with_totals = lookup_join(cores, materialize(totals), ["group"])
    return with_totals.selectExpr(
        "node", "documents - copies AS links", "root", "root_id", "cut"
    )


def _assign_classes(verified: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each node's total ``links`` and its ``class_id``.

    Nodes are already connected to their roots, so it is enough to merge each node's roots across
    the tiles of a split group. The graph of roots is much smaller than the full node graph.
    """
    totals = verified.groupBy("node").agg(
        F.sum("links").alias("links"),
        F.min("root").alias("root"),
        F.min("root_id").alias("id"),
    )
    min_root = F.min("root").over(Window.partitionBy("node"))
    roots = connected_components(
        verified.filter("cut").select("root", min_root).toDF("a", "b")
    )
    with_ids = candidates.join(apply_join_hint(roots, roots.count()), "node")
    min_ids = materialize(
        with_ids.groupBy("component").agg(F.min("copy_of").alias("lowest"))
    )
    merged = lookup_join(roots, min_ids, ["component"]).selectExpr(
        "node AS root", "lowest"
    )
    return lookup_join(totals, merged, ["root"], "left").select(
        "node", "links", coalesce("lowest", "id").alias("class_id")
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingles, offsets = similarity.shingles(chunk["text"])
        sketches = similarity.sketches(shingles, offsets).ravel()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_key": chunk["text_key"],
                "shingles": np.diff(offsets),
                "sketch": to_binary_array(
                    sketches, np.arange(len(offsets)) * similarity.sketch_bytes
                ),
            }
        )


def _decode_sketches(column: pa.Array) -> np.ndarray:
    return from_binary_array(column, np.uint8)[0].reshape(len(column), -1)


def _prune_against_hubs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = np.vstack(
            [_decode_sketches(batch[name]) for name in ("sketch", "hub_sketch")]
        )
        rows = np.arange(len(batch))
        core_rows, _ = similarity.prune(sketches, rows, rows + len(batch))
        in_core = pa.array(np.isin(rows, core_rows))
        yield batch.drop_columns("hub_sketch").append_column("in_core", in_core)


def _find_cores(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in (shard.values for batch in batches for shard in batch["members"]):
        is_sample = members.field("votes").to_numpy(zero_copy_only=False)
        in_core = similarity.core(members.field("text"), is_sample)
        yield pa.record_batch(
            {"node": members.field("node"), "in_core": in_core}
        ).filter(~is_sample)


def _connect_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest over the pairs that survive pruning.

    Pairs that are already connected are skipped. The first member of every tile is processed
    first, which connects most pairs in a bucket of near-duplicates.
    """
    for tiles in batches:
        members, offsets, partner_starts, partner_counts = pair_tile_members(tiles)
        sketches = _decode_sketches(members.field("sketch"))
        root = np.arange(len(members))
        order = np.argsort(root - offsets[parent_indices(offsets)], kind="stable")
        for chunk in split_by_weight(partner_counts[order], _PAIRS_AT_ONCE):
            rows = order[chunk]
            left = np.repeat(rows, partner_counts[rows])
            right = concat_ranges(partner_starts[rows], partner_counts[rows])
            is_disconnected = root[left] != root[right]
            left, right = similarity.prune(
                sketches, left[is_disconnected], right[is_disconnected]
            )
            root = find_component_roots(root[left], root[right], len(root))[root]
        nodes = members.field("node").to_numpy()
        non_roots = np.flatnonzero(nodes != nodes[root])
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[root[non_roots]]})


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked member's link count and lowest-id reachable node within its tile."""
    for tiles in batches:
        members, offsets, partner_starts, partner_counts = pair_tile_members(tiles)
        links = np.zeros(len(members), np.int64)
        root = np.arange(len(members))
        for start, stop in zip(offsets, offsets[1:]):
            tile = slice(start, stop)
            pairs = members[tile], partner_starts[tile] - start, partner_counts[tile]
            links[tile], local_roots = _link_members(similarity, *pairs)
            root[tile] = start + local_roots
        columns = {
            "node": members.field("node"),
            "links": links,
            "root": members.field("node").take(root),
            "root_id": members.field("copy_of").take(root),
            "cut": members.field("cut"),
        }
        yield pa.record_batch(columns).filter(links > 0)


def _link_members(
    similarity: SimilarityConfig,
    members: pa.StructArray,
    partner_starts: np.ndarray,
    partner_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    shingle_sets = ShingleSets(*similarity.shingles(members.field("text")))
    sketches = _decode_sketches(members.field("sketch"))
    copies = members.field("copies").to_numpy()
    id_order = np.argsort(members.field("copy_of").to_numpy())
    links = np.zeros(len(members), np.int64)
    root_ranks = np.argsort(id_order)
    for i in np.flatnonzero(partner_counts):
        partners = np.arange(partner_starts[i], partner_starts[i] + partner_counts[i])
        _, partners = similarity.prune(sketches, np.full_like(partners, i), partners)
        partners = partners[shingle_sets.jaccard(i, partners) >= similarity.threshold]
        links[i] += copies[partners].sum()
        links[partners] += copies[i]
        is_merged = np.zeros(len(members), bool)
        is_merged[root_ranks[partners]] = is_merged[root_ranks[i]] = True
        root_ranks[is_merged[root_ranks]] = is_merged.argmax()
    return links, id_order[root_ranks]
