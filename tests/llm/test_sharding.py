"""Tests for hierarchical hash sharding: weighted distribution and minimal movement on rebalance."""

from __future__ import annotations

import re
import zlib
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tallyhaul.llm import queries
from tallyhaul.llm.corpus import read_corpus
from tallyhaul.llm.sharding import (
    Shard,
    assign_shards,
    build_even_layout,
    shard_for_key,
    write_shards,
)
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents

NUM_KEYS = 40_000


def compute_shard_assignments(spark, *layouts):
    shard_cols = (
        shard_for_key(col("id"), layout).alias(str(n))
        for n, layout in enumerate(layouts)
    )
    return [
        column
        for _, column in spark.range(NUM_KEYS).select(*shard_cols).toPandas().items()
    ]


def assert_contiguous_slots(rows) -> None:
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_row_distribution_matches_weights_in_unbalanced_tree(spark):
    layout = [Shard(0, "a", "x", 1), Shard(1, "a", "x", 4), Shard(2, "a", "y", 2)]
    layout += [Shard(3, "b", "x", 3), Shard(4, "b", "x", 5, vacant=True)]
    (shards,) = compute_shard_assignments(spark, layout)
    fractions = shards.value_counts(normalize=True).to_dict()
    assert fractions == pytest.approx({0: 0.1, 1: 0.4, 2: 0.2, 3: 0.3}, abs=0.01)


def test_adding_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(spark):
    before, after = compute_shard_assignments(
        spark, build_even_layout(40), build_even_layout(41)
    )
    moved = before != after
    assert set(after[moved]) == {40} and set(before[moved]) == set(range(40))
    assert after.value_counts().to_numpy() == pytest.approx(NUM_KEYS / 41, rel=0.13)


def test_increasing_shard_weight_moves_rows_only_into_enclosing_subtrees(spark):
    layout = build_even_layout(48)
    before, after = compute_shard_assignments(
        spark, layout, [replace(layout[0], weight=3), *layout[1:]]
    )
    paths = [(shard.region, shard.rack, shard.number) for shard in layout]
    moves = {(old, new) for old, new in zip(before, after) if old != new}
    assert moves
    for old, new in moves:
        depth = next(n for n in (1, 2, 3) if paths[old][:n] != paths[new][:n])
        assert paths[new][:depth] == paths[0][:depth]


def test_slots_are_independent_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50")
    assigned_rows = assign_shards(
        spark.range(2_000), build_even_layout(5), "id"
    ).collect()
    assert_contiguous_slots(assigned_rows)
    assert_rows(
        assign_shards(session.range(0, 2_000, 1, 3), build_even_layout(5), "id"),
        assigned_rows,
    )


def test_hot_key_maps_to_one_shard_but_spans_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(3_000).withColumn("site", expr("if(id % 3 = 0, 0, id)"))
    assigned_df = assign_shards(
        skewed_df, build_even_layout(4, 2, 1, 2), "id", key_col="site"
    )
    rows = assigned_df.withColumn("task", spark_partition_id()).collect()
    hot_key_rows = [row for row in rows if row.site == 0]
    assert_contiguous_slots(rows)
    assert (
        len({row.shard for row in hot_key_rows}) == 1
        and len({row.task for row in hot_key_rows}) > 4
    )


def test_edge_case_rows_round_trip_through_sharded_write(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_DOCS)
    assigned_df = assign_shards(
        docs.withColumn("slot", lit("old")), build_even_layout(3)
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(written_df.collect())
    assert_rows(written_df.select(docs.columns), docs.collect())
    assert written_df.where("doc_id = 5").select("shard").distinct().count() == 1
    assert_rows(assign_shards(documents(spark, []), build_even_layout(3)), [])


def test_shards_sample_corpus_without_python_udfs(spark, sample_dir, capsys):
    shards = queries.document_shards(spark, sample_dir)
    shards.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    docs = read_corpus(spark, sample_dir, "documents").collect()
    digests = [
        (d.doc_id, len(d.text.encode()) + 16, zlib.crc32(d.text.encode())) for d in docs
    ]
    assert_rows(shards.select("doc_id", "size", "text_crc32"), digests)
    assert_contiguous_slots(
        shards.where("shard < 40 AND grown_shard IN (shard, 40)").collect()
    )
