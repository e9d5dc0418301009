"""Tests comparing histogram-based top-k selection with a brute-force sort of all scores."""

from __future__ import annotations

import math
import operator
import random

import pytest
from pyspark.sql.functions import col

from tallyhaul.llm import queries
from tallyhaul.llm.expected_sql import NEAREST_VECTORS
from tallyhaul.llm.top_k import quantize, top_k_inner_products
from tests.compare import assert_rows
from tests.llm.corpus import assert_matches_corpus_sql, add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = [
        (n, v) for n, v in rows if n is not None and v is not None and None not in v
    ]
    results = []
    for query_id, query in dict(valid_rows).items():
        scores = sorted(
            (-sum(map(operator.mul, query, v)), n)
            for n, v in valid_rows
            if n != query_id
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        ]
    return results


def search_top_k(spark, rows: list[tuple], k: int, **kwargs):
    vectors = add_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    return top_k_inner_products(vectors, vectors, k, **kwargs)


def test_nearest_vectors_match_reference_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_corpus_sql(result_df, NEAREST_VECTORS, sample_dir)


def test_matches_brute_force_with_multiple_blocks_passes_and_ties(strained):
    rng = random.Random(0)
    rows = [
        (n, rng.choices(range(-4, 5), k=3) if n % 3 else [3, 3, 0])
        for n in range(-20, 70)
    ]
    assert_rows(
        search_top_k(strained, rows, 7, bin_bits=2, block_components=100),
        brute_force_top_k(rows, 7),
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [2**30, n % 5]) for n in range(12)]
    assert_rows(search_top_k(spark, rows, 2, bin_bits=16), brute_force_top_k(rows, 2))
    with pytest.raises(ValueError, match="smaller scale"):
        search_top_k(spark, [(1, [2**40])], 2)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, None),
        (3, [1, None]),
        (None, [9]),
        (4, []),
        (5, [-3]),
    ]
    assert_rows(search_top_k(spark, rows, 10), brute_force_top_k(rows, 10))
    assert_rows(search_top_k(spark, [], 10), [])


def test_quantize_floors_components_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.0001, math.nan, -math.inf, None],)], "x array<float>"
    )
    assert df.select(quantize(col("x"), 1024)).first()[0] == [512, -1, None, None, None]
