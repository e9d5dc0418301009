"""Test the Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhaul.llm import jaccard_join, queries
from tallyhaul.llm.expected_sql import NEAR_DUPLICATE_CLASSES
from tallyhaul.llm.jaccard_join import near_duplicates
from tallyhaul.llm.minhash import ShingleSets, SimilarityConfig
from tallyhaul.llm.tiling import tiles_of
from tallyhaul.operators import skew
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_matches_corpus_sql,
    documents,
    generate_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    ids, texts = zip(
        *((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    shingle_sets = list(map(shingles, texts))
    adjacency = [
        [n for n, right in enumerate(shingle_sets) if jaccard(left, right) >= 0.8]
        for left in shingle_sets
    ]
    component_ids = ids
    for _ in ids:
        component_ids = [
            min(component_ids[n] for n in neighbors) for neighbors in adjacency
        ]
    canonical_ids = [
        min(n for n, other in zip(ids, texts) if other == text) for text in texts
    ]
    return list(
        zip(
            ids,
            component_ids,
            (len(neighbors) - 1 for neighbors in adjacency),
            canonical_ids,
        )
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "new", f"new{seed}"])
    return " ".join(words)


def make_overlapping_pairs(
    num_pairs: int, num_shared: int, num_unique: int
) -> pa.Array:
    """Build text pairs with ``num_shared`` common shingles and ``num_unique`` unique to each."""
    word_lists = (
        [f"{pair}-{n}" for n in range(num_shared + 2 * num_unique + 4)]
        for pair in range(num_pairs)
    )
    return pa.array(
        [
            " ".join(part)
            for words in word_lists
            for part in (words[num_unique:], words[:-num_unique])
        ]
    )


@pytest.mark.parametrize(("shared", "own", "survivors"), [(80, 10, 500), (40, 30, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, own, survivors
):
    config = SimilarityConfig()
    sketches = config.sketches(
        *config.shingles(make_overlapping_pairs(500, shared, own))
    )
    match_rates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    expected = shared / (shared + 2 * own)
    assert match_rates.mean() == pytest.approx(expected, abs=0.01)
    assert match_rates.var() == pytest.approx(expected * (1 - expected) / 160, rel=0.2)
    left, _ = config.prune(sketches, np.arange(0, 1000, 2), np.arange(1, 1000, 2))
    assert len(left) == survivors


def test_posterior_crosses_tolerance_at_min_matches():
    grid = np.linspace(0, 1, 100_001)
    for num_hashes, min_matches in SimilarityConfig(
        tolerance=1e-3
    ).least_matches.items():
        densities = (
            grid**m * (1 - grid) ** (num_hashes - m)
            for m in (min_matches - 1, min_matches)
        )
        prob_below_min, prob_at_min = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert prob_below_min < 1e-3 <= prob_at_min


def test_similarities_within_a_tile_are_exact():
    texts = [
        apply_random_edits(generate_text(n % 7 // 5, 60), n % 4, n) for n in range(30)
    ] + ["", "bal", "BAL"]
    shingle_sets = ShingleSets(*SimilarityConfig().shingles(pa.array(texts)))
    for i, text in enumerate(texts):
        other_indices = np.delete(np.arange(len(texts)), i)
        expected = [jaccard(shingles(text), shingles(texts[j])) for j in other_indices]
        assert shingle_sets.jaccard(i, other_indices).tolist() == expected


@pytest.mark.parametrize("voters", [1, 2, 9])
def test_all_core_pairs_meet_threshold_for_any_voter_count(voters):
    texts = [apply_random_edits(generate_text(0, 200), n % 5, n) for n in range(80)]
    in_core = SimilarityConfig().core(pa.array(texts), np.arange(80) < voters)
    core_sets = [shingles(text) for text, is_member in zip(texts, in_core) if is_member]
    assert 20 < len(core_sets) < 80
    assert min(jaccard(a, b) for a, b in combinations(core_sets, 2)) >= 0.8


def test_core_membership_ends_exactly_at_provable_bound():
    words = [f"w{n}" for n in range(104)]
    texts = pa.array(map(" ".join, [words, words[10:], words[:-10], words[11:], []]))
    in_core = SimilarityConfig().core(texts, np.arange(5) == 0)
    assert in_core.tolist() == [True, True, True, False, False]


def test_links_dense_cluster_without_all_pairs_comparison(spark, monkeypatch):
    def spy_tiles_of(members, fields):
        replica_counts.append(
            members.selectExpr("coalesce(sum(size(meets)), 0)").first()[0]
        )
        return tiles_of(members, fields)

    replica_counts = []
    monkeypatch.setattr(jaccard_join, "tiles_of", spy_tiles_of)
    texts = [apply_random_edits(generate_text(0, 200), 1, n) for n in range(200)] + [
        apply_random_edits(generate_text(0, 200), 4, 7)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (-1, texts[4])]
    assert_rows(
        near_duplicates(documents(spark, rows), block_size=8),
        brute_force_jaccard_join(rows),
    )
    # Pairing all 25 blocks would shuffle each text 25 times, and its sketch 25 times per band.
    assert sum(replica_counts[:-1]) < 32 * len(texts) and replica_counts[-1] < 2 * len(
        texts
    )


def test_large_clusters_and_chains_keep_all_links_across_tiles(strained, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 0)
    cluster = [apply_random_edits(generate_text(0, 120), n % 4, n) for n in range(90)]
    chain = [
        " ".join(generate_text(1, 500).split()[7 * n : 7 * n + 100]) for n in range(40)
    ]
    boundary_texts = [
        generate_text(2, 44),
        generate_text(2, 54),
        generate_text(3, 43),
        generate_text(3, 54),
    ]
    texts = [
        *cluster,
        *chain,
        *boundary_texts,
        *(generate_text(n, 50) for n in range(10, 30)),
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    assert_rows(
        near_duplicates(documents(strained, rows), block_size=8),
        brute_force_jaccard_join(rows),
    )


def test_handles_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (10, apply_random_edits(generate_text(8, 60_000), 50, 0)),
        (11, "Bal"),
        (11, "bal bal"),
    ]
    assert_rows(near_duplicates(documents(spark, rows)), brute_force_jaccard_join(rows))
    assert_rows(near_duplicates(documents(spark, [])), [])


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    classes_df = queries.near_duplicate_classes(spark, sample_dir)
    assert_matches_corpus_sql(classes_df, NEAR_DUPLICATE_CLASSES, sample_dir)
