"""Test spaced-seed matching against a brute-force window scan, using synthetic benchmark items."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tallyhaul.llm import decontamination, queries
from tallyhaul.llm.corpus import read_corpus
from tallyhaul.llm.decontamination import OverlapRule, find_overlaps, flag_contaminated
from tallyhaul.operators import skew
from tests.awkward import frame
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    add_conflicting_columns,
)

ITEM = [f"w{n}" for n in range(13)]


def benchmark(spark, rows):
    return add_conflicting_columns(frame(spark, rows, "item_id bigint, text string"))


def brute_force_overlap(doc: list[str], item: list[str]) -> tuple | None:
    windows = []
    for shift in range(-len(item), len(doc)):
        matches = [
            shift + n
            for n, word in enumerate(item)
            if doc[max(shift + n, 0) :][:1] == [word]
        ]
        matches = [pos for pos in matches if pos >= 0]
        windows += [
            [pos for pos in matches if 0 <= pos - start < 13] for start in matches
        ]
    windows = [window for window in windows if len(window) >= min(11, len(item))]
    positions = sum(windows, [])
    return (min(positions), max(positions), max(map(len, windows))) if windows else None


def test_matches_any_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    passages = (
        ["new" if n in positions else w for n, w in enumerate(ITEM)]
        for positions in substitutions
    )
    docs_df = documents(
        spark, enumerate(f"bal {' '.join(words)} bal" for words in passages)
    )
    overlaps_df = find_overlaps(docs_df, benchmark(spark, [(0, " ".join(ITEM))]))
    assert_rows(
        overlaps_df.select("doc_id", "matched_words"), [(n, 11) for n in range(78)]
    )


def test_saturated_filter_and_shuffle_join_match_brute_force(strained, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 0)
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", 64)
    rng = random.Random(0)
    docs, items = (
        [rng.choices("ab", k=rng.randint(8, 24)) for _ in range(n)] for n in (40, 12)
    )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (overlap := brute_force_overlap(doc, item))
    ]
    overlaps_df = find_overlaps(
        documents(strained, enumerate(map(" ".join, docs))),
        benchmark(strained, enumerate(map(" ".join, items))),
    )
    assert 50 < len(expected) < 400
    assert_rows(overlaps_df, expected)


def test_handles_edge_cases_and_ignores_case_and_punctuation(spark):
    tail = ",\n".join(generate_text(8, 60_000).upper().split()[-9:])
    items = [
        (1, None),
        (2, ""),
        (3, "bal " * 7),
        (4, tail),
        (4, tail),
        (None, generate_text(5, 30)),
    ]
    items += [(6, generate_text(6, 30)), (7, "bal " * 40)]
    docs_df = documents(spark, EDGE_CASE_DOCS)
    leaked_item_by_doc = {5: None, None: 6, 8: 4, 2**62: 7}
    assert_rows(
        flag_contaminated(docs_df, find_overlaps(docs_df, benchmark(spark, items))),
        [
            (
                n,
                n in leaked_item_by_doc,
                int(n in leaked_item_by_doc),
                leaked_item_by_doc.get(n),
            )
            for n, _ in EDGE_CASE_DOCS
        ],
    )
    assert_rows(find_overlaps(docs_df, benchmark(spark, [])), [])
    assert_rows(find_overlaps(documents(spark, []), benchmark(spark, items)), [])


def test_overlaps_do_not_span_documents(spark):
    docs_df = frame(
        spark, enumerate([" ".join(ITEM[:7]), " ".join(ITEM[7:])]), "n int, body string"
    )
    items_df = benchmark(spark, [(0, " ".join(ITEM))])
    assert_rows(
        find_overlaps(docs_df.coalesce(1), items_df, id_col="n", text_col="body"), []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111",))


def test_sample_corpus_flags_exactly_the_verbatim_matches(spark, sample_dir):
    docs, items = (
        read_corpus(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc.doc_id, any(item.text in doc.text for item in items)) for doc in docs
    ]
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    assert any(is_leaked for _, is_leaked in expected)
    assert_rows(leaks_df.select("doc_id", "contaminated"), expected)
