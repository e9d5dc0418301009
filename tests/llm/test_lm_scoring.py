"""Test the n-gram automaton against a recursive reference implementation and on held-out text."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhaul.llm import queries
from tallyhaul.llm.lm_scoring import score_texts
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text

END_TOKEN = b""


def brute_force_scores(rows: list[tuple], is_held_out, order: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for n, text in rows
        if not is_held_out(n)
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    continuation_counts = Counter(ngram[:-1] for ngram in counts)
    unigram_denominator = (
        len(train_ngrams) + sum(len(ngram) == 1 for ngram in counts) + 1
    )

    def compute_prob(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_denominator
        backoff_mass = 20 * max(continuation_counts[ngram[:-1]], 1)
        return (counts[ngram] + backoff_mass * compute_prob(ngram[1:])) / (
            context_counts[ngram[:-1]] + backoff_mass
        )

    def score_document(doc_id: int | None, ngrams: list[tuple]) -> tuple:
        in_vocab_count = sum(ngram[-1:] in counts for ngram in ngrams)
        scores = (
            math.fsum(math.log10(compute_prob(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(ngrams),
            in_vocab_count,
            len(train_ngrams),
            *scores,
        )

    return [score_document(doc_id, extract_ngrams(text)) for doc_id, text in rows]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_edge_case_scores_match_reference_across_blocks_and_shards(spark, order):
    rows = [
        *EDGE_CASE_DOCS,
        *((100 + n, generate_text(n % 9, 7 * n)) for n in range(60)),
    ]
    is_held_out = col("doc_id") % 3 == 0
    size_options = {"block_bytes": 9_000, "shard_tokens": 15_000}
    scores_df = score_texts(
        documents(spark, rows), is_held_out, order=order, **size_options
    )
    expected = brute_force_scores(rows, lambda n: n is not None and n % 3 == 0, order)
    assert_rows(scores_df.drop("perplexity"), expected)


def test_text_probabilities_sum_to_one(spark):
    """With one known and one unknown word, texts up to 12 words hold almost all the probability."""
    texts = [" ".join(bin(n)[3:]) for n in range(1, 2**13)]
    rows = [*((-n, "1 " * (n % 3)) for n in range(1, 200)), *enumerate(texts)]
    scores_df = score_texts(
        documents(spark, rows), col("doc_id") >= 0, order=3, novelty=1.0
    )
    assert (
        0.9999
        < scores_df.filter("held_out").agg(F.sum(F.pow(10.0, "score"))).first()[0]
        <= 1
    )


def test_backoff_mass_counts_each_continuation_once_across_blocks(spark):
    rows = [(n, "bal dem") for n in range(100)] + [(100, "bal dem"), (101, "bal fin")]
    scores_df = score_texts(documents(spark, rows), col("doc_id") >= 100, novelty=1.0)
    expected = 3 * math.log10((100 + 101 / 304) / 101)
    assert scores_df.filter("doc_id = 100").first().score == pytest.approx(expected)


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = score_texts(
        documents(spark, [(1, "bal"), (2, None)]), lit(True), order=3
    )
    assert_rows(
        scores_df,
        [(1, True, 2, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert_rows(score_texts(documents(spark, []), lit(False)), [])


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out_df = queries.language_model_scores(spark, f"{data_root}/sf0.01").filter(
        "held_out"
    )
    assert held_out_df.selectExpr("avg(int(score > base_score))").first()[0] > 0.85
