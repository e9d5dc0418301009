"""Toxicity model tests on held-out rows. The group 'Zorvish' and insult 'quaxing' are fictional."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit

from tallyhaul.llm import queries
from tallyhaul.llm.corpus import read_corpus
from tallyhaul.llm.factorization import FactorizationMachine
from tallyhaul.llm.labelled import deduplicate_labelled_texts, sample_labelled_docs
from tallyhaul.llm.toxicity import fit_toxicity, score_toxicity
from tests.awkward import frame
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.5, rng.normal(size=6), rng.normal(size=(6, 3)))
    interactions = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations([0, 2, 5], 2)
    )
    expected = 0.5 + model.weights[[0, 2, 5]].sum() + interactions
    assert model.logits(np.array([[1, 0, 1, 0, 0, 1]])) == pytest.approx([expected])


def test_learns_feature_interactions_where_linear_model_fails(spark):
    """Each of the four words appears equally often in toxic and non-toxic texts."""
    phrases = [
        "quaxing weather",
        "quaxing zorvish",
        "welcome zorvish",
        "welcome weather",
    ]
    docs = documents(
        spark, ((n, f"{generate_text(n, 8)} {phrases[n % 4]}") for n in range(1200))
    )
    labels = frame(spark, ((n, n % 2) for n in range(1000)), LABELS_SCHEMA)

    def count_held_out_errors(rank: int) -> int:
        scores = score_toxicity(docs, fit_toxicity(docs, labels, rank=rank))
        return scores.filter("doc_id >= 1000 AND predicted != doc_id % 2").count()

    assert count_held_out_errors(rank=8) == 0
    assert count_held_out_errors(rank=0) >= 50


def test_flags_unseen_insult_variant_at_end_of_long_text(spark):
    insults = ["quaxing", "Quaxed!", "quaxer,", "quaxy"]
    train_rows = [
        (n, generate_text(n, 40) + f" {insults[n % 4]}" * (n % 5 == 0))
        for n in range(300)
    ]
    labels = frame(spark, ((n, int(n % 5 == 0)) for n in range(300)), LABELS_SCHEMA)
    model = fit_toxicity(documents(spark, train_rows), labels)
    texts = [generate_text(0, 50_000), generate_text(0, 50_000) + " QUAXLINGS.", ""]
    scores = score_toxicity(documents(spark, enumerate(texts)), model)
    assert_rows(scores.drop("score"), [(0, 0), (1, 1), (2, 0)])


def test_classifies_held_out_sample_documents(spark, data_root):
    scores = queries.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    labels = read_corpus(spark, f"{data_root}/sf0.1", "labels")
    flag_rates = dict(
        scores.join(labels, "doc_id").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_recall_stays_high_when_a_third_of_training_rows_are_duplicates(
    spark, data_root
):
    docs = read_corpus(spark, f"{data_root}/sf0.1", "documents").select(
        "doc_id", "text"
    )
    labels = read_corpus(spark, f"{data_root}/sf0.1", "labels").select(
        "doc_id", "toxic"
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    train_labels = labels.filter(~is_held_out)
    # Inject synthetic duplicates of a long, non-toxic document.
    ids = spark.range(-(train_labels.count() // 2), 0)
    duplicates = ids.withColumn("text", lit(docs.filter("doc_id = 7676").first().text))
    model = fit_toxicity(
        docs.union(duplicates), train_labels.union(ids.withColumn("toxic", lit(0)))
    )
    scores = score_toxicity(docs.filter(is_held_out), model)
    flag_rates = dict(
        scores.join(labels, "doc_id").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_flags_every_insult_in_large_vocabulary(spark):
    # The synthetic insults are single-character words, so no two share a stem.
    insults = [chr(0x4E00 + n) for n in range(1200)]
    rows = [
        (n, f"{generate_text(n, 3)} {insults[n % 1200] * (n < 7_200)}")
        for n in range(20_000)
    ]
    labels = frame(spark, ((n, int(n < 7_200)) for n in range(20_000)), LABELS_SCHEMA)
    model = fit_toxicity(documents(spark, rows), labels)
    scores = score_toxicity(documents(spark, enumerate(["", *insults])), model)
    assert_rows(
        scores.groupBy(col("doc_id") > 0).sum("predicted"), [(False, 0), (True, 1200)]
    )


def test_deduplicates_texts_using_majority_label(spark):
    rows = [
        *enumerate(["bal", "bal", "bal", "bal", "dem", "dem", "fin", "fin"]),
        (6, "gor"),
    ]
    labels = frame(spark, enumerate([None, 1, 0, 0, 0, 1, 1, 0]), LABELS_SCHEMA)
    assert_rows(
        deduplicate_labelled_texts(documents(spark, rows), labels),
        [(1, 0), (4, 1), (6, 1), (7, 0)],
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1)], [(4, 1), (4, 0), (5, 0), (None, 1), (8, None), (9, 7), (99, 1)]],
)
def test_edge_case_rows_and_labels_yield_one_probability_per_row(spark, labels):
    docs = documents(spark, EDGE_CASE_DOCS)
    model = fit_toxicity(docs, frame(spark, labels, LABELS_SCHEMA))
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1
    assert_rows(score_toxicity(documents(spark, []), model), [])


def test_training_sample_is_bounded_and_deterministic(spark):
    texts = documents(spark, [(n % 50, "bal") for n in range(200)]).select(
        "doc_id", "text"
    )
    labels = frame(spark, [(n, n % 2) for n in range(90)], LABELS_SCHEMA)
    sample = sample_labelled_docs(texts, labels, 20).collect()
    assert len({row.doc_id for row in sample}) == len(sample) == 20
    assert_rows(
        sample_labelled_docs(texts.coalesce(1), labels.repartition(5), 20), sample
    )
