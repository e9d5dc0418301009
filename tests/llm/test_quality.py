"""Tests for quality scoring: classifier accuracy on held-out rows and the effect of site priors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from tallyhaul.llm.corpus import score_corpus_quality, read_labelled_docs
from tallyhaul.llm.quality import (
    add_site_priors,
    fit_quality,
    extract_host,
    score_quality,
    extract_section,
)
from tests.awkward import frame
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"
SCORED_SCHEMA = "host bigint, path bigint, text_score double"


def test_classifies_held_out_sample_documents(spark, data_root):
    docs, labels = read_labelled_docs(spark, f"{data_root}/sf0.01")
    scored_df = score_corpus_quality(docs, docs, labels.where("doc_id % 3 > 0"))
    held_out = scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_site_prior_changes_prediction_only_for_ambiguous_text(spark):
    def generate_spam(seed: int) -> str:
        return generate_text(seed, 40).upper().replace(" ", "!! ")

    ambiguous_text = "bal 12 bal 34"
    pages = [("a.test/news/", generate_text(n, 40)) for n in range(60)]
    pages += [
        (prefix, generate_spam(n))
        for n in range(30)
        for prefix in ("a.test/tags/", "WWW.b.test/")
    ]
    pages += [(f"lone{n}.test/", ambiguous_text) for n in range(10)]
    labels = [(n, int(n < 60) if n < 120 else n % 2) for n in range(130)]
    pages += [
        (prefix, ambiguous_text)
        for prefix in ("a.test/news/", "a.test/tags/", "b.test/")
    ]
    pages += [("lone0.test/", generate_text(0, 40)), ("lone1.test/", generate_spam(0))]
    rows = ((n, f"https://{prefix}{n}", text) for n, (prefix, text) in enumerate(pages))
    docs = frame(spark, rows, "doc_id bigint, url string, text string")
    model = fit_quality(docs, frame(spark, labels, LABELS_SCHEMA))
    scored_df = score_quality(
        docs, model, extract_host(col("url")), extract_section(col("url"))
    )
    expected = enumerate([True, False, False, True, False], 130)
    assert_rows(scored_df.where("doc_id >= 130").select("doc_id", "keep"), expected)


def test_shrinkage_priors_have_lower_error_than_unpooled_or_pooled_means(spark):
    rng = np.random.default_rng(0)
    host_rates = np.repeat(rng.beta(6, 3, 150), 4)
    true_rates = rng.beta(15 * host_rates, 15 * (1 - host_rates))
    paths = np.repeat(np.arange(len(true_rates)), rng.integers(2, 12, len(true_rates)))
    text_scores = (rng.random(len(paths)) < true_rates[paths]).astype(float)
    rows = zip((paths // 4).tolist(), paths.tolist(), text_scores.tolist())
    priors = add_site_priors(frame(spark, rows, SCORED_SCHEMA)).toPandas()
    by_path = priors.groupby("path").text_score
    leave_one_out_mean = (by_path.transform("sum") - priors.text_score) / (
        by_path.transform("size") - 1
    )

    def compute_mse(estimate) -> float:
        return np.mean((estimate - true_rates[priors.path]) ** 2)

    assert (
        compute_mse(priors.path_prior)
        < compute_mse(priors.host_prior)
        < compute_mse(text_scores.mean())
    )
    assert compute_mse(priors.path_prior) < compute_mse(leave_one_out_mean) / 2


def test_single_page_site_falls_back_to_global_prior(spark):
    rows = [(1, 1, 1.0)] * 6 + [(2, 2, 0.0)] * 3 + [(3, 3, 1.0)]
    single_page_df = add_site_priors(frame(spark, rows, SCORED_SCHEMA)).where(
        "host = 3"
    )
    assert_rows(single_page_df.select("host_prior", "path_prior"), [(8 / 12, 8 / 12)])


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (4, 1), (4, 0), (5, 1), (None, 1), (8, None)]]
)
def test_edge_case_rows_and_labels_yield_one_probability_per_row(spark, labels):
    docs = documents(spark, EDGE_CASE_DOCS)
    model = fit_quality(docs, frame(spark, labels, LABELS_SCHEMA))
    site_cols = when(col("doc_id") > 3, "a.test"), lit(None)
    scores = score_quality(docs, model, *site_cols).collect()
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert sorted(row.doc_id for row in scores if row.score == 0) == [1, 2, 3]
    assert labels or all(row.keep for row in scores if row.score)
    assert_rows(score_quality(documents(spark, []), model, *site_cols), [])
