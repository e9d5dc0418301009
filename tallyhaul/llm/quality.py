"""Document quality scoring with hierarchical empirical Bayes.

A classifier gives each text a log-likelihood ratio of good versus bad quality. This updates a
prior: the fraction of good documents under the document's path, shrunk towards the host rate,
which is in turn shrunk towards the corpus rate. The shrinkage strength at each level is estimated
from the variance between hosts and between paths within a host.

Site statistics use a grouped aggregation over all documents, so each task emits one row per path
regardless of host size. Only the labelled sample's signals and a few aggregates are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    tanh,
    try_parse_url,
    xxhash64,
)

from tallyhaul.llm.factorization import sigmoid
from tallyhaul.llm.labelled import sample_labelled_docs
from tallyhaul.llm.text_signals import SIGNALS, compute_text_signals
from tallyhaul.llm.words import select_id_and_text, iter_text_chunks
from tallyhaul.operators.skew import lookup_join
from tallyhaul.storage.scratch import materialize

_KNOTS, _KNOT_RANGE = 9, (0.01, 0.99)
_EMPTY_TEXT_LOGIT = -50.0
_L2_PENALTY = 0.3
_NEWTON_STEPS = 20
# Bounds on prior strength: the weight of the parent's rate, as a pseudo-count of documents.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1e6


@dataclass(frozen=True)
class QualityModel:
    """A logistic model that is piecewise linear in each text signal, with breaks at ``knots``."""

    knots: list[np.ndarray]
    weights: np.ndarray
    sample_logit: float

    def logits(self, signals: np.ndarray) -> np.ndarray:
        """Return the log-odds of good quality, assuming the labelled sample's distribution."""
        has_words = signals[:, SIGNALS.index("distinct_words")] > 0
        return np.where(
            has_words,
            _piecewise_linear_basis(signals, self.knots) @ self.weights,
            _EMPTY_TEXT_LOGIT,
        )


def extract_host(url: Column) -> Column:
    """Return the lowercased URL host without a leading ``www.``, or null if there is no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def extract_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]+)/", 1)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_training_rows: int = 20_000,
) -> QualityModel:
    """Train the quality classifier on at most ``max_training_rows`` labelled documents.

    Null labels are ignored. If there are no labels, every text with words scores 0.5 and is kept.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    sample = sample_labelled_docs(
        texts, labels.select(id_col, label_col), max_training_rows
    )
    schema = ", ".join(
        ["doc_id long", "label int", *(f"{name} double" for name in SIGNALS)]
    )
    table = sample.mapInArrow(_extract_signals, schema).toArrow().sort_by("doc_id")
    if not len(table):
        return QualityModel([], np.zeros(1), 0.0)
    signals = np.column_stack([table[name] for name in SIGNALS])
    targets = table["label"].to_numpy()
    ranges = np.quantile(signals, _KNOT_RANGE, axis=0).T
    knots = [np.unique(np.linspace(low, high, _KNOTS)) for low, high in ranges]
    weights = _fit_logistic_regression(_piecewise_linear_basis(signals, knots), targets)
    return QualityModel(
        knots, weights, math.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Score each document using its full text and a prior from the other documents on its site.

    Returns ``doc_id``; the classifier-only ``text_score``; ``host_prior`` and ``path_prior``; the
    posterior ``score``; and ``keep``, true if ``score >= threshold``. Priors are leave-one-out, so
    a document's evidence is not double-counted and a single-page host gets the corpus prior.

    Returns one row per input row, including duplicates and rows with a null id. Text that is null
    or has no words scores 0. A null host or path forms its own group. Other columns are not read.
    """
    host = host.cast("string")
    path = path.cast("string")
    site_keys = xxhash64(host).alias("host"), xxhash64(host, lit("/"), path).alias(
        "path"
    )
    texts = select_id_and_text(docs, id_col, text_col, *site_keys)
    schema = "doc_id long, host long, path long, logit double"
    scored_docs = texts.mapInArrow(partial(_classify, model), schema)
    with_priors = add_site_priors(
        materialize(scored_docs.withColumn("text_score", _sigmoid("logit")))
    )
    prior = col("path_prior") if model.knots else lit(0.5)
    log_likelihood_ratio = col("logit") - model.sample_logit
    return (
        with_priors.withColumn(
            "posterior", log_likelihood_ratio + log(prior / (1 - prior))
        )
        .select(
            "doc_id", "text_score", "host_prior", "path_prior", _sigmoid("posterior")
        )
        .toDF("doc_id", "text_score", "host_prior", "path_prior", "score")
        .withColumn("keep", col("score") >= threshold)
    )


def add_site_priors(scored_docs: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` as leave-one-out beta posterior means.

    Each row must have a ``text_score``, a non-null ``host`` and a ``path`` not shared across hosts.
    """
    text_score = col("text_score")
    path_stats = materialize(
        scored_docs.groupBy("host", "path").agg(
            count("*").cast("double").alias("path_docs"),
            F.sum(text_score).alias("path_good"),
            F.sum(text_score**2).alias("squares"),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_docs").alias("host_docs"),
            F.sum("path_good").alias("host_good"),
            F.sum("squares").alias("squares"),
            count("*").alias("paths"),
            F.sum(col("path_good") ** 2 / col("path_docs")).alias("path_squares"),
            F.sum(col("path_docs") ** 2).alias("path_weights"),
        )
    )
    corpus_rate, host_strength, path_strength = _estimate_hyperparameters(host_stats)
    site_stats = lookup_join(
        path_stats, host_stats.select("host", "host_docs", "host_good"), ["host"]
    )

    def shrink_mean(level: str, parent_rate: Column, strength: float) -> Column:
        score_sum = col(f"{level}_good") - text_score
        n_docs = col(f"{level}_docs") - 1
        mean = (score_sum + strength * parent_rate) / (n_docs + strength)
        return least(greatest(mean, lit(1e-9)), lit(1 - 1e-9))

    return (
        lookup_join(
            scored_docs, materialize(site_stats.drop("host", "squares")), ["path"]
        )
        .withColumn("host_prior", shrink_mean("host", lit(corpus_rate), host_strength))
        .withColumn("path_prior", shrink_mean("path", col("host_prior"), path_strength))
        .select(*scored_docs.columns, "host_prior", "path_prior")
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate and both prior strengths by method of moments (nested ANOVA)."""
    total = host_stats.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_docs) AS docs",
        "sum(host_good) AS good",
        "sum(squares) AS squares",
        "sum(path_squares) AS path_squares",
        "sum(host_good * host_good / host_docs) AS host_squares",
        "sum(path_weights / host_docs) AS paths_in_hosts",
        "sum(path_weights) / sum(host_docs) AS paths_in_all",
        "sum(host_docs * host_docs) / sum(host_docs) AS hosts_in_all",
    ).first()
    if not total.hosts:
        return 0.5, _MOST_STRENGTH, _MOST_STRENGTH
    doc_var = _estimate_variance(
        total.squares - total.path_squares, total.docs - total.paths
    )
    path_excess_ss = (
        total.path_squares - total.host_squares - (total.paths - total.hosts) * doc_var
    )
    path_var = _estimate_variance(path_excess_ss, total.docs - total.paths_in_hosts)
    expected_ss = (total.hosts - 1) * doc_var + (
        total.paths_in_hosts - total.paths_in_all
    ) * path_var
    host_excess_ss = total.host_squares - total.good**2 / total.docs - expected_ss
    host_var = _estimate_variance(host_excess_ss, total.docs - total.hosts_in_all)
    corpus_rate = (total.good + 1) / (total.docs + 2)
    return (
        corpus_rate,
        _estimate_prior_strength(doc_var + path_var, host_var),
        _estimate_prior_strength(doc_var, path_var),
    )


def _estimate_variance(sum_of_squares: float, degrees_of_freedom: float) -> float:
    return (
        max(sum_of_squares, 0.0) / degrees_of_freedom
        if degrees_of_freedom > 0.5
        else 0.0
    )


def _estimate_prior_strength(within_var: float, between_var: float) -> float:
    ratio = within_var / between_var if between_var > 0 else _MOST_STRENGTH
    return min(max(ratio, _LEAST_STRENGTH), _MOST_STRENGTH)


def _sigmoid(column: str) -> Column:
    return 0.5 + 0.5 * tanh(col(column) / 2)


def _piecewise_linear_basis(signals: np.ndarray, knots: list[np.ndarray]) -> np.ndarray:
    """Build the design matrix: an intercept and one clipped ramp per signal and knot interval."""
    ramps = [
        np.clip((signal - low) / (high - low), 0, 1) - 0.5
        for signal, signal_knots in zip(signals.T, knots)
        for low, high in pairwise(signal_knots)
    ]
    return np.column_stack([np.ones(len(signals)), *ramps])


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + _L2_PENALTY * weights
        hessian = (features.T * (probs * (1 - probs))) @ features
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return weights


def _extract_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        signals = dict(zip(SIGNALS, compute_text_signals(chunk["text"]).T))
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "label": chunk["label"], **signals}
        )


def _classify(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        logits = model.logits(compute_text_signals(chunk["text"]))
        yield chunk.drop_columns("text").append_column("logit", pa.array(logits))
