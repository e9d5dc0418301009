"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words, their stems (a word's first three to seven letters), and stems that occur in
several forms within a text. Each term has a weight and a latent factor vector. Each pair of terms
in a text adds the dot product of their vectors, so an insult combined with the mention of a group
can score higher than the sum of their individual effects.

Spark counts terms in a bounded, deduplicated sample of labelled texts and selects the features.
Training collects the feature indices of each sampled text to the driver. Scoring is a single pass
over the full texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, when

from tallyhaul.llm.factorization import FactorizationMachine, SparseRows, sigmoid
from tallyhaul.llm.labelled import deduplicate_labelled_texts, sample_labelled_docs
from tallyhaul.llm.ragged import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
)
from tallyhaul.llm.words import (
    CHUNK_BYTES,
    Words,
    hash_strings,
    select_id_and_text,
    iter_text_chunks,
)
from tallyhaul.storage.scratch import materialize

THRESHOLD = 0.3

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Chi-squared critical value for one degree of freedom at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# A few terms in a corpus reach this association by chance. The L1 penalty is high below it and near
# zero far above it, so a clear insult keeps its weight even when other terms explain the label.
_CONVINCING, _DEAREST_WEIGHT = 14.0, 10.0
_UNLABELLED_LOGIT = -3.0


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected terms and the factorization machine trained on them."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_training_rows: int = 20_000,
    common_terms: int = 256,
    rank: int = 8,
) -> ToxicityModel:
    """Train on at most ``max_training_rows`` labelled texts, after removing exact duplicates.

    Every term significantly associated with the label becomes a feature, with no upper limit. So
    do the ``common_terms`` most frequent terms, which may matter only in interactions. ``rank`` 0
    gives an additive model. Null labels are ignored; with no labels, every text scores 0.05.
    """
    texts_df = select_id_and_text(docs_df, id_col, text_col)
    deduplicated_df = deduplicate_labelled_texts(
        texts_df, labels_df.select(id_col, label_col)
    )
    sample_df = sample_labelled_docs(texts_df, deduplicated_df, max_training_rows)
    num_rows, num_toxic = sample_df.agg(count("*"), F.sum("label")).first()
    if not num_rows:
        machine = FactorizationMachine(
            _UNLABELLED_LOGIT, np.zeros(0), np.zeros((0, rank))
        )
        return ToxicityModel(np.zeros(0, np.int64), machine)
    terms, association = _select_terms(sample_df, num_rows, num_toxic, common_terms)
    encoded_df = sample_df.mapInArrow(
        partial(_encode_terms, terms), "doc_id long, label int, held binary"
    )
    table = encoded_df.toArrow().sort_by("doc_id")
    features = SparseRows(*from_binary_array(table["held"], np.int32), len(terms))
    l1_penalties = np.minimum((_CONVINCING / (1 + association)) ** 4, _DEAREST_WEIGHT)
    machine = FactorizationMachine.fit(
        features, table["label"].to_numpy(), l1_penalties, rank
    )
    return ToxicityModel(terms, machine)


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= threshold, else 0).

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts score the same as a text with no known terms. Other columns are not read.
    """
    texts_df = select_id_and_text(docs_df, id_col, text_col)
    scores_df = texts_df.mapInArrow(
        partial(_score_batches, model), "doc_id long, score double"
    )
    return scores_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _select_terms(
    sample_df: DataFrame, num_rows: int, num_toxic: int, common_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected term hashes and their label association (likelihood-ratio statistic)."""
    counts_df = materialize(
        sample_df.mapInArrow(_count_terms, "term long, docs long, toxic long")
        .groupBy("term")
        .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        .where("docs > 1")
    )
    doc_freq = col("docs")
    toxic_freq = col("toxic")
    alt_loglik = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        num_toxic - toxic_freq, num_rows - doc_freq
    )
    association = 2 * (alt_loglik - _log_likelihood(lit(num_toxic), lit(num_rows)))
    scored_df = counts_df.withColumn("association", association)
    significant_df = scored_df.where(association >= _SIGNIFICANCE_THRESHOLD)
    common_df = scored_df.orderBy(doc_freq.desc(), "term").limit(common_terms)
    selected = significant_df.union(common_df).toArrow()
    terms, first_idx = np.unique(selected["term"].to_numpy(), return_index=True)
    return terms, selected["association"].to_numpy()[first_idx]


def _log_likelihood(hits: Column, trials: Column) -> Column:
    return sum(
        when(n > 0, n * log(n / trials)).otherwise(0) for n in (hits, trials - hits)
    )


def _find_terms(
    texts: pa.Array, selected_terms: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term hashes, plus the text index and term index of each distinct (text, term) pair.

    A stem that occurs in several forms adds a term keyed by the bitwise complement of its hash.
    If ``selected_terms`` is given, other terms may be omitted.
    """
    words = Words.normalized(texts).distinct()
    terminated_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), " ", ""
    )
    stems = [
        pc.utf8_slice_codeunits(terminated_words, 0, length) for length in _STEM_LENGTHS
    ]
    encoded = pa.concat_arrays([terminated_words, *stems]).dictionary_encode()
    hashes = hash_strings(encoded.dictionary).view(np.int64)
    terms_by_word = (
        encoded.indices.to_numpy().reshape(len(stems) + 1, len(terminated_words)).T
    )
    # The longer stems of a short word equal the word itself, so mask them out to count it once.
    mask = terms_by_word != terms_by_word[:, :1]
    mask[:, 0] = True
    if selected_terms is not None:
        mask &= pd.Index(hashes).isin(np.append(selected_terms, ~selected_terms))[
            terms_by_word
        ]
    term_idx, offsets = words.expand(
        terms_by_word[mask], lengths_to_offsets(mask.sum(axis=1))
    )
    pairs, form_counts = np.unique(
        parent_indices(offsets) << 32 | term_idx, return_counts=True
    )
    pairs = np.append(pairs, pairs[form_counts > 1] + len(hashes))
    return np.append(hashes, ~hashes), pairs >> 32, pairs & 0xFFFFFFFF


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Use smaller chunks: expanding words into all their terms takes several times the usual memory.
    for chunk in iter_text_chunks(batches, CHUNK_BYTES // 3):
        hashes, text_idx, term_idx = _find_terms(chunk["text"])
        is_toxic = chunk["label"].to_numpy()[text_idx] == 1
        doc_freq, toxic_freq = (
            np.bincount(idx, minlength=len(hashes))
            for idx in (term_idx, term_idx[is_toxic])
        )
        yield pa.record_batch(
            {"term": hashes, "docs": doc_freq, "toxic": toxic_freq}
        ).filter(doc_freq > 0)


def _build_presence_matrix(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Build a sparse binary document-term matrix for the given terms."""
    hashes, text_idx, term_idx = _find_terms(texts, terms)
    feature_idx = pd.Index(terms).get_indexer(hashes)[term_idx]
    pairs = np.sort((text_idx << 32 | feature_idx)[feature_idx >= 0])
    lengths = np.bincount(pairs >> 32, minlength=len(texts))
    return SparseRows(pairs & 0xFFFFFFFF, lengths_to_offsets(lengths), len(terms))


def _encode_terms(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        features = _build_presence_matrix(chunk["text"], terms)
        packed = to_binary_array(features.columns.astype(np.int32), features.offsets)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "label": chunk["label"], "held": packed}
        )


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        logits = model.machine.logits(
            _build_presence_matrix(chunk["text"], model.terms)
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": sigmoid(logits)})
