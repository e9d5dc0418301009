"""Task-local word shingling, MinHash sketches, Bayesian pruning and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhaul.llm.ragged import (
    deduplicate_lists,
    split_by_weight,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sums,
)
from tallyhaul.llm.words import Words, hash_strings, combine_hashes, pad_hashes

_VALUES_PER_STEP = 32
# Sized so that a batch stays in the CPU cache while all permutations are applied.
_SHINGLES_PER_BATCH = 50_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. Texts are split on ASCII whitespace and lowercased. A shorter or empty text
    produces a single shingle.

    A pair becomes a candidate if it matches in any of ``bands`` bands of ``band_values`` MinHash
    values, and is pruned once its probability of reaching the threshold falls below ``tolerance``.
    By default, the false negative rate is under 1 in 100,000 at the threshold and negligible above.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-7

    @property
    def sketch_bytes(self) -> int:
        """The number of MinHash values per text, each stored as one byte."""
        return self.bands * self.band_values

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's 64-bit shingle hashes, including duplicates, and their offsets."""
        words = Words.between_spaces(texts)
        word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
        hashes, starts = pad_hashes(word_hashes, words.offsets, self.shingle_words)
        n_windows = len(hashes) - self.shingle_words + 1
        window_hashes = combine_hashes(
            [hashes[i : i + n_windows] for i in range(self.shingle_words)]
        )
        lengths = np.maximum(words.lengths - self.shingle_words + 1, 1)
        return window_hashes[concat_ranges(starts, lengths)], lengths_to_offsets(
            lengths
        )

    def sketches(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash sketches, one row of ``sketch_bytes`` bytes per text."""
        seeds = np.arange(1, self.sketch_bytes + 1, dtype=np.uint64)
        multipliers = combine_hashes([seeds]).astype(np.uint32) | 1
        min_hashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        for batch in split_by_weight(np.diff(offsets), _SHINGLES_PER_BATCH):
            batch_shingles = shingles[
                offsets[batch.start] : offsets[batch.stop]
            ].astype(np.uint32)
            starts = offsets[batch] - offsets[batch.start]
            for row, multiplier in zip(min_hashes, multipliers):
                row[batch] = np.minimum.reduceat(batch_shingles * multiplier, starts)
        return (
            combine_hashes([min_hashes.T.ravel()])
            .astype(np.uint8)
            .reshape(-1, len(multipliers))
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to remain a candidate, keyed by number of values compared.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its mass above t equals the probability of at most m successes in n + 1 trials
        with success probability t. Byte collisions only make pruning more conservative.
        """
        t, min_matches = self.threshold, {}
        for n in (
            *range(_VALUES_PER_STEP, self.sketch_bytes, _VALUES_PER_STEP),
            self.sketch_bytes,
        ):
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                posterior < self.tolerance for posterior in accumulate(pmf)
            )
        return min_matches

    def prune(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs left after pruning (Satuluri and Parthasarathy, "BayesLSH", 2012)."""
        matches, start = np.zeros(len(left), np.int32), 0
        for stop, min_matches in self.least_matches.items():
            segment = sketches[:, start:stop]
            matches += (segment[left] == segment[right]).sum(axis=1, dtype=np.uint8)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = stop
        return left, right

    def core(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return a mask of texts close enough to the centroid that all pairs of them must match.

        The centroid is the set of c shingles found in a weighted majority of the texts. If two texts
        are missing m and m' of them and have e and e' extra shingles, their similarity is at least
        (c - m - m') / (c + e + e'). This bound meets the threshold whenever (c - 2m) / (c + 2e)
        does for each text individually.
        """
        shingle_ids, offsets = _to_shingle_sets(*self.shingles(texts))
        in_centroid = (
            2 * np.bincount(shingle_ids, weights[parent_indices(offsets)])
            > weights.sum()
        )
        centroid_size = in_centroid.sum()
        n_shared = sums(in_centroid[shingle_ids], offsets)
        n_missing = centroid_size - n_shared
        n_extra = np.diff(offsets) - n_shared
        return (centroid_size - 2 * n_missing) / (
            centroid_size + 2 * n_extra
        ) >= self.threshold


def _to_shingle_sets(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as dense integer ids, and their offsets."""
    return deduplicate_lists(pd.factorize(shingles)[0], offsets)


class ShingleSets:
    """Exact Jaccard similarities between the texts in one task.

    Each set is stored as its symmetric difference from the centroid (the shingles found in most
    sets). This preserves pairwise symmetric differences and is compact for near-duplicates.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        shingle_ids, offsets = _to_shingle_sets(shingles, offsets)
        self._sizes = np.diff(offsets)
        set_ids = parent_indices(offsets)
        doc_freq = np.bincount(shingle_ids)
        is_majority = 2 * doc_freq > len(self._sizes)
        centroid = np.flatnonzero(is_majority)
        in_centroid = is_majority[shingle_ids]
        is_missing = np.ones((len(self._sizes), len(centroid)), bool)
        is_missing[
            set_ids[in_centroid],
            lengths_to_offsets(is_majority)[shingle_ids[in_centroid]],
        ] = False
        self._distances = is_missing.sum(axis=1) + sums(~in_centroid, offsets)

        # A shingle unique to one set adds to its distance but never appears in an intersection.
        is_shared_extra = ~in_centroid & (doc_freq[shingle_ids] > 1)
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[is_shared_extra], missing_rows])
        differences = np.concatenate(
            [shingle_ids[is_shared_extra], centroid[missing_cols]]
        )
        self._differences = differences[np.argsort(set_ids, kind="stable")]
        self._lengths = np.bincount(set_ids, minlength=len(self._sizes))
        self._starts = lengths_to_offsets(self._lengths)
        self._marks = np.zeros(len(doc_freq), bool)

    def jaccard(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity between the text at index ``query`` and each candidate."""
        query_diff = self._differences[self._starts[query] : self._starts[query + 1]]
        lengths = self._lengths[candidates]
        self._marks[query_diff] = True
        is_shared = self._marks[
            self._differences[concat_ranges(self._starts[candidates], lengths)]
        ]
        self._marks[query_diff] = False
        distances = (
            self._distances[query]
            + self._distances[candidates]
            - 2 * sums(is_shared, lengths_to_offsets(lengths))
        )
        total_sizes = self._sizes[query] + self._sizes[candidates]
        return (total_sizes - distances) / (total_sizes + distances)
