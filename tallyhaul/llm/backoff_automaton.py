"""A weighted automaton for the subset of an n-gram model reachable from one block of texts.

Each state is a context seen in training. It has an arc for each observed next word, and a failure
arc to the context without its first word, weighted by the backoff probability mass reserved for
all other words (Allauzen, Mohri and Roark, 2003). The root has an arc for every word.

    P(w | h) = (c(hw) + a(h) * P(w | shorter h)) / (c(h) + a(h))

a(h) is ``novelty`` times the number of distinct words following h in the training corpus; a
``novelty`` of 1 gives Witten-Bell smoothing. An unseen context backs off with weight 1.
At the root, P(w) = (c(w) + 1) / (N + V + 1), which reserves one pseudocount for unknown words.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

END = 0

_ROOT = 0
_LANE_TOKENS = 256


class NGrams(NamedTuple):
    """The distinct n-grams of one length in a token stream, identified by integer IDs."""

    ending_at: np.ndarray
    context: np.ndarray
    shorter: np.ndarray
    word: np.ndarray


def number_ngrams(tokens: np.ndarray, order: int) -> list[NGrams]:
    """Assign IDs to the n-grams of each length up to ``order`` in ``END``-terminated texts.

    ``ending_at`` holds the ID of the n-gram ending at each token, or -1. ``context`` and
    ``shorter`` identify an n-gram's prefix and suffix of length n - 1. As a context, ``END`` marks
    the start of a text, so n-grams never cross text boundaries.
    """
    vocab = np.arange(tokens.max() + 1)
    levels = [NGrams(tokens, np.zeros_like(vocab), np.zeros_like(vocab), vocab)]
    is_text_start = np.roll(tokens, 1) == END
    for length in range(2, order + 1):
        lower_order_ids = levels[-1].ending_at
        contexts = np.roll(lower_order_ids, 1)
        positions = (
            slice(None)
            if length == 2
            else np.flatnonzero((contexts >= 0) & ~is_text_start)
        )
        ids, pairs = pd.factorize(
            contexts[positions].astype(np.int64) * len(vocab) + tokens[positions]
        )
        ending_at = np.full(len(tokens), -1, np.int32)
        shorter = np.empty(len(pairs), np.int32)
        ending_at[positions], shorter[ids] = ids, lower_order_ids[positions]
        context, word = (part.astype(np.int32) for part in np.divmod(pairs, len(vocab)))
        levels.append(NGrams(ending_at, context, shorter, word))
    return levels


class BackoffAutomaton:
    """A backoff model built from a block's n-grams and their ``counts`` in the training corpus.

    ``continuations`` holds the number of distinct next words for each n-gram below the top order.
    """

    def __init__(
        self,
        levels: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        continuations: Sequence[np.ndarray],
        unigram_denominator: int,
        novelty: float,
    ) -> None:
        """Build the arcs, sorted by state and word so that the root's come first.

        ``unigram_denominator`` is N + V + 1.
        """
        self._order = len(levels)
        self._words = len(counts[0])
        start_state = _ROOT + 1 + END if self._order > 1 else _ROOT
        failures = [np.array([_ROOT])]
        failure_weights = [np.zeros(1)]
        labels, weights, targets = [], [], []
        states = next_states = np.array([_ROOT], np.int32)
        probs = np.ones(1)
        context_counts = np.array([unigram_denominator - 1])
        backoff_mass = np.ones(1)
        for length, (level, count) in enumerate(zip(levels, counts), 1):
            pseudocounts = backoff_mass[level.context] * probs[level.shorter]
            probs = (count + pseudocounts) / (context_counts + backoff_mass)[
                level.context
            ]
            arcs = np.flatnonzero(count) if length > 1 else np.arange(len(count))
            arcs = arcs[np.argsort(self._label(level.context[arcs], level.word[arcs]))]
            labels.append(self._label(states[level.context[arcs]], level.word[arcs]))
            weights.append(np.log10(probs[arcs]))
            next_states = next_states[level.shorter]
            if length < self._order:
                context_counts = count
                backoff_mass = novelty * np.maximum(continuations[length - 1], 1)
                failures.append(states[level.shorter])
                failure_weights.append(
                    np.log10(backoff_mass / (context_counts + backoff_mass))
                )
                states = sum(map(len, failures[:-1])) + np.arange(
                    len(count), dtype=np.int32
                )
                next_states = np.where(count > 0, states, next_states)
            targets.append(
                np.where(level.word[arcs] == END, start_state, next_states[arcs])
            )
        self._labels = np.concatenate(labels)
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failures)
        self._failure_weights = np.concatenate(failure_weights)

    def root_weights(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unigram log10 probability of each token."""
        return self._weights[tokens]

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a single left-to-right pass.

        The state depends only on the last ``order - 1`` tokens, so the stream is split into
        vectorized lanes. Each lane first reads that many warm-up tokens to initialize its state.
        """
        warmup = self._order - 1
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        stream = np.full(warmup + num_lanes * _LANE_TOKENS, END, np.int32)
        stream[warmup : warmup + len(tokens)] = tokens
        states = np.full(num_lanes, _ROOT)
        weights = np.empty((num_lanes, _LANE_TOKENS))
        for step in range(warmup + _LANE_TOKENS):
            words = stream[step::_LANE_TOKENS][:num_lanes]
            states, weights[:, max(step - warmup, 0)] = self._advance(states, words)
        return weights.ravel()[: len(tokens)]

    def _label(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._words + words

    def _advance(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until a state has an arc for the word, and then take that arc."""
        arcs = words.copy()
        backoff_weights = np.zeros(len(words))
        lanes = np.flatnonzero(states != _ROOT)
        while len(lanes):
            lookup_keys = self._label(states[lanes], words[lanes])
            positions = np.searchsorted(self._labels, lookup_keys, "right") - 1
            has_arc = self._labels[positions] == lookup_keys
            arcs[lanes[has_arc]] = positions[has_arc]
            lanes = lanes[~has_arc]
            backoff_weights[lanes] += self._failure_weights[states[lanes]]
            states[lanes] = self._failures[states[lanes]]
            lanes = lanes[states[lanes] != _ROOT]
        return self._targets[arcs], backoff_weights + self._weights[arcs]
