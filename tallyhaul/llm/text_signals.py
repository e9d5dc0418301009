"""Language-agnostic, document-level quality signals that separate prose from low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhaul.llm.ragged import deduplicate_lists, sums
from tallyhaul.llm.words import Words, combine_hashes

# Each pattern's signal is the fraction of words that match it. A word may match several patterns.
_WORD_PATTERNS = {
    "plain": r"^\pL+[.,]?$",
    "shouted": r"\p{Lu}\p{Lu}",
    "capitalized": r"^\p{Lu}",
    "without_letters": r"^\PL+$",
    "with_digits": r"[0-9]",
    "with_symbol_runs": r"[[:punct:]]{2}",
    "short": r"^\pL{1,3}$",
    "ending_a_sentence": r"[.?!]$",
}

SIGNALS = (
    *_WORD_PATTERNS,
    "word_length",
    "log_words",
    "lines_per_word",
    "doubled_words",
    "distinct_words",
    "distinct_trigrams",
    "distinct_lines",
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` per text. Word fractions are zero for a text with no words."""
    words = Words.between_spaces(texts)
    lines = Words.of(pc.split_pattern(texts, "\n"))
    num_words = np.maximum(words.lengths, 1)

    def mean(values: pa.Array) -> np.ndarray:
        return (
            sums(values.to_numpy(zero_copy_only=False)[words.codes], words.offsets)
            / num_words
        )

    lagged_hashes = _lagged_word_hashes(words, 2)
    trigrams = (combine_hashes(lagged_hashes) >> np.uint64(33)).astype(np.int32)
    return np.column_stack(
        [
            *(
                mean(pc.match_substring_regex(words.vocabulary, p))
                for p in _WORD_PATTERNS.values()
            ),
            mean(pc.utf8_length(words.vocabulary)),
            np.log(num_words),
            lines.lengths / num_words,
            sums(lagged_hashes[0] == lagged_hashes[1], words.offsets) / num_words,
            words.distinct().lengths / num_words,
            np.diff(deduplicate_lists(trigrams, words.offsets)[1]) / num_words,
            lines.distinct().lengths / np.maximum(lines.lengths, 1),
        ]
    )


def _lagged_word_hashes(words: Words, max_lag: int) -> list[np.ndarray]:
    """Return word hashes at lags 0 to ``max_lag``, zero-padded at the start of each text."""
    lagged_hashes = [words.hashes()]
    for _ in range(max_lag):
        lagged_hashes.append(np.roll(lagged_hashes[-1], 1))
        lagged_hashes[-1][words.offsets[:-1][words.lengths > 0]] = 0
    return lagged_hashes
