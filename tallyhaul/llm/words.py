"""Text tokenization and hashing within a task, in chunks of a few megabytes.

Words are dictionary-encoded, so expensive operations run once per distinct word in a chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tallyhaul.llm.ragged import (
    deduplicate_lists,
    split_by_weight,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

CHUNK_BYTES = 4 << 20

# SplitMix64 constants: the odd increment and the two finalizer multipliers.
_ODD, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extras: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extras`` to avoid column name collisions.

    Null text becomes an empty string, and invalid UTF-8 bytes become replacement characters.
    """
    text = coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))
    return docs.select(
        col(id_col).cast("long").alias("doc_id"), text.alias("text"), *extras
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` of ``text`` each, to bound task memory.

    Unused Arrow pool memory is released after each chunk because NumPy and Python cannot reuse it.
    """
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text i has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.Array) -> Words:
        """Dictionary-encode lists of strings, dropping empty strings."""
        words, offsets = flatten_lists(word_lists)
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if not is_nonempty.all():
            words = words.filter(is_nonempty)
            offsets = lengths_to_offsets(is_nonempty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace without normalizing."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase alphanumeric words, discarding punctuation and whitespace."""
        raw = cls.between_spaces(texts)
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(raw.vocabulary), r"[^\pL\pM\pN]+", " "
        )
        tokens = cls.between_spaces(cleaned)
        return cls(tokens.vocabulary, *raw.expand(tokens.codes, tokens.offsets))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> Words:
        """Deduplicate the words within each text."""
        return Words(self.vocabulary, *deduplicate_lists(self.codes, self.offsets))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to the list given for its vocabulary entry and concatenate per text."""
        by_word = pa.LargeListArray.from_arrays(offsets, values).take(self.codes)
        return by_word.values.to_numpy(), by_word.offsets.to_numpy()[self.offsets]


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert a string array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(columns: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine several hash columns into one hash per row. Column order matters."""
    mixed = np.full(len(columns[0]), seed, np.uint64)
    for column in columns:
        mixed *= _ODD
        mixed += column
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def pad_hashes(
    hashes: np.ndarray, offsets: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes padded with ``gap`` zeros around each text, and each text's offset."""
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + gap) + gap
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes
    return padded, starts[:-1]
