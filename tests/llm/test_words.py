"""Property-based tests comparing the shared array helpers with plain Python equivalents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhaul.llm import ragged
from tallyhaul.llm.words import Words

fast_settings = settings(max_examples=60, deadline=None, database=None)


def decode_words(words: Words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]


@fast_settings
@given(st.lists(st.text("aBé1,_ \t\n\x0b\x1f ")))
def test_word_tokenization_matches_regex(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(Words.between_spaces(column)) == [
        re.findall(r"[^ \t-\r]+", t) for t in texts
    ]
    assert decode_words(Words.normalized(column)) == [
        re.findall(r"[^\W_]+", t.lower()) for t in texts
    ]


@fast_settings
@given(st.lists(st.integers(0, 2**62)))
def test_varints_round_trip(values):
    encoded, offsets = ragged.to_varints(np.array(values, np.int64))
    binary_array = ragged.to_binary_array(encoded, offsets)
    assert (
        ragged.from_varints(
            ragged.from_binary_array(binary_array[1:], np.uint8)[0]
        ).tolist()
        == values[1:]
    )


@fast_settings
@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_split_by_weight_covers_all_items_and_respects_soft_limit(weights, limit):
    chunks = [
        weights[span]
        for span in ragged.split_by_weight(np.array(weights, np.int64), limit)
    ]
    assert sum(chunks, []) == weights
    assert all(chunk and sum(chunk[:-1]) <= limit + max(chunk) for chunk in chunks)
