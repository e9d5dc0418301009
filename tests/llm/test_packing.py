"""Test bin completion against exhaustive search, and packed sequences against the tokenizer."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhaul.llm import queries
from tallyhaul.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from tallyhaul.llm.corpus import get_tokenizer_path
from tallyhaul.llm.packing import assemble_sequences, split_documents, pack_pieces
from tallyhaul.llm.tokenizing import Encoder
from tallyhaul.storage.scratch import materialize
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    add_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
SNIPPETS = [*"aéíж×7.,!  \n\n\r", "'s", " ", "　", "語", "<|endoftext|>"]


@cache
def both_tokenizers(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_text(text: str | None, name: str = BYTE_BPE) -> list[int]:
    return both_tokenizers(name)[1].encode(text or "", add_special_tokens=False).ids


def find_min_bin_count(sizes: list[int], capacity: int) -> int:
    packings = {()}
    for size in sorted(sizes, reverse=True):
        packings = {
            tuple(sorted((*bins[:n], load + size, *bins[n + 1 :])))
            for bins in packings
            for n, load in enumerate((*bins, 0))
            if load + size <= capacity
        }
    return min(map(len, packings))


def test_bin_completion_is_optimal_and_beats_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(1000):
        sizes = rng.choices(
            rng.choice([range(4, 12), range(1, 22)]), k=rng.randint(0, 10)
        )
        bins = pack_bins(sizes, 21, patience=10**6)
        assert sorted(size for contents in bins for size in contents) == sorted(sizes)
        assert all(sum(contents) <= 21 for contents in bins)
        assert lower_bound(sizes, 21) <= len(bins) == find_min_bin_count(sizes, 21)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 21))
    assert num_improved > 5


def test_zero_search_budget_falls_back_to_best_fit():
    sizes = [3, 3, 2, 2, 2, 2] * 100
    assert pack_bins(sizes, 7, patience=0) == best_fit_decreasing(sizes, 7)
    assert (
        len(pack_bins(sizes, 7, patience=100))
        == 200
        < len(best_fit_decreasing(sizes, 7))
    )


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(SNIPPETS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    token_ids, offsets = both_tokenizers(name)[0].encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [encode_text(text, name) for text in texts]


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [*EDGE_CASE_DOCS, *((100 + n, generate_text(n, n)) for n in range(300))]
    tokenizer_path = get_tokenizer_path(BYTE_BPE)
    pieces_df = split_documents(
        documents(spark, rows), tokenizer_path, end_id=2, capacity=256
    )
    packed_df = materialize(
        pack_pieces(add_conflicting_columns(pieces_df), capacity=256, group_pieces=300)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 256
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*encode_text(text), 2]
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 256 + 1, len(token_ids) + 1, 256),
        ]
        expected.update(
            (doc_id, n, start, *token_ids[start:end])
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        )
    assert actual == expected


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces_df = split_documents(documents(spark, []), get_tokenizer_path(BYTE_BPE), 2)
    assert_rows(pack_pieces(pieces_df), [])
    with pytest.raises(PythonException, match="from 1 to 1024"):
        pack_pieces(spark.range(1).withColumn("length", lit(1025))).collect()


def test_sample_corpus_uses_no_more_sequences_than_best_fit(spark, sample_dir):
    packed_pdf = (
        queries.packed_sequences(spark, sample_dir).orderBy("offset").toPandas()
    )
    lengths_by_sequence = packed_pdf.groupby("sequence_id").length
    assert (lengths_by_sequence.cumsum() - packed_pdf.length == packed_pdf.offset).all()
    assert lengths_by_sequence.sum().max() <= 1024
    assert lengths_by_sequence.ngroups <= len(
        best_fit_decreasing(packed_pdf.length.tolist(), 1024)
    )
