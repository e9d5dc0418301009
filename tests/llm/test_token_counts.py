"""Tests comparing token counts with the unigram tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import re

import pytest
from tokenizers.models import Unigram

from tallyhaul.llm.__main__ import main
from tallyhaul.llm.corpus import read_corpus, get_tokenizer_path
from tallyhaul.llm.token_counts import (
    WORD_START,
    PrefixTrie,
    count_tokens,
    read_piece_scores,
)
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents


@pytest.fixture(scope="module")
def piece_scores() -> dict[str, float]:
    return read_piece_scores(get_tokenizer_path("piece_bpe_32k.model"))


def count_reference_tokens(rows, piece_scores) -> list[tuple]:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", 0.0), *byte_pieces, *piece_scores.items()], 0, byte_fallback=True
    )
    doc_words = (
        (doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    )
    return [
        (
            doc_id,
            len(words),
            sum(len(model.tokenize(WORD_START + word)) for word in words),
        )
        for doc_id, words in doc_words
    ]


def test_uses_highest_scoring_segmentation_not_greedy_or_shortest():
    trie = PrefixTrie(
        {"a": -1, "b": -1, "c": -9, "d": -9, "ab": -3, "abc": -1, "bcd": -1}
    )
    assert [trie.insert(word) for word in ("ab", "abc", "abcd", "abcdd", "aé")] == [
        2,
        1,
        2,
        3,
        3,
    ]


def test_shared_prefixes_reuse_trie_nodes():
    trie = PrefixTrie({"a": -1})
    for word in ("walk", "walked", "walker", "wal", "walk"):
        trie.insert(word)
    assert len(trie) == len("walked") + 1


def test_cli_counts_match_reference_tokenizer(
    spark, sample_dir, tmp_path, piece_scores
):
    main(["token_counts", "--data", sample_dir, "--output", f"{tmp_path}/counts"])
    rows = (
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/counts"),
        count_reference_tokens(rows, piece_scores),
    )


def test_edge_case_counts_match_reference_across_trie_resets(spark, piece_scores):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    counts = count_tokens(
        documents(session, EDGE_CASE_DOCS), piece_scores, max_trie_nodes=5
    )
    assert_rows(counts, count_reference_tokens(EDGE_CASE_DOCS, piece_scores))
    assert_rows(count_tokens(documents(spark, []), piece_scores), [])
