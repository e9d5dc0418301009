"""Unigram token counts by dynamic programming on a trie of pre-tokens.

A unigram tokenizer segments a pre-token into the pieces with the highest total score. The forward
score of a prefix does not depend on what follows it, so each task inserts its distinct pre-tokens
into a trie whose nodes hold the forward score and token count of their prefix. A shared prefix is
computed only once, and a word's token count is stored at its terminal node.

No token ids are generated, and no shuffle is needed.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyhaul.llm.ragged import sums
from tallyhaul.llm.words import (
    Words,
    select_id_and_text,
    to_python_strings,
    iter_text_chunks,
)

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read the log-probability of each non-special piece from a SentencePiece model file.

    A unigram model stores these directly. A BPE model, detected by its integer scores, stores
    frequency ranks instead, so its probabilities are estimated from the ranks using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(fn(i) for fn in special_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum()).tolist()
    return dict(zip(model.id_to_piece(ids), scores))


def count_tokens(
    docs_df: DataFrame,
    piece_scores: Mapping[str, float],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_trie_nodes: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens`` and ``n_tokens`` for the full text of each document.

    Texts are split on ASCII whitespace into pre-tokens, each prefixed with ``WORD_START``. An
    out-of-vocabulary character falls back to one token per UTF-8 byte. Ties between segmentations
    go to the one with the longest final piece. The trie is reset once it exceeds
    ``max_trie_nodes``, which bounds memory without affecting the counts.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts have zero tokens. Other columns are not read.
    """
    vocabulary = docs_df.sparkSession.sparkContext.broadcast(dict(piece_scores))
    return select_id_and_text(docs_df, id_col, text_col).mapInArrow(
        partial(_count_batch_tokens, vocabulary, max_trie_nodes),
        "doc_id long, n_pretokens long, n_tokens long",
    )


class PrefixTrie:
    """A character trie of pre-tokens that caches each prefix's best score and token count."""

    def __init__(self, piece_scores: Mapping[str, float]) -> None:
        suffixes = (
            piece[start:] for piece in piece_scores for start in range(1, len(piece))
        )
        # Index piece suffixes so the search for a final piece can stop once no piece can match.
        self._endings = dict.fromkeys(suffixes, -math.inf) | dict(piece_scores)
        self._unknown = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.clear()

    def __len__(self) -> int:
        return len(self._children)

    def clear(self) -> None:
        """Remove all pre-tokens."""
        self._children: dict[int, int] = {}
        self._forward = array("d", [0.0])
        self._tokens = array("q", [0])

    def insert(self, pretoken: str) -> int:
        """Insert any missing prefixes and return the pre-token's token count."""
        children, path, node = self._children, [0], 0
        for character in pretoken:
            edge = node * 0x110001 + ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pretoken, path)
            path.append(node)
        return self._tokens[node]

    def _add_node(self, pretoken: str, path: list[int]) -> int:
        """Add a node extending ``path`` by one character, choosing the best-scoring final piece."""
        suffix_scores = self._endings
        forward_scores = self._forward
        end = len(path)
        prev_node, added_tokens = path[-1], 1
        score = suffix_scores.get(pretoken[end - 1], -math.inf)
        if score == -math.inf:
            score = self._unknown
            added_tokens = len(pretoken[end - 1].encode())
        best_score = forward_scores[prev_node] + score
        for start in range(end - 2, -1, -1):
            score = suffix_scores.get(pretoken[start:end])
            if score is None:
                break
            score += forward_scores[path[start]]
            if score >= best_score:
                best_score = score
                prev_node = path[start]
                added_tokens = 1
        forward_scores.append(best_score)
        self._tokens.append(self._tokens[prev_node] + added_tokens)
        return len(forward_scores) - 1


def _count_batch_tokens(
    vocabulary: Broadcast, max_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = PrefixTrie(vocabulary.value)
    for chunk in iter_text_chunks(batches):
        if len(trie) > max_nodes:
            trie.clear()
        words = Words.between_spaces(chunk["text"])
        counts = [
            trie.insert(WORD_START + word)
            for word in to_python_strings(words.vocabulary)
        ]
        num_tokens = sums(np.array(counts, np.int64)[words.codes], words.offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_pretokens": words.lengths,
                "n_tokens": num_tokens,
            }
        )
