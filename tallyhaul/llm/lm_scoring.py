"""Distributed text scoring with a backoff n-gram model too large for a single machine.

Every n-gram in the training data is counted; nothing is pruned, collected or broadcast. Texts are
materialized once, as blocks of token ids. Each block sends its distinct n-gram hashes and their
training counts to shards. Each shard aggregates the counts and returns the totals in request order
(as in Brants et al., "Large Language Models in Machine Translation", 2007). Each block then builds
the reachable part of the automaton from the responses and uses it to score its texts.

Continuation counts (distinct words following a context) are computed the same way. A shard assigns
each training n-gram to one requesting block, and blocks report how many they own per context.

A block emits an n-gram only once per aggregation, regardless of its frequency. Block and shard
sizes are bounded, and their number scales with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tallyhaul.llm import ragged
from tallyhaul.llm.backoff_automaton import END, BackoffAutomaton, NGrams, number_ngrams
from tallyhaul.llm.words import (
    Words,
    hash_strings,
    combine_hashes,
    select_id_and_text,
    iter_text_chunks,
)
from tallyhaul.storage.scratch import materialize

_BLOCK_SCHEMA = """
    doc_ids array<long>, held_out array<boolean>, tokens binary, words binary,
    n_tokens long, train_tokens long
"""
_REQUEST_SCHEMA = "asker long, shard long, keys binary, counts binary"
_SCORE_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double
"""


def score_texts(
    docs: DataFrame,
    held_out: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 2,
    novelty: float = 20.0,
    block_bytes: int = 8 << 20,
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Train an n-gram model on the rows that are not ``held_out``, and score all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the corpus-wide
    ``train_tokens``, the text's log10 probability under add-one unigrams (``base_score``) and under
    the model (``score``), and its ``perplexity``. Each additional ``order`` shuffles about 8 to 16
    more bytes per token. ``novelty=1`` is standard Witten-Bell smoothing; higher values give more
    weight to shorter contexts.

    Returns one row per input row, including rows with a null id. Duplicates are counted separately.
    Null text is treated as empty (only the end token), and a null ``held_out`` as false. All scores
    are 0 if there are no training rows. Other columns are not read. Block and shard sizes do not
    affect the results.
    """
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = select_id_and_text(docs, id_col, text_col, is_held_out)
    blocks = texts.mapInArrow(partial(_to_blocks, block_bytes), _BLOCK_SCHEMA)
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    total_tokens, train_tokens = _sum_columns(blocks, "n_tokens", "train_tokens")
    shards = max(math.ceil(total_tokens / shard_tokens), 1)
    unigram_counts = materialize(
        _aggregate_corpus_counts(_build_count_requests(blocks, 1, shards), 1)
    )
    unigram_denominator = train_tokens + _sum_columns(unigram_counts, "known")[0] + 1
    totals = unigram_counts
    for length in range(2, order + 1):
        requests = _build_count_requests(blocks, length, shards)
        context_requests = _build_context_requests(blocks, requests, length, shards)
        continuations = _aggregate_corpus_counts(
            context_requests, length - 1, continuations=True
        )
        totals = totals.union(_aggregate_corpus_counts(requests, length)).union(
            continuations
        )

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(
            block, responses, order, shards, train_tokens, unigram_denominator, novelty
        )

    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("asker"))
        .applyInArrow(score, _SCORE_SCHEMA)
        .withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
    )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.groupBy().sum(*columns).first()]


def _build_count_requests(blocks: DataFrame, length: int, shards: int) -> DataFrame:
    """Build one request per block and shard, with n-grams of ``length`` and their local counts."""
    return blocks.mapInArrow(
        partial(_emit_count_requests, length, shards), _REQUEST_SCHEMA
    )


def _build_context_requests(
    blocks: DataFrame, requests: DataFrame, length: int, shards: int
) -> DataFrame:
    """Build one request per block and shard, counting the n-grams the block owns per context."""

    def assign_owners(shard_requests: pa.Table) -> pa.Table:
        return _assign_ngram_owners(shard_requests, length)

    def emit_requests(row: pa.Table, ownership: pa.Table) -> pa.Table:
        return _emit_context_requests(row, ownership, length, shards)

    schema = "asker long, shard long, credited binary, asked long"
    ownership = requests.groupBy("shard").applyInArrow(assign_owners, schema)
    cogrouped = blocks.groupBy("block").cogroup(ownership.groupBy("asker"))
    return cogrouped.applyInArrow(emit_requests, _REQUEST_SCHEMA)


def _aggregate_corpus_counts(
    requests: DataFrame, length: int, continuations: bool = False
) -> DataFrame:
    """Return corpus-wide counts of the requested n-grams of ``length``, per block and shard."""

    def build_responses(shard_requests: pa.Table) -> pa.Table:
        return _build_count_responses(shard_requests, length)

    schema = "asker long, shard long, counts binary, known long"
    responses = requests.groupBy("shard").applyInArrow(build_responses, schema)
    return responses.withColumns(
        {"length": lit(length), "continuations": lit(continuations)}
    )


def _key_bytes(length: int) -> int:
    """Return the hash key width. Within a shard, 6-byte keys collide for 1 in 100M n-grams."""
    return 8 if length == 1 else 6


def _to_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, block_bytes):
        words = Words.between_spaces(pc.ascii_lower(chunk["text"]))
        # Assign low ids to frequent words so their varints take fewer bytes.
        frequency_order = np.argsort(-np.bincount(words.codes), kind="stable")
        word_ids = np.argsort(frequency_order).astype(np.int32) + 1
        tokens = np.insert(word_ids[words.codes], words.offsets[1:], END)
        hashes = np.insert(hash_strings(words.vocabulary)[frequency_order], END, 1)
        is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": ragged.to_list_array(chunk["doc_id"], [0, len(chunk)]),
                "held_out": ragged.to_list_array(chunk["held_out"], [0, len(chunk)]),
                "tokens": [ragged.to_varints(tokens)[0].tobytes()],
                "words": [hashes.tobytes()],
                "n_tokens": [len(tokens)],
                "train_tokens": [int((words.lengths + 1)[is_train].sum())],
            }
        )
    # The worker is reused by later tasks, whose NumPy arrays cannot use memory in Arrow's pool.
    pa.default_memory_pool().release_unused()


class _Block:
    """A decoded block whose n-gram ids and hashes are deterministic across reads."""

    def __init__(self, row: pa.RecordBatch | pa.Table, order: int) -> None:
        self.tokens = _decode_varint_column(row["tokens"]).astype(np.int32)
        self.offsets = np.flatnonzero(np.append(END, self.tokens) == END)
        self.doc_ids, _ = ragged.flatten_lists(row["doc_ids"])
        self.held_out, _ = ragged.flatten_lists(row["held_out"])
        self.levels: list[NGrams] = number_ngrams(self.tokens, order)
        self.hashes = [ragged.from_binary_array(row["words"], np.uint64)[0]]
        for level in self.levels[1:]:
            parts = [self.hashes[-1][level.context], self.hashes[0][level.word]]
            self.hashes.append(combine_hashes(parts))

    def dealt(self, length: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash-partition the n-grams and return their ids and shard ids, sorted by shard."""
        mixed_hashes = combine_hashes([self.hashes[length - 1]]) >> np.uint64(32)
        shard_ids = (mixed_hashes * np.uint64(shards) >> np.uint64(32)).astype(
            np.min_scalar_type(shards)
        )
        ngram_ids = np.argsort(shard_ids, kind="stable")
        return ngram_ids, shard_ids[ngram_ids]


def _decode_varint_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return ragged.from_varints(ragged.from_binary_array(column, np.uint8)[0])


def _encode_varint_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    encoded, byte_offsets = ragged.to_varints(values)
    return ragged.to_binary_array(encoded, byte_offsets[offsets])


def _emit_count_requests(
    length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = _Block(row, length)
        ngram_ids = block.levels[-1].ending_at
        hashes = block.hashes[-1]
        is_train = np.repeat(
            ~block.held_out.to_numpy(zero_copy_only=False), np.diff(block.offsets)
        )
        counts = np.bincount(
            ngram_ids[is_train & (ngram_ids >= 0)], minlength=len(hashes)
        )
        yield _partition_by_shard(row["block"][0], block, length, shards, counts)


def _emit_context_requests(
    row: pa.Table, ownership: pa.Table, length: int, shards: int
) -> pa.Table:
    block = _Block(row, length)
    ownership = ownership.sort_by("shard")
    bitmap, offsets = ragged.from_binary_array(ownership["credited"], np.uint8)
    owner_flags = np.unpackbits(bitmap)[
        ragged.concat_ranges(8 * offsets[:-1], ownership["asked"].to_numpy())
    ]
    owned_ids = block.dealt(length, shards)[0][owner_flags == 1]
    counts = np.bincount(
        block.levels[-1].context[owned_ids], minlength=len(block.hashes[-2])
    )
    return pa.table(
        _partition_by_shard(row["block"][0], block, length - 1, shards, counts)
    )


def _partition_by_shard(
    block_id: pa.Scalar, block: _Block, length: int, shards: int, counts: np.ndarray
) -> pa.RecordBatch:
    ngram_ids, shard_ids = block.dealt(length, shards)
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(shard_starts, len(shard_ids))
    key_width = _key_bytes(length)
    keys = (
        block.hashes[length - 1][ngram_ids]
        .view(np.uint8)
        .reshape(-1, 8)[:, :key_width]
        .ravel()
    )
    return pa.record_batch(
        {
            "asker": pa.repeat(block_id, len(shard_starts)),
            "shard": shard_ids[shard_starts].astype(np.int64),
            "keys": ragged.to_binary_array(keys, offsets * key_width),
            "counts": _encode_varint_column(counts[ngram_ids], offsets),
        }
    )


def _sum_counts_by_key(
    requests: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a dense id for each requested key, the request offsets, and the total count per id."""
    key_width = _key_bytes(length)
    packed_keys, offsets = ragged.from_binary_array(requests["keys"], np.uint8)
    keys = np.zeros((len(packed_keys) // key_width, 8), np.uint8)
    keys[:, :key_width] = packed_keys.reshape(-1, key_width)
    key_ids = pd.factorize(keys.view(np.int64).ravel())[0]
    totals = np.bincount(key_ids, _decode_varint_column(requests["counts"])).astype(
        np.int64
    )
    return key_ids, offsets // key_width, totals


def _assign_ngram_owners(requests: pa.Table, length: int) -> pa.Table:
    """Assign each training n-gram to the lowest requesting block id, returning one bit per key."""
    requests = requests.sort_by("asker")
    key_ids, offsets, totals = _sum_counts_by_key(requests, length)
    # Key ids are assigned in order of first occurrence.
    is_first = np.diff(np.maximum.accumulate(key_ids), prepend=-1) > 0
    owner_flags = np.split(is_first & (totals > 0)[key_ids], offsets[1:-1])
    return pa.table(
        {
            "asker": requests["asker"],
            "shard": requests["shard"],
            "credited": [np.packbits(flags).tobytes() for flags in owner_flags],
            "asked": np.diff(offsets),
        }
    )


def _build_count_responses(requests: pa.Table, length: int) -> pa.Table:
    """Return the total counts for each request.

    In the first row, ``known`` holds the number of distinct training n-grams in the shard.
    """
    key_ids, offsets, totals = _sum_counts_by_key(requests, length)
    known = np.zeros(len(requests), np.int64)
    known[0] = np.count_nonzero(totals)
    counts = _encode_varint_column(totals[key_ids], offsets)
    return pa.table(
        {
            "asker": requests["asker"],
            "shard": requests["shard"],
            "counts": counts,
            "known": known,
        }
    )


def _score_block(
    row: pa.Table,
    responses: pa.Table,
    order: int,
    shards: int,
    train_tokens: int,
    unigram_denominator: int,
    novelty: float,
) -> pa.Table:
    block = _Block(row, order)

    def decode_counts(length: int, continuations: bool) -> np.ndarray:
        predicate = (pc.field("length") == length) & (
            pc.field("continuations") == continuations
        )
        totals = _decode_varint_column(
            responses.filter(predicate).sort_by("shard")["counts"]
        )
        counts_by_id = np.empty_like(totals)
        counts_by_id[block.dealt(length, shards)[0]] = totals
        return counts_by_id

    counts = [
        decode_counts(length, continuations=False) for length in range(1, order + 1)
    ]
    continuations = [
        decode_counts(length, continuations=True) for length in range(1, order)
    ]
    automaton = BackoffAutomaton(
        block.levels, counts, continuations, unigram_denominator, novelty
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": np.diff(block.offsets),
            "n_known": ragged.sums((counts[0] > 0)[block.tokens], block.offsets),
            "train_tokens": np.full(len(block.doc_ids), train_tokens),
            "base_score": np.add.reduceat(
                automaton.root_weights(block.tokens), block.offsets[:-1]
            ),
            "score": np.add.reduceat(
                automaton.traverse(block.tokens), block.offsets[:-1]
            ),
        }
    )
