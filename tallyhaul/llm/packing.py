"""Pack documents into training sequences, splitting only those that exceed the sequence length.

``split_documents`` produces pieces of token ids, ``pack_pieces`` assigns each a sequence and offset,
and ``assemble_sequences`` concatenates them. Pieces are hash-partitioned into bounded groups that
mirror the corpus's length distribution, and each group is packed by bin completion in one task.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhaul.llm.bin_completion import pack_bins
from tallyhaul.llm.ragged import to_binary_array, lengths_to_offsets, parent_indices
from tallyhaul.llm.tokenizing import Encoder
from tallyhaul.llm.words import select_id_and_text, iter_text_chunks
from tallyhaul.storage.scratch import materialize

SEQUENCE_LENGTH = 1024


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its ``length``,
    and ``ids`` as little-endian uint32. Only a document's first piece can be below ``capacity``.

    Null or empty text produces one piece containing only the end token. Duplicate rows and rows
    with a null id are processed normally. Other columns are not read. The tokenizer is broadcast,
    so executors do not need the file.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        partial(_tokenize_and_split, definition, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = 100_000,
    search_budget: int = 200_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Each group has about ``group_pieces`` rows and
    never uses more sequences than best-fit decreasing; ``search_budget`` limits the search for a
    better packing. Only row ids and lengths are sent to the groups, so duplicates cause no skew.

    An out-of-range length raises an error. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and all other columns are preserved.
    """
    row_id = monotonically_increasing_id().alias("number")
    indexed = materialize(pieces.select(struct("*").alias("row"), row_id))
    n_groups = max(math.ceil(indexed.count() / group_pieces), 1)

    def pack(table: pa.Table) -> pa.Table:
        return _pack_group(table, capacity, search_budget)

    assignments = (
        indexed.select("number", col("row.length").cast("long").alias("length"))
        .withColumn("group", pmod(xxhash64("number"), n_groups))
        .groupBy("group")
        .applyInArrow(pack, "number long, sequence_id long, offset long")
    )
    packed_row = col("row").withField("sequence_id", col("sequence_id"))
    packed_row = packed_row.withField("offset", col("offset"))
    return (
        indexed.join(assignments.hint("merge"), "number")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    definition: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for chunk in iter_text_chunks(batches):
        encoder = encoder or Encoder(definition.value)
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = parent_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        lengths = np.where(
            piece_indices == 0, (doc_lengths[doc_indices] - 1) % capacity + 1, capacity
        )
        token_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": token_offsets[:-1] - token_offsets[piece_offsets[doc_indices]],
                "length": lengths,
                "ids": to_binary_array(ids, token_offsets),
            }
        )


def _pack_group(group: pa.Table, capacity: int, search_budget: int) -> pa.Table:
    group = group.sort_by([("length", "ascending"), ("number", "ascending")])
    lengths = group["length"].fill_null(0).to_numpy()
    if lengths[0] < 1 or not 1 <= lengths[-1] <= capacity:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    sequences = pack_bins(lengths.tolist(), capacity, search_budget)
    piece_offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    sequence_indices = parent_indices(piece_offsets)
    packed_lengths = np.fromiter(chain.from_iterable(sequences), np.int64)
    starts = lengths_to_offsets(packed_lengths)
    length_order = np.argsort(packed_lengths, kind="stable")
    return pa.table(
        {
            "number": group["number"],
            "sequence_id": (group["group"][0].as_py() << 32)
            + sequence_indices[length_order],
            "offset": (starts[:-1] - starts[piece_offsets[sequence_indices]])[
                length_order
            ],
        }
    )
