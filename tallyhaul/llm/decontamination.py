"""Detect benchmark contamination in training texts using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words at a mask's 1 positions; its 0 positions are wildcards. Document
seeds are joined to benchmark seeds, and each hit is verified by comparing its context word by word.
The masks are validated to be lossless: for every placement of the allowed substitutions in a
window, at least one mask still matches, so no overlap is missed.

A size-capped Bloom filter drops nearly all non-matching seeds map-side, before the join. A
benchmark that exceeds the filter's capacity only raises its false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from tallyhaul.llm.ragged import to_list_array
from tallyhaul.llm.words import (
    Words,
    combine_hashes,
    select_id_and_text,
    pad_hashes,
    iter_text_chunks,
)
from tallyhaul.operators.skew import lookup_join, salted_join
from tallyhaul.storage.scratch import materialize

_FILTER_BITS_PER_SEED = 256
_MOST_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 18, 36)
_HITS_AT_ONCE = 50_000


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    A window may extend past the end of a text, where every position counts as a mismatch. Benchmark
    items too short to match this way must match in full. Items with fewer than ``min_item_words``
    words are ignored because they are too generic to indicate leakage.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")

    def __post_init__(self) -> None:
        if self.context > 62 or any(mask != mask.strip("0") for mask in self.masks):
            raise ValueError(
                "The window is too long, or a mask starts or ends with a zero"
            )
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("No mask fits into the shortest items")
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(self._fits(mask, mismatches) for mask in self.masks):
                raise ValueError(
                    f"The masks miss an overlap whose words {mismatches} differ"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words by which a window can start before its seed."""
        return self.window - min(map(len, self.masks))

    @property
    def context(self) -> int:
        """Number of words spanned by all windows around a seed."""
        return self.lead + self.window

    def _fits(self, mask: str, mismatches: tuple[int, ...]) -> bool:
        shifts = range(self.window - len(mask) + 1)
        shifted_masks = (
            ("0" * shift + mask).ljust(self.window, "0") for shift in shifts
        )
        return any(
            all(shifted[pos] == "0" for pos in mismatches) for shifted in shifted_masks
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return one row per overlapping ``(doc_id, item_id)`` pair, ignoring case and punctuation.

    ``first_word`` and ``last_word`` are zero-based word positions spanning the pair's overlaps in
    the document. ``matched_words`` is the maximum number of matching words in any one window.

    Null and empty texts never match. Rows with the same id, including null, are aggregated
    together. Only the id and text columns are read.
    """
    schema = "id long, words long, position long, seed long, context array<int>"
    items = select_id_and_text(benchmark, item_id_col, item_text_col)
    item_seeds = materialize(
        items.mapInArrow(partial(_generate_seeds, rule, None), schema)
        .filter(col("words") >= rule.min_item_words)
        .select(
            "id",
            "seed",
            "context",
            least("words", lit(rule.window - rule.substitutions)),
        )
        .toDF("item_id", "seed", "item_context", "needed")
        .distinct()
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    texts = select_id_and_text(docs, id_col, text_col)
    doc_seeds = materialize(
        texts.mapInArrow(partial(_generate_seeds, rule, bloom), schema)
    )
    return (
        _verify_hits(lookup_join(doc_seeds, item_seeds, ["seed"]), rule)
        .groupBy(col("id").alias("doc_id"), "item_id")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.max("matched_words").alias("matched_words"),
        )
    )


def flag_contaminated(
    docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``first_item_id`` per ``docs`` row."""
    # Structs with null fields compare equal, which makes the join key null-safe.
    join_key = struct(col("doc_id")).alias("key")
    stats = overlaps.groupBy(join_key).agg(
        count("*").alias("items"), F.min("item_id").alias("first")
    )
    ids = docs.select(col(id_col).cast("long").alias("doc_id")).select(join_key)
    return salted_join(ids, stats, ["key"], "left").select(
        "key.doc_id",
        col("items").isNotNull().alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        col("first").alias("first_item_id"),
    )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep hits in a window with enough matching words. Bit i represents context word i."""
    doc_context = col("context")
    item_context = col("item_context")
    equal_bits = sum(
        when((doc_context[i] == item_context[i]) & (doc_context[i] != 0), 1 << i)
        .otherwise(0)
        .cast("long")
        for i in range(rule.context)
    )
    window_mask = (1 << rule.window) - 1
    windows = [
        col("equal").bitwiseAND(window_mask << start) for start in range(rule.lead + 1)
    ]
    passing_windows = (
        when(bit_count(bits) >= col("needed"), bits).otherwise(0) for bits in windows
    )
    matched = col("matched")

    def highest_bit_to_word_index(bits: Column) -> Column:
        return col("position") - rule.lead + length(F.bin(bits)) - 1

    # Drop failed hits with explode. A filter would be pushed down into the join with "equal"
    # inlined once per window, making the generated code too large to compile.
    return (
        hits.withColumn("equal", equal_bits)
        .withColumn("matched_words", array_max(array(*map(bit_count, windows))))
        .withColumn("matched", reduce(lambda a, b: a.bitwiseOR(b), passing_windows))
        .withColumn("matched", explode(array_remove(array(matched), 0)))
        .withColumn(
            "first_word", highest_bit_to_word_index(matched.bitwiseAND(-matched))
        )
        .withColumn("last_word", highest_bit_to_word_index(matched))
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the seeds and return it as a byte array of at most 32 MiB."""
    target_bits = max(seeds.count(), 1) * _FILTER_BITS_PER_SEED
    num_bits = min(1 << target_bits.bit_length() - 1, _MOST_FILTER_BITS)
    probes = (
        shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    set_bits = (
        seeds.select(explode(array(*probes).cast("array<int>")).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("index"))
        .agg(expr("bit_or(shiftleft(1L, bit & 63))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[set_bits["index"].to_numpy()] = set_bits["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that the Bloom filter might contain."""
    positions = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bit = seeds >> shift & len(bloom) * 8 - 1
        hit_indices = np.flatnonzero(bloom[bit >> 3] >> (bit.astype(np.uint8) & 7) & 1)
        positions = positions[hit_indices]
        seeds = seeds[hit_indices]
    return positions


def _generate_seeds(
    rule: OverlapRule, bloom: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.normalized(chunk["text"])
        hashes, starts = pad_hashes(
            words.hashes() | np.uint64(1), words.offsets, rule.window
        )
        num_seeds = len(hashes) - rule.window
        for mask_index, mask in enumerate(rule.masks):
            selected_hashes = [
                hashes[i : i + num_seeds] for i, bit in enumerate(mask) if bit == "1"
            ]
            seeds = combine_hashes(selected_hashes, mask_index).view(np.int64)
            hits = (
                np.arange(num_seeds)
                if bloom is None
                else _probe_bloom_filter(seeds, bloom.value)
            )
            hits = hits[(hashes[hits] != 0) & (hashes[hits + len(mask) - 1] != 0)]
            for batch_start in range(0, len(hits), _HITS_AT_ONCE):
                positions = hits[batch_start : batch_start + _HITS_AT_ONCE]
                text_indices = np.searchsorted(starts, positions, "right") - 1
                context_hashes = hashes[
                    (positions[:, None] - rule.lead + np.arange(rule.context)).ravel()
                ]
                contexts = to_list_array(
                    context_hashes.astype(np.int32),
                    np.arange(len(positions) + 1) * rule.context,
                )
                yield pa.record_batch(
                    {
                        "id": chunk["doc_id"].take(text_indices),
                        "words": words.lengths[text_indices],
                        "position": positions - starts[text_indices],
                        "seed": seeds[positions],
                        "context": contexts,
                    }
                )
