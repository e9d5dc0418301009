"""Exact top-k inner products by distributed histogram selection.

Queries and candidates are partitioned into blocks, and each block pair is scored with one matrix
multiplication. Score matrices are never stored or shuffled. Each pass only aggregates a query's
scores into a global histogram and selects the bin containing its kth highest score; the next pass
subdivides that bin. Once the kth score is located, a final pass emits the scores that reach it.

Neither side is explicitly broadcast or collected, and the output size of a block pair does not
depend on the number of tied scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhaul.llm.ragged import flatten_lists
from tallyhaul.storage.scratch import materialize

_SCORES_PER_BATCH = 2_000_000
_MAX_SCORE_BITS = 61
_EXACT_DOUBLE_BITS = 52
_NO_SCORE = -(1 << 62)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null."""
    doubles = vector.cast("array<double>")
    return transform(doubles, lambda x: when(F.abs(x) < math.inf, floor(scale * x)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    bin_bits: int = 12,
    block_components: int = 1 << 19,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top k.

    Vectors must contain integers. A query gets all candidates if there are fewer than k, but never
    one with its own id. Ties go to the smaller id. Each histogram has ``2 ** bin_bits`` bins, and
    each block holds about ``block_components`` values; neither setting affects the result.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate
    candidates are ranked separately; queries are deduplicated by id, keeping the lexicographically
    smallest vector. Other columns are not read. Raises ``ValueError`` if the inner products might
    overflow a long.
    """
    query_df = (
        _select_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df = materialize(query_df)
    candidate_df = _select_valid_vectors(candidates, id_col, vector_col)
    candidate_df = materialize(
        candidate_df.withColumn("row", monotonically_increasing_id())
    )
    query_blocks, query_norm = _get_block_count_and_max_norm(query_df, block_components)
    candidate_blocks, candidate_norm = _get_block_count_and_max_norm(
        candidate_df, block_components
    )
    score_bits = math.ceil(query_norm * candidate_norm * (1 + 1e-9)).bit_length()
    if score_bits > _MAX_SCORE_BITS:
        raise ValueError(
            "The inner products may not fit in a long; use a smaller scale"
        )
    blocks_df = _group_into_blocks(
        candidate_df, "row", candidate_blocks, ["id", "vector"], "candidates"
    )
    grid = _CandidateGrid(
        materialize(blocks_df), candidate_blocks, query_blocks, score_bits
    )

    # Invariant: a query's kth score has descending rank `wanted` in [low, low + 2 ** range_bits).
    initial = {
        "low": lit(-(1 << score_bits)).cast("long"),
        "wanted": lit(k).cast("long"),
    }
    state_df = query_df.withColumns({**initial, "located": lit(False)})
    range_bits = score_bits + 1
    while range_bits and not (pending_df := state_df.filter("NOT located")).isEmpty():
        width_bits = max(range_bits - bin_bits, 0)
        build_histograms = partial(
            _build_top_histograms, width_bits, 1 << range_bits - width_bits
        )
        histograms_df = grid.scan(
            pending_df, build_histograms, "id long, bin long, scores long"
        )
        state_df = materialize(_narrow_searches(state_df, histograms_df, width_bits))
        range_bits = width_bits

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        grid.scan(
            state_df, _select_top_scores, "query_id long, vec_id long, score long"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


@dataclass(frozen=True)
class _CandidateGrid:
    """Materialized candidate blocks, each of which is joined with every query block."""

    candidates: DataFrame
    candidate_blocks: int
    query_blocks: int
    score_bits: int

    def scan(self, state_df: DataFrame, summarise: Callable, schema: str) -> DataFrame:
        def explode_ids(num_blocks: int) -> Column:
            return explode(sequence(lit(0), lit(num_blocks - 1)))

        fields = ["id", "vector", "low", "wanted"]
        query_df = _group_into_blocks(
            state_df, "id", self.query_blocks, fields, "queries"
        )
        tiles_df = query_df.withColumn(
            "candidates_block", explode_ids(self.candidate_blocks)
        ).join(
            self.candidates.withColumn(
                "queries_block", explode_ids(self.query_blocks)
            ).hint("merge"),
            ["queries_block", "candidates_block"],
        )
        dtype = np.float64 if self.score_bits <= _EXACT_DOUBLE_BITS else np.int64
        return tiles_df.mapInArrow(partial(_score_tiles, dtype, summarise), schema)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        col(id_col).cast("long"), col(vector_col).cast("array<long>")
    )
    is_valid = col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return vectors_df.toDF("id", "vector").filter(is_valid)


def _get_block_count_and_max_norm(
    df: DataFrame, block_components: int
) -> tuple[int, float]:
    """Return the number of blocks needed for the vectors and their maximum L2 norm."""
    sq_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    count, dim, max_sq_norm = df.agg(
        F.count("*"), F.max(size("vector")), F.max(sq_norm)
    ).first()
    if not count:
        return 1, 0.0
    return math.ceil(count * (dim + 1) / block_components), math.sqrt(max_sq_norm)


def _group_into_blocks(
    df: DataFrame, key_col: str, num_blocks: int, fields: list[str], name: str
) -> DataFrame:
    block = pmod(xxhash64(key_col), num_blocks).cast("int").alias(f"{name}_block")
    return df.groupBy(block).agg(collect_list(struct(*fields)).alias(name))


def _narrow_searches(
    state_df: DataFrame, histograms_df: DataFrame, width_bits: int
) -> DataFrame:
    """Narrow each search to the bin of its kth score. It ends if that whole bin is in the top k."""
    bin_window = Window.partitionBy("id").orderBy(desc("bin"))
    bins_df = (
        histograms_df.groupBy("id", "bin")
        .agg(F.sum("scores").alias("scores"))
        .withColumn("above", F.sum("scores").over(bin_window) - col("scores"))
        .withColumnRenamed("id", "searching")
    )
    rank_in_bin = col("wanted") - coalesce("above", lit(0))
    contains_kth = (col("id") == col("searching")) & rank_in_bin.between(
        1, col("scores")
    )
    return state_df.join(bins_df, contains_kth, "left").select(
        "id",
        "vector",
        (col("low") + coalesce(shiftleft("bin", width_bits), lit(0))).alias("low"),
        rank_in_bin.alias("wanted"),
        coalesce(rank_in_bin == col("scores"), lit(True)).alias("located"),
    )


def _score_tiles(
    dtype: type, summarise: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, candidates in zip(batch["queries"], batch["candidates"]):
            by_id = candidates.values.sort(by="id")
            ids = by_id.field("id").to_numpy()
            candidate_matrix = _to_matrix(by_id, dtype)
            chunk_size = max(_SCORES_PER_BATCH // max(len(ids), 4096), 1)
            for start in range(0, len(queries), chunk_size):
                chunk = queries.values[start : start + chunk_size]
                query_matrix = _to_matrix(chunk, dtype)
                dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
                scores = (query_matrix[:, :dim] @ candidate_matrix[:, :dim].T).astype(
                    np.int64
                )
                query_ids, low, wanted = (
                    chunk.field(f).to_numpy() for f in ("id", "low", "wanted")
                )
                scores[query_ids[:, None] == ids] = _NO_SCORE
                yield summarise(query_ids, ids, scores, low[:, None], wanted[:, None])


def _to_matrix(rows: pa.StructArray, dtype: type) -> np.ndarray:
    components, offsets = flatten_lists(rows.field("vector"))
    lengths = np.diff(offsets)
    matrix = np.zeros((len(rows), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = components.to_numpy()
    return matrix


def _build_top_histograms(
    width_bits: int,
    bins: int,
    query_ids: np.ndarray,
    _: np.ndarray,
    scores: np.ndarray,
    low: np.ndarray,
    wanted: np.ndarray,
) -> pa.RecordBatch:
    """Build per-query histograms down to the bin containing the local score of rank ``wanted``.

    Lower bins are pruned because the global score of that rank cannot fall in them.
    """
    bin_idx = np.clip((scores - low) >> width_bits, -1, bins)
    bin_idx += 1 + (bins + 2) * np.arange(len(scores))[:, None]
    counts = np.bincount(bin_idx.ravel(), minlength=len(scores) * (bins + 2))
    counts = counts.reshape(len(scores), bins + 2)[:, 1:-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    row, column = np.nonzero((counts > 0) & (counts_above < wanted))
    return pa.record_batch(
        {"id": query_ids[row], "bin": column, "scores": counts[row, column]}
    )


def _select_top_scores(
    query_ids: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    low: np.ndarray,
    wanted: np.ndarray,
) -> pa.RecordBatch:
    """Select scores above ``low``, plus up to ``wanted`` ties at ``low`` with the smallest ids."""
    ties = scores == low
    row, column = np.nonzero((scores > low) | ties & (ties.cumsum(axis=1) <= wanted))
    return pa.record_batch(
        {
            "query_id": query_ids[row],
            "vec_id": ids[column],
            "score": scores[row, column],
        }
    )
