"""Fuzzy matching within an edit distance of one, without pairwise comparison.

Deleting the character at one position (``gap``) produces a *deletion variant* (``rest``). Reference
strings are counted per position and variant, and each query looks up only the keys that a match
would have. The cost is linear in the number of strings, no matter how many of them are similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substr,
    substring,
    when,
)

from tallyhaul.functions.totals import sum_counts


def nearest_within_one_edit(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Match each distinct ``query_df.text`` against ``reference_df`` (``text`` and ``label``).

    Returns ``text``; ``matches``, the number of reference rows within one inserted, deleted or
    replaced code point; and the ``label`` and ``distance`` of the nearest match, with ties broken
    by the lowest label.
    """
    text, position = col("text"), col("gap")
    deletion_index = (
        _explode_deletion_positions(reference_df, length(text))
        .groupBy("gap", _hash_if_long(_deletion_variant()).alias("rest"))
        .agg(
            count("*").alias("texts"),
            count_if(_is_run_start()).alias("run_starts"),
            F.min("label").alias("label"),
        )
    )

    def build_lookup(
        edit_type: str, condition: Column, pos: Column, variant: Column
    ) -> Column:
        fields = (
            lit(edit_type).alias("edit"),
            pos.alias("gap"),
            _hash_if_long(variant).alias("rest"),
        )
        return when(condition, struct(*fields))

    in_bounds = position.between(1, length(text))
    lookups = array(
        build_lookup("none", position == 0, position, text),
        build_lookup("replace", in_bounds, position, _deletion_variant()),
        build_lookup(
            "delete", in_bounds & _is_run_start(), lit(0), _deletion_variant()
        ),
        build_lookup("insert", position > 0, position, text),
    )
    edit_type = col("edit")
    is_exact_match = col("edit") == "none"
    # An exact match also hits the 'replace' lookup at every position, so subtract those hits.
    match_count = (
        when(is_exact_match, col("texts") * (1 - length(text)))
        .when(edit_type == "insert", col("run_starts"))
        .otherwise(col("texts"))
    )
    candidate = struct((~is_exact_match).cast("int").alias("distance"), "label")
    return (
        _explode_deletion_positions(
            query_df.select("text").distinct(), length(text) + 1
        )
        .select("text", inline(array_compact(lookups)))
        .join(deletion_index, ["gap", "rest"], "left")
        .groupBy("text")
        .agg(
            sum_counts(match_count).alias("matches"),
            F.min(when(col("texts").isNotNull(), candidate)).alias("nearest"),
        )
        .select("text", "matches", "nearest.label", "nearest.distance")
    )


def _explode_deletion_positions(df: DataFrame, max_position: Column) -> DataFrame:
    """Emit one row per position from 1 to ``max_position``, plus 0 for the unmodified text."""
    return df.withColumn("gap", explode(sequence(lit(0), max_position)))


def _deletion_variant() -> Column:
    position = col("gap")
    return concat(left("text", position - 1), substr("text", position + 1))


def _hash_if_long(text: Column) -> Column:
    """Hash long strings to limit shuffle size, since each has one variant per character."""
    return when(octet_length(text) < 64, text).otherwise(sha2(text, 256))


def _is_run_start() -> Column:
    """Flag the first of a run of equal characters, as deleting any of them gives the same text."""
    position = col("gap")
    return (position == 1) | (
        substring("text", position, 1) != substring("text", position - 1, 1)
    )
