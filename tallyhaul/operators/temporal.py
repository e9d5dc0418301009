"""Effective-dated history: each row is valid from its effective date until the key's next row.

A history has at most one row per key and day, so the rows per key are bounded by the date range
regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lead, struct

from tallyhaul.operators.skew import SLICE, HotKeys


def build_validity_intervals(
    history: DataFrame, keys: Sequence[str], since: str
) -> DataFrame:
    """Replace ``since`` with ``effective_from`` and an exclusive ``effective_to``, null if open."""
    effective_to = lead(since).over(Window.partitionBy(*keys).orderBy(since))
    return history.withColumn("effective_to", effective_to).withColumnRenamed(
        since, "effective_from"
    )


def as_of_lookup(
    df: DataFrame, history: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Add the attributes of the history row in effect on each row's ``at`` date, or nulls if none.

    Input rows and history versions are unioned and sorted per key, and the latest version is
    forward-filled. This takes one shuffle and, unlike a range join, never compares a row with every
    version. Versions are filled as structs, so a null attribute does not inherit an older value.

    All rows of a key go to one task, so ``df`` should already be aggregated by day. For raw facts
    use ``as_of_join``.
    """
    attributes = [name for name in history.columns if name not in (*keys, since)]
    versions = history.dropna(subset=[*keys, since]).select(
        *keys, col(since).alias(at), struct(*attributes).alias("_version")
    )
    is_input_row = col("_version").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(at, is_input_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(versions, allowMissingColumns=True)
        .withColumn("_in_force", last("_version", ignorenulls=True).over(fill_window))
        .filter(is_input_row)
        .select(*df.columns, "_in_force.*")
    )


def as_of_join(
    facts: DataFrame, history: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Run ``as_of_lookup`` for any number of facts per key. No fact is dropped or duplicated.

    Facts with a hot key are salted across tasks, and that key's history is replicated to each.
    """
    hot_keys = HotKeys.find(facts, keys)
    joined = as_of_lookup(
        hot_keys.spread(facts),
        hot_keys.replicate(history),
        hot_keys.sliced_keys,
        at,
        since,
    )
    return joined.drop(SLICE)
