"""Diffs and upserts for keyed tables. Values are compared with null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)


def join_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys`` into ``old`` and ``new`` structs, null for a missing side."""
    return old.select(*keys, struct(*value_cols).alias("old")).join(
        new.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``changes`` into ``target``. ``action`` is 'inserted', 'updated' or 'unchanged'.

    The ``carry`` columns are merged along with the values but excluded from change detection.
    """
    old, new = col("old"), col("new")
    old_values, new_values = (
        struct(*(side[name] for name in value_cols)) for side in (old, new)
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNotNull() & ~new_values.eqNullSafe(old_values), "updated")
        .otherwise("unchanged")
    )
    return (
        join_old_and_new(target, changes, keys, [*value_cols, *carry])
        .select(*keys, coalesce(new, old).alias("merged"), action.alias("action"))
        .select(*keys, "merged.*", "action")
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return 'added', 'removed' and 'changed' keys with ``old``, ``new`` and ``change_type``."""
    return _differences(join_old_and_new(old, new, keys, value_cols))


def diff_successive_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    version_col: str,
) -> DataFrame:
    """Diff each snapshot against the previous one, like ``diff_snapshots``, in a single shuffle.

    ``version_col`` numbers the snapshots consecutively. A version with no rows is an empty
    snapshot, so all keys are added in the first version and removed in the one after the last.
    """
    window = Window.partitionBy(*keys).orderBy(version_col)
    current = struct(*value_cols)
    version = col(version_col)
    in_previous = lag(version_col).over(window) == version - 1
    windowed = snapshots.select(
        *keys,
        version_col,
        current.alias("_current"),
        when(in_previous, lag(current).over(window)).alias("_previous"),
        lead(version_col).over(window).eqNullSafe(version + 1).alias("_stays"),
    )
    upsert_row = struct(
        version, col("_previous").alias("old"), col("_current").alias("new")
    )
    delete_row = struct(
        (version + 1).alias(version_col),
        when(~col("_stays"), col("_current")).alias("old"),
        lit(None).alias("new"),
    )
    return _differences(windowed.select(*keys, inline(array(upsert_row, delete_row))))


def old_and_new_columns(field: str, suffix: str) -> list[Column]:
    """Extract ``field`` from both sides of a diff as ``old_<suffix>`` and ``new_<suffix>``."""
    return [col(side)[field].alias(f"{side}_{suffix}") for side in ("old", "new")]


def _differences(pairs: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return pairs.filter(~old.eqNullSafe(new)).withColumn("change_type", change_type)
