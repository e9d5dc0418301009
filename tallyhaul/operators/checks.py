"""Data quality checks for table constraints, which Parquet does not enforce."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    when,
)

from tallyhaul.functions.totals import sum_counts


class CheckFailed(RuntimeError):
    """Raised when a data quality check fails. ``rows`` holds the rejected output, if any."""

    def __init__(self, message: str, rows: DataFrame | None = None) -> None:
        super().__init__(message)
        self.rows = rows


@dataclass(frozen=True)
class Check:
    """A named aggregate that counts violating rows."""

    name: str
    violations: Column
    needs_shuffle: bool = False


def holds(name: str, condition: Column) -> Check:
    """Check that ``condition`` is never false. Null passes, as in a SQL CHECK constraint."""
    return Check(name, count_if(~condition))


def not_null(*columns: str) -> Check:
    """Check that none of the columns contain nulls."""
    return holds("not_null", _all_not_null(columns))


def max_lengths(limits: Mapping[str, int]) -> Check:
    """Check that no string exceeds its column's length limit, measured in code points."""
    conditions = (length(name) <= limit for name, limit in limits.items())
    return holds("width", reduce(operator.and_, conditions))


def unique(*columns: str) -> Check:
    """Count each row after the first per key as a violation. Keys containing a null are exempt."""
    has_key = _all_not_null(columns)
    return Check(
        "unique", count_if(has_key) - count_distinct(*columns), needs_shuffle=True
    )


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in one pass and return ``check_name, rows_checked, violations, passed``."""
    names = [check.name for check in checks]
    return (
        _count_violations(df, checks)
        .unpivot("rows_checked", names, "check_name", "violations")
        .select("check_name", "rows_checked", "violations")
        .withColumn("passed", col("violations") == 0)
    )


def build_write_metrics(checks: Sequence[Check]) -> dict[str, Column]:
    """Return the violation metrics that can be observed during a write, avoiding a re-read."""
    return {check.name: check.violations for check in checks if not check.needs_shuffle}


def enforce_checks(
    df: DataFrame, checks: Sequence[Check], table_name: str, **precomputed: int | None
) -> None:
    """Raise ``CheckFailed`` if any check fails, reusing any ``precomputed`` violation counts."""
    pending = [check for check in checks if check.name not in precomputed]
    counts = precomputed | (
        _count_violations(df, pending).first().asDict() if pending else {}
    )
    failures = [f"{c.name} ({counts[c.name]} rows)" for c in checks if counts[c.name]]
    if failures:
        raise CheckFailed(f"{table_name} failed its checks: {', '.join(failures)}", df)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Return the keys that violate ``unique``, with their row count (``copies``) and ``aggs``."""
    row_count = count("*").alias("copies")
    return (
        df.filter(_all_not_null(keys))
        .groupBy(*keys)
        .agg(row_count, *aggs)
        .filter("copies > 1")
    )


def count_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Check referential integrity, returning one row of child row, orphan row and key counts.

    Both sides are reduced to one row per key first, so hot keys cannot skew the join.
    """
    parent_keys = parent.select(key).distinct().withColumn("_known", lit(True))
    is_orphan = col("_known").isNull()
    return (
        child.groupBy(key)
        .count()
        .join(parent_keys, key, "left")
        .agg(
            sum_counts("count").alias("child_rows"),
            sum_counts(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
        .withColumn("passed", col("orphan_rows") == 0)
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def _count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    counts = (check.violations.alias(check.name) for check in checks)
    return df.agg(count("*").alias("rows_checked"), *counts)
