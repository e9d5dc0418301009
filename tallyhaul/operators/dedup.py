"""Deduplication and top-N selection by key.

Spark applies a limit on ``row_number`` both before and after the shuffle. Each task therefore
shuffles only the top rows of a hot key, no matter how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhaul.operators.ordering import PrecedingSum, add_running_aggregates
from tallyhaul.operators.skew import HotKeys


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_col``."""
    return top_n_per_group(df, keys, [order_col], 1, "_rank").drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_col``."""
    return top_n_per_group(df, keys, [desc(order_col)], 1, "_rank").drop("_rank")


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    is_eligible: Column,
    flag_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``flag_col``, true if an earlier row with the same key satisfies ``is_eligible``."""
    aggregates = {flag_col: PrecedingSum(is_eligible.cast("int"))}
    return add_running_aggregates(
        df, keys, [order_col], aggregates, hot_keys
    ).withColumn(flag_col, col(flag_col) > 0)
