"""Exact quantiles computed without loading a group's values into one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhaul.operators.ordering import GroupSum, PrecedingSum, add_running_aggregates
from tallyhaul.operators.skew import HotKeys


def compute_exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute exact nearest-rank percentiles for each group.

    Percentile p is the smallest value with at least p percent of the rows at or below it.
    ``histogram`` is ``df.groupBy(*keys, value_col).count()`` over non-null values. The result has
    the keys, the group's ``count`` and one column for each entry of ``percentiles``.
    """
    frequency = col("count")
    aggregates = {"_below": PrecedingSum(frequency), "_all": GroupSum(frequency)}
    scaled_rank = (col("_below") + frequency) * 100
    quantiles = [
        F.min(when(scaled_rank >= col("_all") * percentile, col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        add_running_aggregates(histogram, keys, [value_col], aggregates, hot_keys)
        .groupBy(*keys)
        .agg(F.sum(frequency).alias("count"), *quantiles)
    )
