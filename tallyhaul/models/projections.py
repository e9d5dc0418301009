"""Short-term daily spend forecasts and long-term tier mix projections."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyhaul.functions.periods import month_number
from tallyhaul.functions.totals import WIDE_MONEY_TYPE, sum_money
from tallyhaul.operators.skew import HotKeys
from tallyhaul.operators.stacking import union_with_label
from tallyhaul.reports.tiers import get_month_end_tier_intervals
from tallyhaul.shipping.spend import aggregate_customer_days_with_tier
from tallyhaul.storage.scratch import materialize

_MOST_LOCAL_PAIRS = 100_000
_LEVEL_DAYS = 28
# Exactly 52 weeks, so that year-over-year comparisons align on the same weekday.
_YEAR_DAYS = 364
_SEASON_LIMITS = (0.5, 2.0)


def project_tier_mix(history: DataFrame, months: int = 24) -> DataFrame:
    """Project customer counts per tier with a Markov chain of observed monthly transition rates.

    Spark aggregates the history to one row per tier pair. The transition matrix is normally small
    and is applied on the driver. If dirty tier values make it too large, joins are used instead.
    """
    last_month = history.agg(month_number(F.max("tier_updated_date"))).scalar()
    retained_months = coalesce(col("next_month") - 1, last_month) - col("month")
    transitions = (
        get_month_end_tier_intervals(history)
        .withColumn("kept", retained_months)
        .groupBy("tier", "next_tier")
        .agg(count("*").alias("stays"), F.sum("kept").alias("kept"))
    )
    pairs = transitions.take(_MOST_LOCAL_PAIRS + 1)
    if len(pairs) > _MOST_LOCAL_PAIRS:
        steps = islice(
            _project_counts_distributed(materialize(transitions)), months + 1
        )
        return union_with_label(dict(enumerate(steps)), "months_ahead")
    tiers = sorted({pair.tier for pair in pairs})
    expected_counts = list(islice(_project_counts_local(pairs, tiers), months + 1))
    projection = {
        "months_ahead": pa.array(np.repeat(range(months + 1), len(tiers)), pa.int32()),
        "tier": pa.array(tiers * (months + 1), pa.string()),
        "expected_customers": np.concatenate(expected_counts),
    }
    return history.sparkSession.createDataFrame(pa.table(projection))


def forecast_spend(
    shipments: DataFrame, history: DataFrame, start: date, weeks: int = 4
) -> DataFrame:
    """Forecast daily spend per tier from ``start``, alongside the actual spend to date.

    The forecast is the tier's trailing four-week mean, multiplied by a day-of-week factor from the
    past year and a seasonal factor from the same week a year ago. Both factors are pooled across
    tiers because daily spend per tier is too noisy. Only data before ``start`` is used for fitting.
    """
    day, spend = col("day"), col("spend")
    daily_spend = materialize(
        aggregate_customer_days_with_tier(shipments, history)
        .groupBy("tier", datediff("shipment_date", lit(start)).alias("day"))
        .agg(sum_money("spend").alias("spend"))
    )

    def mean_spend(
        first_day: int, n_days: int, condition: Column = lit(True)
    ) -> Column:
        window_spend = when(
            day.between(first_day, first_day + n_days - 1) & condition, spend
        )
        return coalesce(F.sum(window_spend).cast("double"), lit(0.0)) / n_days

    def weekday_factor(weekday: int) -> Column:
        weekday_spend = mean_spend(
            -_YEAR_DAYS, _YEAR_DAYS, pmod(day, lit(7)) == weekday
        )
        return _safe_ratio(weekday_spend * 7, mean_spend(-_YEAR_DAYS, _YEAR_DAYS))

    def seasonal_factor(week: int) -> Column:
        base_start = -_YEAR_DAYS - _LEVEL_DAYS
        ratio = _safe_ratio(
            mean_spend(7 * week - _YEAR_DAYS, 7), mean_spend(base_start, _LEVEL_DAYS)
        )
        clamped = least(greatest(ratio, lit(_SEASON_LIMITS[0])), lit(_SEASON_LIMITS[1]))
        return when(F.min(day) <= base_start, clamped).otherwise(1.0)

    train_df = daily_spend.filter(day < 0)
    factors = struct(
        array(*map(weekday_factor, range(7))).alias("weekday"),
        array(*map(seasonal_factor, range(weeks))).alias("season"),
    )
    forecast = (
        col("level")
        * get("factors.weekday", day % 7)
        * get("factors.season", floor(day / 7).cast("int"))
    )
    return (
        train_df.groupBy("tier")
        .agg(mean_spend(-_LEVEL_DAYS, _LEVEL_DAYS).alias("level"))
        .withColumn("factors", train_df.agg(factors).scalar())
        .withColumn("day", explode(sequence(lit(0), lit(7 * weeks - 1))))
        .join(daily_spend, ["tier", "day"], "left")
        .select(
            "tier",
            date_add(lit(start), day).alias("forecast_date"),
            coalesce(spend, lit(0)).cast(WIDE_MONEY_TYPE).alias("actual_spend"),
            greatest(forecast, lit(0.0)).alias("forecast_spend"),
        )
    )


def _project_counts_local(
    pairs: Sequence[Row], tiers: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield the current customer counts per tier, then the projection for each following month."""
    tier_index = {tier: i for i, tier in enumerate(tiers)}
    from_tier = np.array([tier_index[pair.tier] for pair in pairs], int)
    to_tier = np.array([tier_index.get(pair.next_tier, -1) for pair in pairs], int)
    n_intervals, retained_months = (
        np.array([pair[name] for pair in pairs], float) for name in ("stays", "kept")
    )
    is_closed = to_tier >= 0

    def sum_by_tier(tier: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(tier, amounts, len(tiers)).astype(float)

    counts = sum_by_tier(from_tier[~is_closed], n_intervals[~is_closed])
    observed_months = sum_by_tier(from_tier, retained_months + n_intervals * is_closed)
    sources = from_tier[is_closed]
    targets = to_tier[is_closed]
    transition_rates = n_intervals[is_closed] / observed_months[sources]
    retention_rates = np.where(
        observed_months > 0,
        sum_by_tier(from_tier, retained_months) / np.maximum(observed_months, 1),
        1,
    )
    while True:
        yield counts
        counts = counts * retention_rates + sum_by_tier(
            targets, counts[sources] * transition_rates
        )


def _project_counts_distributed(pairs: DataFrame) -> Iterator[DataFrame]:
    """Yield ``tier, expected_customers`` like ``_project_counts_local``, for any tier count."""
    transitions = pairs.dropna(subset="next_tier").selectExpr(
        "tier", "next_tier", "stays AS months"
    )
    months = transitions.union(
        pairs.groupBy("tier", col("tier").alias("next_tier")).sum("kept")
    )
    totals = months.groupBy("tier").agg(F.sum("months").alias("seen"))
    hot_keys = HotKeys.find(pairs, ["tier"])
    rate = _safe_ratio(col("months"), col("seen"))
    rates = materialize(
        hot_keys.join(months, totals).select("tier", "next_tier", rate.alias("rate"))
    )
    current_count = when(isnull("next_tier"), col("stays")).otherwise(0).cast("double")
    flows = pairs.select("tier", current_count.alias("customers"))
    while True:
        expected_count = F.sum("customers").alias("expected_customers")
        counts = materialize(flows.groupBy("tier").agg(expected_count))
        yield counts
        joined = hot_keys.join(rates, counts)
        flows = joined.selectExpr(
            "next_tier AS tier", "expected_customers * rate AS customers"
        )


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 1.0 if the denominator is null or not positive."""
    return when(denominator > 0, try_divide(numerator, denominator)).otherwise(1.0)
