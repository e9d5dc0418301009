"""Approximate metrics from small mergeable sketches, where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    substring_index,
    xxhash64,
)

from tallyhaul.functions.periods import month_label, month_number
from tallyhaul.functions.totals import sum_counts
from tallyhaul.reports.spend import ALL_TIME
from tallyhaul.shipping.spend import aggregate_customer_months, enrich

CUSTOMER_SKETCHES_SCHEMA = (
    "tier string, year_month string, shipment_count bigint, customers binary"
)

# 2**14 registers take 8 KiB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def build_customer_sketches(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the shipment count and a HyperLogLog sketch of customer ids per tier and month."""
    # Hash ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K)
    return (
        aggregate_customer_months(shipments, history)
        .groupBy("tier", "month")
        .agg(sum_counts("shipments").alias("shipment_count"), sketch.alias("customers"))
        .withColumn("year_month", month_label(col("month")))
        .select("tier", "year_month", "shipment_count", "customers")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per tier by month, year and all time, using only the sketches."""
    periods = array("year_month", substring_index("year_month", "-", 1), lit(ALL_TIME))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("tier", "period")
        .agg(
            sum_counts("shipment_count").alias("shipment_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )


def estimate_cost_quantiles(
    shipments: DataFrame, history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate cost percentiles per tier and month. Each estimate is an observed cost."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("shipping_cost", quantiles, _RANK_ACCURACY)
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        enrich(shipments, history)
        .groupBy("tier", month_number("shipment_date").alias("month"))
        .agg(count("*").alias("shipment_count"), estimates.alias("estimates"))
        .select("*", explode(by_percentile).alias("percentile", "cost_estimate"))
        .withColumn("year_month", month_label(col("month")))
        .select("tier", "year_month", "percentile", "shipment_count", "cost_estimate")
    )
