"""Queries that run the models on the staged tables in a data directory.

The default dates hold out the end of 2023, so each result can be evaluated against actuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.models import projections, segments, tier_models
from tallyhaul.sources.tables import read_staged, read_table


def tier_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the number of customers in each tier over the next 24 months."""
    return projections.project_tier_mix(read_table(spark, data_dir, "staged_tiers"))


def spend_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2023, 12, 4)
) -> DataFrame:
    """Forecast four weeks of daily spend per tier as a baseline for checking new reports."""
    return projections.forecast_spend(*read_staged(spark, data_dir), start)


def infer_unknown_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's tier from shipping activity, training on those with a known tier."""
    return tier_models.infer_tiers(*read_staged(spark, data_dir))


def tier_upgrade_likelihood(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 6, 30)
) -> DataFrame:
    """Estimate the probability that each customer is in a higher tier in six months."""
    return tier_models.score_tier_upgrades(*read_staged(spark, data_dir), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by shipping activity for comparison with their assigned tiers."""
    return segments.segment_customers(*read_staged(spark, data_dir))
