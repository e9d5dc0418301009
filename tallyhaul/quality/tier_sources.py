"""Diagnose why tier records are excluded from the history, so they can be fixed upstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, min_by, struct, when

from tallyhaul.functions.periods import seconds_between
from tallyhaul.operators.checks import find_duplicate_keys
from tallyhaul.operators.ordering import PrecedingLastValue, add_running_aggregates
from tallyhaul.operators.skew import HotKeys
from tallyhaul.schemas import TIER_KEY
from tallyhaul.shipping.tiers import is_accepted, get_well_formed_tiers


def repeated_keys(records: DataFrame) -> DataFrame:
    """Find duplicate (customer, date) keys among well-formed records and flag conflicting tiers."""
    row_number_column = "source_row_number"
    return find_duplicate_keys(
        get_well_formed_tiers(records),
        TIER_KEY,
        F.min(row_number_column).alias("first_row"),
        F.max(row_number_column).alias("last_row"),
        min_by("tier", row_number_column).alias("kept_tier"),
        (F.min("tier") != F.max("tier")).alias("tiers_conflict"),
    )


def find_rejected_file_redeliveries(
    files: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Match each rejected file to the next accepted file with the same name, or null if none."""
    deliveries = files.select(
        "file_id", "delivered_at", bitwise_not("file_id").alias("newest_first")
    ).join(validation_results, "file_id")
    aggregates = {
        "mended": PrecedingLastValue(
            when(is_accepted(), struct("file_id", "delivered_at"))
        )
    }
    hot_keys = HotKeys.find(files, ["file_name"])
    redelivery_seconds = seconds_between(
        col("delivered_at"), col("mended.delivered_at")
    )
    return (
        add_running_aggregates(
            deliveries, ["file_name"], ["newest_first"], aggregates, hot_keys
        )
        .filter(~is_accepted())
        .select(
            "file_id",
            "file_name",
            "outcome",
            "first_error",
            col("mended.file_id").alias("mended_file_id"),
            (redelivery_seconds.cast("double") / 3600).alias("hours_to_mend"),
        )
    )
