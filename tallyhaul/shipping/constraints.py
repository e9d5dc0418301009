"""Data quality checks that each table must pass before it is published."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhaul.functions.totals import sum_counts
from tallyhaul.operators.checks import Check, holds, max_lengths, not_null, unique
from tallyhaul.schemas import TIER_KEY
from tallyhaul.shipping.shipments import is_cancelled
from tallyhaul.shipping.spend import REPORT_METRICS, REPORT_KEY
from tallyhaul.shipping.tiers import TIER_MAX_LENGTHS, TIERS

# Maximum length of each shipment string column, in code points.
SHIPMENT_MAX_LENGTHS = {"shipment_id": 50, "customer_id": 50, "status": 50}

_REQUIRED_SHIPMENT_COLUMNS = (
    "shipment_id",
    "customer_id",
    "shipping_cost",
    "shipment_date",
)


def shipment_checks() -> list[Check]:
    """Return the checks for cleaned shipments."""
    return [
        not_null(*_REQUIRED_SHIPMENT_COLUMNS),
        unique("shipment_id"),
        holds("cost_not_negative", col("shipping_cost") >= 0),
        holds("not_cancelled", ~is_cancelled()),
        max_lengths(SHIPMENT_MAX_LENGTHS),
    ]


def volume_drop_check(previous_row_count: int) -> Check:
    """Return a check for a row count drop of 50% or more, which suggests a truncated source."""
    row_count_drop = previous_row_count - count("*")
    return Check(
        "volume_drop",
        when(row_count_drop * 2 >= previous_row_count, row_count_drop).otherwise(0),
    )


def tier_checks() -> list[Check]:
    """Return the checks for the tier history."""
    return [
        not_null(*TIER_KEY, "tier"),
        unique(*TIER_KEY),
        holds("tier_allowed", col("tier").isin(*TIERS)),
        max_lengths(TIER_MAX_LENGTHS),
    ]


def enriched_checks(shipment_count: int) -> list[Check]:
    """Return the checks for enriched shipments, whose row count must match the input."""
    return [
        not_null(*_REQUIRED_SHIPMENT_COLUMNS, "customer_name", "tier"),
        Check("rows_preserved", F.abs(count("*") - shipment_count)),
    ]


def report_checks(shipment_count: int) -> list[Check]:
    """Return the checks for the spend report, whose total shipment count must match the input."""
    return [
        not_null(*REPORT_KEY, *REPORT_METRICS, "calculated_at"),
        unique(*REPORT_KEY),
        holds("month_shape", col("year_month").rlike(r"\A[0-9]{4}-[0-9]{2}\z")),
        holds("spend_not_negative", col("total_shipping_spend") >= 0),
        holds("count_positive", col("shipment_count") > 0),
        max_lengths({"tier": TIER_MAX_LENGTHS["tier"]}),
        Check("rows_preserved", F.abs(sum_counts("shipment_count") - shipment_count)),
    ]
