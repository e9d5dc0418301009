"""Cleaning, validation and deduplication of raw shipment records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    isnull,
    lit,
    printf,
    struct,
    translate,
    trim,
    try_element_at,
)

from tallyhaul.functions.parsing import evaluate_once, strict_date, strict_decimal
from tallyhaul.functions.text import blank_to_null, equals_ignore_case
from tallyhaul.operators.dedup import keep_last
from tallyhaul.operators.rules import (
    REASON_COLUMN,
    ValidationRule,
    apply_rules,
    rejected_rows,
    filter_valid_rows,
)
from tallyhaul.schemas import SHIPMENT_FIELDS

# Rejection codes, in rule evaluation order.
MISSING_SHIPMENT_ID = "MISSING_SHIPMENT_ID"
INVALID_SHIPMENT_DATE = "INVALID_SHIPMENT_DATE"
INVALID_SHIPPING_COST = "INVALID_SHIPPING_COST"
NEGATIVE_SHIPPING_COST = "NEGATIVE_SHIPPING_COST"
MISSING_CUSTOMER_ID = "MISSING_CUSTOMER_ID"
CANCELLED_SHIPMENT = "CANCELLED_SHIPMENT"

# Rejection report templates, formatted with the raw ID and cost. Other codes have no description.
REJECTION_DESCRIPTIONS = {
    NEGATIVE_SHIPPING_COST: "REJECTED: %s: negative shipping_cost (%s)",
    MISSING_CUSTOMER_ID: "REJECTED: %s: missing customer_id",
    CANCELLED_SHIPMENT: "REJECTED: %s: cancelled shipment excluded",
}


def is_cancelled() -> Column:
    """Check whether the already trimmed status equals 'cancelled', ignoring case."""
    return equals_ignore_case("status", "cancelled")


def shipment_rules() -> list[ValidationRule]:
    """Return the validation rules for parsed fields, where an unparseable cost or date is null."""
    return [
        ValidationRule(MISSING_SHIPMENT_ID, isnull("shipment_id")),
        ValidationRule(INVALID_SHIPMENT_DATE, isnull("shipment_date")),
        ValidationRule(INVALID_SHIPPING_COST, isnull("shipping_cost")),
        ValidationRule(NEGATIVE_SHIPPING_COST, col("shipping_cost") < 0),
        ValidationRule(MISSING_CUSTOMER_ID, isnull("customer_id")),
        ValidationRule(CANCELLED_SHIPMENT, is_cancelled()),
    ]


def classify_shipments(records: DataFrame) -> DataFrame:
    """Clean and parse the five raw fields and add the rejection code. Other columns pass through.

    Only spaces are trimmed: IDs that differ by a tab or by case are distinct.
    """
    cleaned_fields = evaluate_once(
        shipment_id=blank_to_null("shipment_id"),
        customer_id=blank_to_null("customer_id"),
        shipping_cost=strict_decimal(trim("shipping_cost")),
        shipment_date=strict_date(trim("shipment_date")),
        status=blank_to_null("status"),
    )
    return apply_rules(
        records.select(*_passthrough_columns(records), cleaned_fields), shipment_rules()
    )


def get_valid_shipments(records: DataFrame) -> DataFrame:
    """Return all valid records, cleaned and parsed, including duplicates."""
    return filter_valid_rows(classify_shipments(records))


def get_rejected_shipments(records: DataFrame) -> DataFrame:
    """Return rejected records with their rejection code and raw values, so they can be repaired."""
    with_original = records.withColumn("_original", struct(*SHIPMENT_FIELDS))
    rejected = rejected_rows(classify_shipments(with_original))
    return rejected.select(*_passthrough_columns(records), "_original.*", REASON_COLUMN)


def last_per_shipment(valid: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate shipments, keeping the record with the highest ``load_order``."""
    return keep_last(valid, [*within, "shipment_id"], "load_order")


def clean_shipments(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid record per ID; ``within`` adds key columns that identify a load.

    Validation runs before deduplication, so a later cancelled or invalid record does not
    retract an earlier valid one.
    """
    return last_per_shipment(get_valid_shipments(records), within)


def build_rejection_report(rejections: DataFrame) -> DataFrame:
    """Return stored rejections in source order, with descriptions for business rule violations."""
    templates = create_map(
        *(lit(text) for pair in REJECTION_DESCRIPTIONS.items() for text in pair)
    )
    description = printf(
        try_element_at(templates, REASON_COLUMN), "shipment_id", "shipping_cost"
    )
    columns = (
        "load_order",
        *SHIPMENT_FIELDS,
        REASON_COLUMN,
        description.alias("description"),
    )
    return rejections.orderBy("load_order").select(*columns)


def repair_formats(records: DataFrame) -> DataFrame:
    """Fix the two known format errors in raw values: slashes in dates and decimal commas."""
    return records.withColumns(
        {
            "shipment_date": translate("shipment_date", "/", "-"),
            "shipping_cost": translate("shipping_cost", ",", "."),
        }
    )


def _passthrough_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name not in SHIPMENT_FIELDS]
