"""Tests for the shipping business rules, using small synthetic datasets with known results."""

from __future__ import annotations

from tallyhaul.operators.rules import MESSAGE_COLUMN, REASON_COLUMN
from tallyhaul.shipping.shipments import (
    classify_shipments,
    clean_shipments,
    get_rejected_shipments,
)
from tallyhaul.shipping.spend import enrich, report_of_enriched, spend_report
from tallyhaul.shipping.tiers import classify_tiers, validate_files, tier_history
from tests import example
from tests.compare import assert_rows

TIER_RECORDS = [
    ("ada", "Ada, Ltd", "Silver", "2024-01-01"),
    ("ben", "Ben & Co", "Bronze", "2024-03-01"),
    ("ada", None, "Gold", "2024-05-01"),
]


def test_shipment_rules_apply_in_order(spark):
    records_by_reason = {
        "MISSING_SHIPMENT_ID": (" ", None, "1.005", "2024-02-30", "cancelled"),
        "INVALID_SHIPMENT_DATE": ("P1", None, "1.005", "2024-02-30", "cancelled"),
        "INVALID_SHIPPING_COST": ("P1", None, "1.005", "2024-02-29", "cancelled"),
        "NEGATIVE_SHIPPING_COST": ("P1", None, "-0.01", "2024-02-29", "cancelled"),
        "MISSING_CUSTOMER_ID": ("P1", "", "-0.00", "2024-02-29", "cancelled"),
        "CANCELLED_SHIPMENT": ("P1", "ada", "-0.00", "2024-02-29", " CANCELLED "),
        None: ("P1", "ada", "-0.00", "2024-02-29", "canceled"),
    }
    classified = classify_shipments(
        example.make_raw_shipments(spark, records_by_reason.values())
    )
    assert_rows(
        classified.select("load_order", REASON_COLUMN), enumerate(records_by_reason, 1)
    )


def test_rejected_shipments_preserve_raw_values(spark):
    record = (" P1 ", "", " 7,5", "2024-01-01 ", None)
    rejected = get_rejected_shipments(example.make_raw_shipments(spark, [record])).drop(
        "load_order", "loaded_at"
    )
    assert_rows(rejected, [(*record, "INVALID_SHIPPING_COST")])


def test_tier_rules_apply_in_order_with_error_messages(spark):
    messages = {
        ("\t", "Ada", None, None): "Row 2: missing customer_id",
        ("ada", "Ada", None, None): "Row 3: invalid tier value ''",
        ("ada", "Ada", "gold", "2024-01-01"): "Row 4: invalid tier value 'gold'",
        ("ada", "Ada", "Gold", " "): "Row 5: missing tier_updated_date",
        (
            "ada",
            "Ada",
            "Gold",
            " 2024-1-1",
        ): "Row 6: invalid tier_updated_date '2024-1-1'",
        ("ada", "Ada", "Gold", "2024-01-01"): None,
        ("ada\n", "Ada", "Gold", "2024-01-01"): (
            "Duplicate same-day history rows for customer_id 'ada' on 2024-01-01"
        ),
    }
    classified = classify_tiers(example.tier_feed(spark, messages))
    assert_rows(
        classified.select("source_row_number", MESSAGE_COLUMN),
        enumerate(messages.values(), 2),
    )


def test_tier_file_validation_is_all_or_nothing(spark):
    too_long = f"{example.TIER_HEADER}ada,{'n' * 201},Gold,2024-01-01"
    files = example.TIER_CSV, example.BAD_TIER_CSV, example.TIER_HEADER, too_long
    results = validate_files(example.tier_files(spark, *files))
    assert_rows(
        results.select("file_id", "outcome", "rows_read", "rows_written"),
        [
            (0, "accepted", 3, 3),
            (1, "rejected", 2, 0),
            (2, "empty", 0, 0),
            (3, "too_long", 1, 0),
        ],
    )


def test_enrich_uses_tier_and_name_as_of_shipment_date(spark):
    shipments = clean_shipments(example.make_raw_shipments(spark, example.SHIPMENTS))
    history = tier_history(example.tier_feed(spark, TIER_RECORDS))
    enriched = enrich(shipments, history)
    assert_rows(
        enriched.select("shipment_id", "customer_name", "tier"),
        [
            ("P1", "Ada, Ltd", "Silver"),
            ("P2", "Unknown", "Gold"),
            ("P3", "Ben & Co", "Bronze"),
            ("P5", "Unknown", "Unknown"),
            ("P6", "Unknown", "Unknown"),
            ("P7", "Unknown", "Gold"),
        ],
    )
    assert_rows(report_of_enriched(enriched), example.REPORT)
    assert_rows(spend_report(shipments, history), example.REPORT)
