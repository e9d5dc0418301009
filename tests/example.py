"""A small synthetic shipment feed and tier history, with a hand-computed expected report."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhaul import schemas
from tests.awkward import frame

NOON = datetime(2024, 7, 1, 12)

SHIPMENTS = [
    ("P1", "ada", "10.00", "2024-04-30", "delivered"),  # The day before the upgrade.
    ("P2", "ada", "20.50", "2024-05-01", "delivered"),  # The day of the upgrade.
    ("P3", "ben", "99.00", "2024-04-02", "in_transit"),  # Corrected below.
    ("P4", "ben", "-1.00", "2024-05-03", "delivered"),
    ("P5", "cy", "7.25", "2024-05-04", None),  # Customer has no tier history.
    ("P3", "ben", "9.90", "2024-05-02", "delivered"),
    ("P6", "ben", "0", "2024-02-29", "returned"),  # Predates the customer's first tier.
    (
        "P2",
        "ada",
        "20.50",
        "2024-05-01",
        "Cancelled",
    ),  # Does not retract the earlier record.
    ("P7", " ada ", "4.5", "2024-05-31", "pending"),
]

TIER_HEADER = "customer_id,customer_name,tier,tier_updated_date\n"
TIER_CSV = f"""{TIER_HEADER}ada,"Ada, Ltd",Silver,2024-01-01
ben,Ben & Co,Bronze,2024-03-01
ada,,Gold,2024-05-01
"""
BAD_TIER_CSV = f"{TIER_HEADER}cy,Cy,Gold,2024-01-01\ncy,Cy,Iron,2024-02-01\n"

REPORT = [
    ("Unknown", "2024-02", Decimal("0.00"), 1),
    ("Silver", "2024-04", Decimal("10.00"), 1),
    ("Bronze", "2024-05", Decimal("9.90"), 1),
    ("Gold", "2024-05", Decimal("25.00"), 2),
    ("Unknown", "2024-05", Decimal("7.25"), 1),
]


def body(shipments: Iterable[tuple]) -> str:
    """Serialize shipments as the JSON body of one response page."""
    return json.dumps(
        {"data": [dict(zip(schemas.SHIPMENT_FIELDS, row)) for row in shipments]}
    )


def responses(spark: SparkSession, *bodies: str) -> DataFrame:
    """Create a DataFrame with one successful feed response per body."""
    rows = ((page, 1, NOON, 200, None, text) for page, text in enumerate(bodies))
    return frame(spark, rows, schemas.FEED_RESPONSES)


def tier_files(spark: SparkSession, *contents: str) -> DataFrame:
    """Create a DataFrame with one tier file per CSV string."""
    rows = (
        (file_id, f"{file_id}.csv", NOON, text) for file_id, text in enumerate(contents)
    )
    return frame(spark, rows, schemas.TIER_FILES)


def make_raw_shipments(spark: SparkSession, shipments: Iterable[tuple]) -> DataFrame:
    """Create raw shipment feed records, numbered in input order."""
    rows = ((position, *row, NOON) for position, row in enumerate(shipments, 1))
    return frame(spark, rows, schemas.SHIPMENT_FEED)


def tier_feed(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create tier feed records, numbered from 2 because row 1 of an export is the header."""
    return frame(
        spark,
        ((row_number, *fields) for row_number, fields in enumerate(records, 2)),
        schemas.TIER_FEED,
    )
