"""Tests for reports, using small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhaul.named_queries import QUERIES
from tests import example
from tests.awkward import write_tables
from tests.compare import assert_rows
from tests.example import NOON


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(str(tmp_path), **tables)
    )


def record(
    shipment_id, cost, day="2024-01-15", status=None, customer="ada", at=NOON
) -> tuple:
    return shipment_id, customer, str(cost), day, status, at


def add_row_numbers(*rows: tuple, start: int = 1) -> list[tuple]:
    return [(number, *row) for number, row in enumerate(rows, start)]


def test_spend_as_known_forward_fills_totals_to_last_load_month(query):
    feed = add_row_numbers(
        record(
            "P2", 99, at=datetime(2024, 3, 1)
        ),  # Ignored: arrives late with a lower load_order.
        record("P1", 10, at=datetime(2024, 1, 31, 23)),
        record("P2", 5, at=datetime(2024, 1, 20)),
        record("P1", 12, "2024-02-01", at=datetime(2024, 3, 1)),
        record("P3", -1, at=datetime(2024, 4, 1)),
    )
    assert_rows(
        query("spend_as_known", shipment_feed=feed),
        [
            ("2024-01", "2024-01", 15, 15, 2),
            ("2024-01", "2024-02", 0, 15, 2),
            ("2024-01", "2024-03", -10, 5, 1),
            ("2024-01", "2024-04", 0, 5, 1),
            ("2024-02", "2024-03", 12, 12, 1),
            ("2024-02", "2024-04", 0, 12, 1),
        ],
    )


def test_overstated_spend_counts_only_cancellations_after_latest_valid_record(query):
    feed = add_row_numbers(
        record("P1", 10),
        record("P1", 11, status="Cancelled"),
        record("P2", 20, status="cancelled"),
        record("P2", 20),
        record("P3", 30),
        record(
            "P3", "x", status="cancelled"
        ),  # The invalid cost rule takes precedence.
    )
    tiers = [(2, "ada", None, "Gold", "2024-01-15")]
    overstated = query("overstated_spend", shipment_feed=feed, tier_feed=tiers)
    assert_rows(overstated, [("Gold", "2024-01", 10, 1)])


def test_near_duplicate_ids_differ_only_in_case_spaces_and_tabs(query):
    ids = ["P1", " P1 ", "p1", "P\t 1", "P-1", "P2"]
    feed = add_row_numbers(
        *(record(shipment_id, 2**n) for n, shipment_id in enumerate(ids))
    )
    assert_rows(
        query("lookalike_shipment_ids", shipment_feed=feed), [("P1", 3, "P\t 1", 14, 6)]
    )


def test_flags_dates_over_one_month_ahead_or_five_years_old(query):
    days = ["2024-08-01", "2024-08-02", "2019-07-01", "2019-06-30"]
    feed = add_row_numbers(*(record(day, 1, day) for day in days))
    flagged = query("implausible_shipment_dates", shipment_feed=feed).select(
        "shipment_id", "problem"
    )
    assert_rows(flagged, [("2024-08-02", "far_future"), ("2019-06-30", "far_past")])


def test_duplicate_tier_keys_count_only_valid_records(query):
    tiers = [
        ("ada", "Iron"),
        ("ada", "Silver"),
        (" ada", "Gold"),
        ("ben", "Gold"),
        ("ben", "Gold"),
    ]
    tiers += [("cy", "Gold"), ("cy", "gold")]
    feed = add_row_numbers(
        *((customer_id, None, tier, "2024-01-01") for customer_id, tier in tiers),
        start=2,
    )
    assert_rows(
        query("duplicate_tier_keys", tier_feed=feed).drop("tier_updated_date"),
        [("ada", 2, 3, 4, "Silver", True), ("ben", 2, 5, 6, "Gold", False)],
    )


def test_tier_rejections_are_listed_in_source_order_with_first_error(query):
    feed = [
        (9, "ada", None, "Gold", " 2024-01-01"),
        (7, " ", None, "Iron", None),
        (3, "ada", None, "Silver", "2024-01-01"),
        (2, "ada", None, "Gold", "2024-02-30"),
    ]
    report = query("tier_rejection_report", tier_feed=feed).collect()
    assert [row.error_message for row in report] == [
        "Row 2: invalid tier_updated_date '2024-02-30'",
        "Row 7: missing customer_id",
        "Duplicate same-day history rows for customer_id 'ada' on 2024-01-01",
    ]


def test_suspect_pages_have_exhausted_retries_or_count_mismatches(query):
    responses = [
        (1, 1, NOON, 200, None, '{"data": [{}], "count": 1}'),
        (2, 1, NOON, 200, None, '{"data": [{}]}'),
        (3, 1, NOON, None, "timed out", None),
        (3, 2, NOON, 200, None, '{"data": [{}], "count": 2}'),
        *((4, attempt, NOON, 500 + attempt, None, None) for attempt in (1, 2, 3)),
        (4, 4, NOON, 200, None, '{"data": []}'),
    ]
    assert_rows(
        query("suspect_pages", feed_responses=responses),
        [
            (3, "miscounted", 1, "declares 2 records but holds 1"),
            (4, "exhausted", 3, "HTTP status 503"),
        ],
    )


def test_rejected_file_is_matched_to_next_accepted_file_with_same_name(query):
    valid = example.TIER_CSV
    invalid = example.BAD_TIER_CSV
    deliveries = [
        ("b", valid),
        ("a", invalid),
        ("b", None),
        ("a", ""),
        ("a", valid),
        ("a", valid),
    ]
    files = [
        (n, name, NOON + timedelta(hours=n), csv)
        for n, (name, csv) in enumerate(deliveries)
    ]
    assert_rows(
        query("refused_file_followups", tier_files=files),
        [
            (1, "a", "rejected", "Row 3: invalid tier value 'Iron'", 4, 3.0),
            (2, "b", "empty", None, None, None),
            (3, "a", "empty", None, 4, 1.0),
        ],
    )


def test_ledger_runs_are_counted_by_audit_status(query):
    loads = [("a", 1), ("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5)]
    ledger = [
        (run_id, n, *record("P1", 1, at=datetime(2024, 1, day)))
        for n, (run_id, day) in enumerate(loads)
    ]
    statuses = {"a": "success", "b": "success", "c": "failed", "e": "running"}
    runs = [
        (run_id, "job", NOON, None, status, None) for run_id, status in statuses.items()
    ]
    assert_rows(
        query("ledger_runs_by_status", shipment_ledger=ledger, job_runs=runs),
        [("success", 2, 3, 4), ("failed", 1, 1, 1), ("unaudited", 1, 1, 1)],
    )


def test_each_report_change_is_attributed_to_one_cause(query):
    def make_ledger_rows(run_id: str, day: int, *rows: tuple) -> list[tuple]:
        return [
            (run_id, *row, datetime(2024, 3, day)) for row in add_row_numbers(*rows)
        ]

    ben_shipment = record("P5", 16, customer="ben")
    before = [
        record("P1", 1),
        record("P2", 2),
        record("P3", 4),
        record("P4", 8),
        ben_shipment,
    ]
    after = [
        record("P1", 1, "2024-01-16"),
        record("P2", 3),
        record("P3", 5, "2024-02-01"),
        ben_shipment,
    ]
    shipments = make_ledger_rows("old", 1, *(row[:-1] for row in before))
    shipments += make_ledger_rows("without tiers", 2, record("P9", 9)[:-1])
    shipments += make_ledger_rows(
        "new", 3, *(row[:-1] for row in [*after, record("P6", 32)])
    )
    ada_tier = "ada", None, "Gold", "2024-01-01"
    tiers = make_ledger_rows("old", 9, ada_tier) + make_ledger_rows(
        "new", 3, ada_tier, ("ben", None, "Silver", "2024-01-15")
    )
    assert_rows(
        query("report_change_causes", shipment_ledger=shipments, tier_ledger=tiers),
        [
            ("new", "Gold", "2024-01", "repriced", 1, 0),
            ("new", "Gold", "2024-01", "moved", -4, -1),
            ("new", "Gold", "2024-02", "moved", 5, 1),
            ("new", "Gold", "2024-01", "removed", -8, -1),
            ("new", "Unknown", "2024-01", "retiered", -16, -1),
            ("new", "Silver", "2024-01", "retiered", 16, 1),
            ("new", "Gold", "2024-01", "added", 32, 1),
        ],
    )


def test_lineage_traces_deduplicated_shipment_and_effective_tier_to_source(query):
    responses = [
        (4, 1, NOON, 500, None, example.body(example.SHIPMENTS)),
        (4, 2, NOON, 200, None, example.body(example.SHIPMENTS[1:5])),
        (
            9,
            1,
            NOON,
            200,
            None,
            example.body([example.SHIPMENTS[7], example.SHIPMENTS[5]]),
        ),
    ]
    redelivered_csv = f"{example.TIER_HEADER}ada,,Gold,2024-05-01"
    files = add_row_numbers(
        *(
            ("f", NOON, csv)
            for csv in (example.TIER_CSV, redelivered_csv, example.BAD_TIER_CSV)
        )
    )
    assert_rows(
        query("spend_lineage", feed_responses=responses, tier_files=files),
        [
            (
                "P2",
                Decimal("20.5"),
                "Gold",
                "2024-05",
                4,
                2,
                1,
                0,
                date(2024, 5, 1),
                2,
                2,
            ),
            (
                "P3",
                Decimal("9.9"),
                "Bronze",
                "2024-05",
                9,
                1,
                2,
                1,
                date(2024, 3, 1),
                1,
                3,
            ),
            ("P5", Decimal("7.25"), "Unknown", "2024-05", 4, 2, 4, 0, None, None, None),
        ],
    )
