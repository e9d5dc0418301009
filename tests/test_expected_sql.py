"""Tests that every query with an exact expected result matches its DuckDB reference SQL."""

from __future__ import annotations

from importlib import import_module
from operator import itemgetter

import pytest

from tallyhaul.named_queries import QUERIES
from tallyhaul.operators.checks import CheckFailed
from tests.compare import assert_matches_sql, check_all_cases

FAILS_ON_EMPTY_INPUT = {"full_refresh", "enrich_shipments", "merge_refresh"}


def expected_sql(name: str) -> str | None:
    """Return the query's reference SQL from its sibling ``expected_sql`` module, if defined."""
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.expected_sql"), name.upper(), None)


@pytest.mark.parametrize("name", list(filter(expected_sql, QUERIES)))
def test_query_matches_reference_sql(name, cases, empty_dir):
    def check(spark, data_dir):
        if data_dir == empty_dir and name in FAILS_ON_EMPTY_INPUT:
            with pytest.raises(CheckFailed):
                QUERIES[name](spark, data_dir)
        else:
            assert_matches_sql(
                QUERIES[name](spark, data_dir), expected_sql(name), data_dir
            )

    check_all_cases(cases, check)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("publish_spend", ["year_month", "tier"]),
        ("shipment_rejection_report", ["load_order"]),
        ("tier_rejection_report", ["source_row_number"]),
        ("run_audit", ["run_id", "stage_name"]),
    ],
)
def test_user_facing_reports_are_sorted(spark, awkward_dir, name, order):
    rows = QUERIES[name](spark, awkward_dir).collect()
    assert rows and rows == sorted(rows, key=itemgetter(*order))
