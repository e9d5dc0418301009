"""Tests that approximate aggregates and samples stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from tallyhaul.ledgers.queries import approx_ledger_growth
from tallyhaul.quality.intake import sample_rejections
from tallyhaul.quality.queries import approx_heavy_customers, rejection_review_sample
from tallyhaul.reports.queries import approx_active_customers, approx_cost_quantiles
from tallyhaul.shipping.expected_sql import (
    SHIPMENT_COLUMNS,
    SHIPMENT_REJECTION_REPORT,
    enriched,
)
from tallyhaul.sources.tables import read_table
from tests.compare import Case, assert_rows, check_all_cases, run_sql


@pytest.fixture(scope="module")
def cases(cases, spark, data_root) -> list[Case]:
    """Add the largest sample tables, since sketches are exact on small inputs."""
    return [*cases, Case("large sample tables", spark, f"{data_root}/sf0.1")]


def test_approx_active_customers_within_error_bounds(cases):
    def check(spark, data_dir):
        _, exact_rows = run_sql(
            f"""SELECT tier, period, count(*), count(DISTINCT customer_id)
                FROM (SELECT *, unnest([year_month, year_month[:4], 'all']) AS period
                      FROM ({enriched()}))
                GROUP BY ALL""",
            data_dir,
        )
        expected = [
            (*row, pytest.approx(n, rel=0.05, abs=2)) for *row, n in sorted(exact_rows)
        ]
        assert (
            sorted(map(tuple, approx_active_customers(spark, data_dir).collect()))
            == expected
        )

    check_all_cases(cases, check)


def test_approx_cost_quantiles_within_error_bounds(cases):
    def check(spark, data_dir):
        sql = f"SELECT tier, year_month, list(shipping_cost) FROM ({enriched()}) GROUP BY ALL"
        groups = {
            (tier, month): sorted(costs)
            for tier, month, costs in run_sql(sql, data_dir)[1]
        }
        actual = approx_cost_quantiles(spark, data_dir).collect()
        expected_keys = [
            (*group, percentile) for group in groups for percentile in (50, 90, 99)
        ]
        assert sorted(row[:3] for row in actual) == sorted(expected_keys)
        for tier, month, percentile, count, estimate in actual:
            costs, target_rank, tolerance = (
                groups[tier, month],
                count * percentile / 100,
                0.005 * count + 1,
            )
            assert count == len(costs) and estimate in costs
            assert bisect_left(costs, estimate) + 1 <= target_rank + tolerance
            assert bisect_right(costs, estimate) >= target_rank - tolerance

    check_all_cases(cases, check)


def test_approx_heavy_customers_within_error_bounds(cases):
    def check(spark, data_dir):
        sql = """SELECT trim(customer_id, ' ') AS id, count(*) FROM shipment_feed
                 WHERE id <> '' GROUP BY id"""
        exact_counts = dict(run_sql(sql, data_dir)[1])
        total = sum(exact_counts.values())
        actual = approx_heavy_customers(spark, data_dir).collect()
        heavy_hitters = {
            customer
            for customer, count in exact_counts.items()
            if count >= 0.005 * total
        }
        assert heavy_hitters <= {row.customer_id for row in actual}
        for customer, estimate, reported_total in actual:
            assert reported_total == total and exact_counts[customer] >= 0.0025 * total
            assert abs(estimate - exact_counts[customer]) <= 0.001 * total

    check_all_cases(cases, check)


@pytest.mark.parametrize("runs_per_task", [3, 1_000])
def test_approx_ledger_growth_within_error_bounds(cases, monkeypatch, runs_per_task):
    monkeypatch.setattr("tallyhaul.ledgers.runs._SKETCHES_PER_TASK", runs_per_task)

    def check(spark, data_dir):
        sql = f"""SELECT run_id, list([{SHIPMENT_COLUMNS}]) FROM shipment_ledger
                  GROUP BY run_id ORDER BY max(loaded_at), run_id"""
        expected, cumulative_records = {}, []
        for run_id, records in run_sql(sql, data_dir)[1]:
            cumulative_records += records
            distinct_counts = [
                len(set(map(tuple, rows))) for rows in (records, cumulative_records)
            ]
            approx_counts = [
                pytest.approx(count, rel=0.03, abs=2) for count in distinct_counts
            ]
            expected[run_id] = len(records), len(cumulative_records), *approx_counts
        actual = approx_ledger_growth(spark, data_dir).collect()
        assert {row.run_id: row[1:] for row in actual} == expected

    check_all_cases(cases, check)


def test_rejection_sample_is_uniform_per_reason_and_deterministic(cases):
    def check(spark, data_dir):
        rejections = [
            row[:-1] for row in run_sql(SHIPMENT_REJECTION_REPORT, data_dir)[1]
        ]
        sample = rejection_review_sample(spark, data_dir).collect()
        for reason in {row[-1] for row in rejections}:
            population = [row for row in rejections if row[-1] == reason]
            sampled_rows = [
                row for row in sample if row.rejection_reason_code == reason
            ]
            ranks = {population.index(row[:-1]) + 1 for row in sampled_rows}
            assert len(ranks) == len(sampled_rows) == min(100, len(population))
            assert {row.population for row in sampled_rows} == {len(population)}
            assert (
                len(population) <= 100 or 0.35 <= mean(ranks) / len(population) <= 0.65
            )
        repartitioned_df = read_table(spark, data_dir, "shipment_feed").repartition(
            3, "status"
        )
        assert_rows(sample_rejections(repartitioned_df), sample)

    check_all_cases(cases, check)
