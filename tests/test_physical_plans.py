"""Tests for physical plan properties that results on small datasets would not reveal."""

from __future__ import annotations

import pytest

from tallyhaul.named_queries import QUERIES
from tallyhaul.storage import scratch


@pytest.fixture
def plan_of(strained, awkward_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](strained, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_spend_report_uses_map_side_reduction_and_no_joins(plan_of):
    plan = plan_of("spend_by_tier_month")
    assert plan.count("row_number(), 1, Partial") == 2
    assert plan.count("partial_sum(shipping_cost") == 1
    assert "Join" not in plan and "Python" not in plan and "SinglePartition" not in plan


def test_spend_report_prunes_unused_columns(plan_of):
    plan = plan_of("spend_by_tier_month")
    assert "loaded_at" not in plan and "customer_name" not in plan


def test_response_bodies_are_parsed_once_and_never_shuffled(
    strained, awkward_dir, capsys, monkeypatch
):
    def capture_plan_and_write(df, *args):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return write_measured(df, *args)

    plans, write_measured = [], scratch.write_measured
    monkeypatch.setattr(scratch, "write_measured", capture_plan_and_write)
    QUERIES["parse_feed_pages"](strained, awkward_dir).explain("formatted")
    (parse_plan,) = [
        plan for plan in (*plans, capsys.readouterr().out) if "body#" in plan
    ]
    assert parse_plan.count("parseJson") == 1 and "Exchange" not in parse_plan


def test_date_range_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(shipment_date,2024-02-01)" in plan_of("feed_date_range")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("classify_shipments", 0), ("dedup_shipments", 1), ("trailing_customer_spend", 2)],
)
def test_no_unnecessary_shuffles(plan_of, name, shuffles):
    assert plan_of(name).count("hashpartitioning") == shuffles


@pytest.mark.parametrize(
    "name", ["rejection_recovery", "failure_streaks", "volume_drop_gate"]
)
def test_hot_key_windows_are_partitioned_into_blocks(plan_of, name):
    plan = plan_of(name)
    assert any(
        "hashpartitioning" in line and "_block" in line for line in plan.splitlines()
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan
