"""Tests that merges and incremental loads are idempotent and equivalent to a full load."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from tallyhaul import schemas
from tallyhaul.operators.checks import CheckFailed
from tallyhaul.plans import merges
from tallyhaul.plans.incremental import (
    IncrementalRunResult,
    IncrementalExtract,
    MonthlySpend,
)
from tallyhaul.plans.report_stages import publish_spend
from tallyhaul.plans.warehouse import Run, Warehouse
from tallyhaul.shipping.shipments import clean_shipments
from tests import example
from tests.awkward import frame
from tests.compare import assert_rows, count_scanned_rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def record(shipment_id: str, cost: str, shipment_date: str = "2024-01-01") -> tuple:
    return shipment_id, "ada", cost, shipment_date, None


def test_upsert_shipments_is_idempotent(spark, warehouse):
    for _ in range(2):
        merges.upsert_shipments(
            Run(warehouse), example.make_raw_shipments(spark, example.SHIPMENTS)
        )
    first_df, second_df = (
        warehouse.shipments.read(version).drop("run_id") for version in (1, 2)
    )
    assert_rows(
        second_df, first_df.replace("inserted", "unchanged", "action").collect()
    )
    assert_rows(
        warehouse.audit.stage_runs().select(*schemas.ROW_COUNT_FIELDS), [(9, 6, 2)] * 2
    )


def test_upsert_exceeding_max_length_is_not_published(spark, warehouse):
    with pytest.raises(CheckFailed, match="width"):
        merges.upsert_shipments(
            Run(warehouse), example.make_raw_shipments(spark, [record("P" * 51, "1")])
        )
    assert warehouse.shipments.version().number == 0


def test_backdated_tier_row_splits_effective_interval(spark, warehouse):
    existing = [("ada", "", "Bronze", "2024-01-01"), ("ada", "", "Gold", "2024-03-01")]
    for records in (existing, [("ada", "", "Silver", "2024-02-01"), existing[1]]):
        merges.merge_tier_history(Run(warehouse), example.tier_feed(spark, records))
    assert_rows(
        warehouse.tiers.read().select("tier", "effective_to", "action"),
        [
            ("Bronze", date(2024, 2, 1), "unchanged"),
            ("Silver", date(2024, 3, 1), "inserted"),
            ("Gold", None, "unchanged"),
        ],
    )


def test_tier_merge_quarantines_rejected_records(spark, warehouse):
    records = [("ada", "", tier, "2024-01-01") for tier in ("Iron", "Gold", "Silver")]
    merges.merge_tier_history(
        Run(warehouse, "patch"), example.tier_feed(spark, records)
    )
    assert_rows(warehouse.tiers.read().select("tier"), [("Gold",)])
    assert warehouse.tier_merges.read_run("patch").count() == 3
    assert_rows(
        warehouse.tier_rejections.read_run("patch").select(
            "source_row_number", "error_message"
        ),
        [
            (2, "Row 2: invalid tier value 'Iron'"),
            (4, "Duplicate same-day history rows for customer_id 'ada' on 2024-01-01"),
        ],
    )


def test_publish_spend_rejects_stale_enrichment(spark, warehouse):
    run = Run(warehouse)
    tiers_df = example.tier_feed(spark, [("ada", "", "Gold", "2024-01-01")])
    merges.merge_refresh(
        run, example.make_raw_shipments(spark, [record("P1", "1")]), tiers_df
    )
    merges.upsert_shipments(run, example.make_raw_shipments(spark, [record("P2", "2")]))
    with pytest.raises(CheckFailed, match="changed since they were enriched"):
        publish_spend(run)


def test_incremental_run_scans_source_once_and_prunes_old_partitions(spark, tmp_path):
    def append_partition(day_offset: int) -> DataFrame:
        loaded_at = example.NOON + timedelta(days=day_offset)
        batch_df = frame(
            spark, [(0, *record("P1", "1"), loaded_at)] * 10, schemas.SHIPMENT_FEED
        )
        batch_df.write.parquet(f"{tmp_path}/source/arrived={loaded_at.date()}")
        return spark.read.schema(schemas.SHIPMENT_FEED).parquet(f"{tmp_path}/source")

    extract = IncrementalExtract(spark, str(tmp_path))
    rows_scanned = spark.sparkContext.accumulator(0)
    extract.run(count_scanned_rows(append_partition(0), rows_scanned))
    assert rows_scanned.value == 10
    # Write a corrupt old partition so that any attempt to read it fails.
    (tmp_path / "source/arrived=2020-01-01").mkdir()
    (tmp_path / "source/arrived=2020-01-01/old.parquet").write_text("not Parquet")
    assert extract.run(append_partition(1), arrival_date="arrived").rows_read == 10


def test_recovered_records_replace_only_older_data(spark, warehouse):
    first_run = Run(warehouse)
    second_run = Run(warehouse)
    merges.upsert_shipments(
        first_run,
        example.make_raw_shipments(spark, [record("P0", "1"), record("P1", "1")]),
    )
    batch = [
        record("P1", "2,5"),
        record("P2", "3,5"),
        record("P2", "4"),
        record("P3", "5,5"),
    ]
    merges.upsert_shipments(second_run, example.make_raw_shipments(spark, batch))
    with pytest.raises(ValueError, match="not published by run"):
        merges.reprocess_rejections(first_run)
    recovered_df = merges.reprocess_rejections(second_run)
    assert_rows(
        recovered_df.select("shipment_id", "action"),
        [("P1", "replaced"), ("P3", "inserted")],
    )
    costs_df = warehouse.shipments.read().select("shipment_id", "shipping_cost")
    assert_rows(costs_df, [("P0", 1), ("P1", 2.5), ("P2", 4), ("P3", 5.5)])
    quarantined_df = warehouse.shipment_rejections.read().select("shipping_cost")
    assert_rows(quarantined_df, [("2,5",), ("3,5",), ("5,5",)])


def test_failed_incremental_run_is_safe_to_retry(spark, tmp_path):
    extract = IncrementalExtract(spark, str(tmp_path))
    next_day = example.NOON + timedelta(days=1)
    initial_rows = [(5, *record("P1", "5"), example.NOON)]
    new_rows = [(1, *record("P1", "1"), next_day), (6, *record("P2", "x"), next_day)]
    new_rows.append((7, *record("P3", "7"), next_day))
    source_df = frame(spark, initial_rows + new_rows, schemas.SHIPMENT_FEED)
    extract.run(frame(spark, initial_rows, schemas.SHIPMENT_FEED))
    with patch.object(extract.shipments, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        extract.run(source_df)
    assert extract.run(source_df) == IncrementalRunResult(3, 1, next_day.isoformat())
    assert extract.run(source_df) == IncrementalRunResult(0, 0, next_day.isoformat())
    expected_runs = [
        (1, 1, 0, example.NOON, 1, 5),
        (2, 3, 1, next_day, 2, 12),
        (3, 0, 0, next_day, 2, 12),
    ]
    assert_rows(extract.history([1, 2, 3]), expected_runs)
    costs_df = extract.shipments.read().select("shipment_id", "shipping_cost")
    assert_rows(costs_df, [("P1", 5), ("P3", 7)])
    assert_rows(extract.rejections.read().select("run_id", "load_order"), [("2", 6)])


def test_refresh_report_rewrites_only_affected_months(spark, tmp_path):
    store = MonthlySpend(spark, str(tmp_path))
    history_df = frame(spark, [], schemas.STAGED_TIERS)
    unchanged = record("P1", "1", "2024-01-31")
    store.reload(
        clean_shipments(
            example.make_raw_shipments(
                spark, [unchanged, record("P2", "2", "2024-02-01")]
            )
        )
    )
    store.rebuild_report(history_df)
    correction_df = example.make_raw_shipments(
        spark, [unchanged, record("P2", "3", "2024-03-01")]
    )
    store.merge(correction_df)
    assert store.refresh_report(history_df) == {"2024-02", "2024-03"}
    assert store.report.months_changed_since(1) == {"2024-02", "2024-03"}
    expected = [
        ("Unknown", "2024-01", Decimal(1), 1),
        ("Unknown", "2024-03", Decimal(3), 1),
    ]
    assert_rows(store.report.read(), expected)
    store.merge(correction_df)
    assert store.refresh_report(history_df) == set()
