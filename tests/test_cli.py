"""End-to-end CLI tests, from input files to console output and persisted tables."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyhaul.cli import main
from tallyhaul.named_queries import QUERIES
from tallyhaul.plans.views import VIEWS
from tallyhaul.plans.warehouse import Warehouse
from tallyhaul.shipping.expected_sql import (
    DEDUP_SHIPMENTS,
    SPEND_BY_TIER_MONTH,
    enriched,
    report,
)
from tallyhaul.shipping.shipments import clean_shipments
from tallyhaul.sources.tables import table_path
from tests import example
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture
def folder(spark, tmp_path) -> Path:
    (tmp_path / "page.json").write_text(example.body(example.SHIPMENTS))
    (tmp_path / "tiers.csv").write_text(example.TIER_CSV)
    (tmp_path / "bad.csv").write_text(example.BAD_TIER_CSV)
    return tmp_path


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


def test_refresh_prints_report_and_writes_queryable_tables(folder, capsys):
    warehouse_args = "--warehouse", folder / "warehouse"
    source_args = "--pages", folder / "page.json", "--tier-files", folder / "*.csv"
    assert run("refresh", *warehouse_args, *source_args) == 0
    assert "|Gold|2024-05|25.00|2|" in capsys.readouterr().out.replace(" ", "")
    assert (
        run(
            "sql", *warehouse_args, "SELECT sum(total_shipping_spend) FROM spend_report"
        )
        == 0
    )
    assert "52.15" in capsys.readouterr().out
    assert run("query", "unknown_tier_customers", *warehouse_args) == 0
    assert "|cy|not_listed|" in capsys.readouterr().out.replace(" ", "")


def test_stages_run_individually_with_shared_run_id(spark, folder):
    common_args = "--warehouse", folder / "warehouse", "--run-id", "nightly"
    assert (
        run(
            "ingest-shipments",
            *common_args,
            "--service",
            (folder / "page.json").as_uri(),
        )
        == 0
    )
    assert run("ingest-tiers", *common_args, "--tier-export", folder / "bad.csv") == 1
    assert run("ingest-tiers", *common_args, "--tier-export", folder / "tiers.csv") == 0
    assert run("enrich", *common_args) == run("publish", *common_args) == 0
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    assert_rows(warehouse.report.read().drop("calculated_at"), example.REPORT)
    assert_rows(
        warehouse.audit.job_runs().select("run_id", "status"), [("nightly", "success")]
    )
    assert_rows(warehouse.tier_rejections.read(), [])


def test_merge_repairs_records_and_appears_in_status(spark, folder):
    common_args = "--warehouse", folder / "warehouse", "--run-id", "patch"
    repairable_row = "P8", "ada", "1,5", "2024/05/02", None
    example.make_raw_shipments(
        spark, [*example.SHIPMENTS, repairable_row]
    ).write.parquet(str(folder / "records"))
    source_args = (
        "--shipment-records",
        folder / "records",
        "--tier-export",
        folder / "tiers.csv",
    )
    assert run("merge", *common_args, *source_args, "--mend") == 0
    run("status", *common_args, "--output", folder / "status")
    assert_rows(
        spark.read.parquet(str(folder / "status")),
        [
            ("extract_shipments", 1, 0, 7, Decimal("53.65")),
            ("extract_customer_tiers", 1, 0, 3, None),
            ("transform_data", 1, 0, 7, Decimal("53.65")),
            ("load_analytics", 1, 0, 5, Decimal("53.65")),
        ],
    )


def test_publish_after_merge_preserves_merged_records(spark, folder):
    warehouse_args = ("--warehouse", folder / "tables")
    warehouse = Warehouse(spark, f"{folder}/tables")
    new_rows = [
        ("P8", "ada", "500", "2024-05-02", None),
        ("P9", "ada", "-1", "2024-05-02", None),
    ]
    example.make_raw_shipments(spark, new_rows).write.parquet(str(folder / "records"))
    merge_args = (
        "merge",
        *warehouse_args,
        "--shipment-records",
        folder / "records",
        "--run-id",
        "patch",
    )
    assert run(*merge_args) == 1 and warehouse.report.version().number == 0
    source_args = "--pages", folder / "page.json", "--tier-export", folder / "tiers.csv"
    assert (
        run("refresh", *warehouse_args, *source_args)
        == run(*merge_args)
        == run("publish", *warehouse_args)
        == 0
    )
    assert_rows(
        warehouse.report.read().groupBy().sum("total_shipping_spend"),
        [(Decimal("552.15"),)],
    )
    merged_df = warehouse.shipment_merges.read().select("run_id", "shipment_id")
    assert_rows(merged_df, [("patch", "P8"), ("patch", "P9")])
    assert (
        VIEWS["shipment_feed"](warehouse).count()
        == warehouse.raw_shipments.read().count()
        == 9
    )


def test_unused_lists_only_superseded_directories(spark, folder, capsys):
    warehouse = Warehouse(spark, str(folder))
    raw_df = example.make_raw_shipments(spark, example.SHIPMENTS)
    loads = [
        warehouse.raw_shipments.record(run_id, raw_df) for run_id in ("a", "a", "b")
    ]
    versions = [warehouse.shipments.replace(clean_shipments(raw_df)) for _ in range(2)]
    run("unused", "--warehouse", folder, "--keep", 1)
    assert capsys.readouterr().out.splitlines() == [
        *loads[0].folders,
        *versions[0].folders,
    ]


def test_missing_source_is_recorded_as_failed_run(spark, folder):
    with pytest.raises(AnalysisException):
        run(
            "ingest-tiers", "--warehouse", folder, "--tier-files", folder / "absent.csv"
        )
    assert_rows(
        Warehouse(spark, str(folder)).audit.job_runs().select("status"), [("failed",)]
    )


def test_queries_are_listed_and_run_by_name(spark, folder, awkward_dir, capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    run(
        "query", "dedup_shipments", "--data", awkward_dir, "--output", folder / "result"
    )
    assert_matches_sql(
        spark.read.parquet(str(folder / "result")), DEDUP_SHIPMENTS, awkward_dir
    )


def test_incremental_jobs_match_full_load(spark, folder, awkward_dir):
    shipment_args = "--shipment-records", table_path(awkward_dir, "shipment_feed")
    run(
        "extract-new",
        *shipment_args,
        "--state",
        folder / "a",
        "--output",
        folder / "clean",
    )
    clean_df = spark.read.parquet(str(folder / "clean")).drop("load_order")
    assert_matches_sql(clean_df, DEDUP_SHIPMENTS, awkward_dir)
    tier_args = "--tier-history", table_path(awkward_dir, "staged_tiers")
    run(
        "merge-months",
        *shipment_args,
        *tier_args,
        "--state",
        folder / "b",
        "--output",
        folder / "spend",
    )
    spend_df = spark.read.parquet(str(folder / "spend"))
    assert_matches_sql(spend_df, report(enriched(DEDUP_SHIPMENTS)), awkward_dir)


def test_streaming_jobs_process_backlog_and_write_results(spark, folder, awkward_dir):
    landing_args = "--landing", f"{awkward_dir}/shipment_feed*"
    run(
        "stream",
        "shipments",
        *landing_args,
        "--state",
        folder / "a",
        "--output",
        folder / "clean",
    )
    clean_df = spark.read.parquet(str(folder / "clean")).drop("load_order")
    assert_matches_sql(clean_df, DEDUP_SHIPMENTS, awkward_dir)
    tier_args = "--tier-landing", f"{awkward_dir}/tier_feed*"
    run(
        "stream-spend",
        *landing_args,
        *tier_args,
        "--state",
        folder / "b",
        "--output",
        folder / "spend",
    )
    assert_matches_sql(
        spark.read.parquet(str(folder / "spend")), SPEND_BY_TIER_MONTH, awkward_dir
    )
