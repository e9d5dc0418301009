"""Tests for the daily refresh: published tables, audit records and state preserved on failure."""

from __future__ import annotations

import shutil
from functools import partial
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PythonException

from tallyhaul.audit.names import (
    EXTRACT_SHIPMENTS,
    EXTRACT_TIERS,
    LOAD_ANALYTICS,
    TRANSFORM,
)
from tallyhaul.named_queries import QUERIES
from tallyhaul.operators.checks import CheckFailed
from tallyhaul.plans import queries, report_stages, shipment_stage, tier_stage
from tallyhaul.plans.expected_sql import REFRESH_COUNTS
from tallyhaul.plans.refresh import full_refresh, refresh
from tallyhaul.plans.views import VIEWS, create_views
from tallyhaul.plans.warehouse import Run, RunSettings, Warehouse
from tallyhaul.schemas import ROW_COUNT_FIELDS
from tallyhaul.shipping.shipments import clean_shipments
from tallyhaul.sources.service import HttpService, RetryPolicy
from tallyhaul.sources.tables import CATALOG_PREFIX, WAREHOUSE_PREFIX
from tests import example
from tests.awkward import write_tables
from tests.compare import assert_matches_sql, assert_rows, check_all_cases

STRICT = RunSettings(strict=True)
NO_DELAY_SETTINGS = RunSettings(retry=RetryPolicy(delay_seconds=0))


@pytest.fixture(scope="module")
def refreshed_root(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("warehouse"))
    pages = (
        example.body(example.SHIPMENTS[:5]),
        "<html>",
        example.body(example.SHIPMENTS[5:]),
    )
    files_df = example.tier_files(spark, example.TIER_CSV, example.BAD_TIER_CSV)
    full_refresh(example.responses(spark, *pages), files_df, root, "first")
    return root


@pytest.fixture
def warehouse(spark, refreshed_root, tmp_path) -> Warehouse:
    """Return an isolated copy of the warehouse after one successful run."""
    return Warehouse(
        spark, str(shutil.copytree(refreshed_root, tmp_path / "warehouse"))
    )


def run_status(run: Run) -> tuple:
    return tuple(
        run.warehouse.audit.job_runs(run.id).select("status", "error_message").first()
    )


def test_refresh_publishes_report_and_audits_row_counts(warehouse):
    assert_rows(warehouse.report.read().dropna().drop("calculated_at"), example.REPORT)
    assert_rows(
        warehouse.audit.stage_runs().select(
            "stage_name", "status", *ROW_COUNT_FIELDS, "retry_count"
        ),
        [
            (EXTRACT_SHIPMENTS, "success", 9, 6, 2, 1),
            (EXTRACT_TIERS, "success", 5, 3, 1, 0),
            (TRANSFORM, "success", 6, 6, 0, 0),
            (LOAD_ANALYTICS, "success", 6, 5, 0, 0),
        ],
    )
    assert run_status(Run(warehouse, "first")) == ("success", None)


def test_audit_views_report_rejected_inputs(spark, warehouse):
    create_views(warehouse)
    expected_by_sql = {
        "SELECT run_id, count(*) FROM shipment_ledger GROUP BY 1": [("first", 9)],
        "SELECT load_order FROM shipment_rejections": [(4,), (8,)],
        "SELECT page_no, last_failure FROM page_outcomes WHERE NOT fetched": [
            (1, "bad_json")
        ],
        "SELECT file_name FROM file_verdicts WHERE outcome = 'rejected'": [("1.csv",)],
        "SELECT error_message FROM tier_rejections": [
            ("Row 3: invalid tier value 'Iron'",)
        ],
    }
    for sql, expected in expected_by_sql.items():
        assert_rows(spark.sql(sql), expected)


def test_named_queries_match_published_tables(spark, warehouse):
    override_csv = (
        f"{example.TIER_HEADER}ben,,Gold,2024-01-01\nada,,Platinum,2024-01-01"
    )
    responses_df = example.responses(spark, example.body(example.SHIPMENTS[:3]))
    files_df = example.tier_files(
        spark, example.TIER_CSV, override_csv, example.BAD_TIER_CSV
    )
    second_report = refresh(
        Run(warehouse, "second"),
        partial(shipment_stage.ingest_shipment_pages, responses=responses_df),
        partial(tier_stage.ingest_tier_files, files=files_df),
    ).collect()
    create_views(warehouse)

    def run_query(name):
        return QUERIES[name](spark, CATALOG_PREFIX)

    published_rows = [("first", *row) for row in example.REPORT] + [
        ("second", *row) for row in second_report
    ]
    assert_rows(
        run_query("replay_run_reports").drop("tier_gate_passed"), published_rows
    )
    assert_rows(run_query("spend_by_tier_month"), second_report)
    assert_rows(run_query("enrich_shipments"), warehouse.enriched.read().collect())
    assert_rows(
        run_query("volume_drop_gate").filter("halt").select("run_id"), [("second",)]
    )
    assert_rows(run_query("run_consistency_check"), [])


def test_failed_run_resumes_and_skips_completed_stages(spark, warehouse):
    run = Run(warehouse, "second")
    records_df = example.make_raw_shipments(spark, example.SHIPMENTS[:1])
    files_df = example.tier_files(spark, example.TIER_CSV)
    extracts = (
        partial(shipment_stage.ingest_shipment_records, records=records_df),
        partial(tier_stage.ingest_tier_files, files=files_df),
    )
    with patch.object(warehouse.report, "publish", side_effect=OSError("disk gone")):
        with pytest.raises(OSError):
            refresh(run, *extracts)
    assert run_status(run) == ("failed", "disk gone")
    assert_rows(warehouse.report.read().drop("calculated_at"), example.REPORT)
    started_at = warehouse.audit.job_runs(run.id).first().started_at

    mock_extract = Mock()
    assert_rows(refresh(run, mock_extract, mock_extract), [example.REPORT[1]])
    mock_extract.assert_not_called()
    assert run_status(run) == ("success", None)
    assert warehouse.audit.job_runs(run.id).first().started_at == started_at
    assert warehouse.audit.stage_runs(run.id).count() == 5
    raw_counts_df = warehouse.raw_shipments.read().groupBy("run_id").count()
    assert_rows(raw_counts_df, [("first", 9), ("second", 1)])


@pytest.mark.parametrize(
    ("shipments", "settings", "message"),
    [
        ([example.SHIPMENTS[3]], RunSettings(), "No valid shipments remain"),
        ([("P" * 51, *example.SHIPMENTS[0][1:])], RunSettings(), "width"),
        (example.SHIPMENTS[:3], RunSettings(halt_on_volume_drop=True), "volume_drop"),
    ],
)
def test_rejected_shipment_batch_preserves_snapshot(
    spark, warehouse, shipments, settings, message
):
    run = Run(warehouse, settings=settings)
    with pytest.raises(CheckFailed, match=message):
        shipment_stage.ingest_shipment_records(
            run, example.make_raw_shipments(spark, shipments)
        )
    assert warehouse.shipments.version().notes["run_id"] == "first"
    assert warehouse.raw_shipments.read_run(run.id).count() == len(shipments)
    audit_df = warehouse.audit.stage_runs(run.id).select(
        "status", "rows_read", "rows_written"
    )
    assert_rows(audit_df, [("failed", len(shipments), 0)])


def test_volume_drop_within_threshold_passes(spark, warehouse):
    run = Run(warehouse, settings=RunSettings(halt_on_volume_drop=True))
    shipment_stage.ingest_shipment_records(
        run, example.make_raw_shipments(spark, example.SHIPMENTS[:5])
    )
    assert warehouse.shipments.read().count() == 4


def test_run_fails_when_service_retries_are_exhausted(spark, warehouse):
    def transport(url, timeout_seconds):
        raise ConnectionRefusedError("nobody home")

    run = Run(warehouse, settings=NO_DELAY_SETTINGS)
    with pytest.raises(CheckFailed):
        shipment_stage.ingest_shipment_service(
            run, HttpService("{page}", 1, transport=transport)
        )
    assert run_status(run) == ("failed", "API failed after 3 attempts: nobody home")
    assert warehouse.responses.read_run(run.id).count() == 3


def make_paged_service(pages_dir, bodies: list[str | None]) -> HttpService:
    for page, body in enumerate(bodies, 1):
        if body is not None:
            (pages_dir / f"{page}.json").write_text(body)
    return HttpService(pages_dir.as_uri() + "/{page}.json", connections=2)


def test_pagination_continues_past_empty_pages(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(shipment_stage, "FIRST_LOT", 4)
    bodies = [
        example.body(page) for record in example.SHIPMENTS for page in ([], [record])
    ]
    run = Run(warehouse, settings=NO_DELAY_SETTINGS)
    shipment_stage.ingest_shipment_service(run, make_paged_service(tmp_path, bodies))
    raw_df = warehouse.raw_shipments.read_run(run.id).drop("run_id", "loaded_at")
    assert_rows(
        raw_df, [(position, *row) for position, row in enumerate(example.SHIPMENTS, 1)]
    )
    assert warehouse.shipments.version().notes["run_id"] == run.id


@pytest.mark.parametrize(
    ("lost", "message"), [(None, "not exist"), ("<html>", "not valid JSON")]
)
def test_missing_or_malformed_page_preserves_snapshot(
    warehouse, tmp_path, monkeypatch, lost, message
):
    monkeypatch.setattr(shipment_stage, "FIRST_LOT", 4)
    page = example.body(example.SHIPMENTS)
    service = make_paged_service(tmp_path, [page, page, page, lost, page])
    with pytest.raises(CheckFailed, match=message):
        shipment_stage.ingest_shipment_service(
            Run(warehouse, settings=NO_DELAY_SETTINGS), service
        )
    assert warehouse.shipments.version().notes["run_id"] == "first"


def test_ending_pagination_on_empty_page_requires_opt_in(warehouse):
    pages = {
        "1": example.body(example.SHIPMENTS[:1]),
        "2": example.body(example.SHIPMENTS[1:2]),
    }

    def transport(url, timeout_seconds):
        return 200, pages.get(url, '{"data": []}')

    make_service = partial(HttpService, "{page}", connections=2, transport=transport)
    with pytest.raises(PythonException, match="only empty pages"):
        shipment_stage.ingest_shipment_service(Run(warehouse), make_service())
    shipment_stage.ingest_shipment_service(
        Run(warehouse), make_service(ends_with_empty_page=True)
    )
    assert_rows(warehouse.shipments.read().select("shipment_id"), [("P1",), ("P2",)])


def test_strict_run_fails_on_any_rejected_file(spark, warehouse):
    files_df = example.tier_files(spark, example.TIER_CSV, example.BAD_TIER_CSV)
    with pytest.raises(CheckFailed, match="invalid tier value 'Iron' in 1.csv"):
        tier_stage.ingest_tier_files(Run(warehouse, settings=STRICT), files_df)
    assert warehouse.tiers.version().notes["run_id"] == "first"


@pytest.mark.parametrize(
    ("records", "message"),
    [
        ([], "Customer tier CSV is empty"),
        (
            [("cy", "", "Gold", "2024-01-01"), ("", "", "", "")],
            "Row 3: missing customer_id",
        ),
        (
            [("cy", "C" * 201, "Gold", "2024-01-01")],
            "A value is too long for its column",
        ),
    ],
)
def test_tier_export_ingestion_is_atomic(spark, warehouse, tmp_path, records, message):
    run = Run(warehouse)
    with pytest.raises(CheckFailed):
        tier_stage.ingest_tier_export(run, example.tier_feed(spark, records))
    assert run_status(run) == ("failed", message)
    assert warehouse.tiers.version().notes["run_id"] == "first"
    assert warehouse.raw_tiers.read_run(run.id).count() == len(records)
    warehouse_source = f"{WAREHOUSE_PREFIX}{tmp_path}/warehouse"
    assert_rows(QUERIES["spend_by_tier_month"](spark, warehouse_source), example.REPORT)
    assert_rows(
        VIEWS["tier_ledger"](warehouse).select("run_id").distinct(), [("first",)]
    )


def test_enrichment_warns_about_shipments_without_a_tier(warehouse, caplog):
    report_stages.enrich_shipments(Run(warehouse))
    assert "2 shipments have no tier in force and count as Unknown" in caplog.messages


@pytest.mark.parametrize(
    ("step", "stage"),
    [
        ("enrich", report_stages.enrich_shipments),
        ("report_of_enriched", report_stages.publish_spend),
    ],
)
def test_stage_does_not_publish_when_rows_are_dropped(
    warehouse, monkeypatch, step, stage
):
    original_step = getattr(report_stages, step)
    monkeypatch.setattr(
        report_stages, step, lambda *dfs: original_step(*dfs).filter("tier != 'Silver'")
    )
    with pytest.raises(CheckFailed, match=r"rows_preserved \(1 rows\)"):
        stage(Run(warehouse))
    assert warehouse.enriched.version().number == warehouse.report.version().number == 1


@pytest.mark.parametrize(
    ("emptied", "stage"),
    [
        ("shipments", report_stages.enrich_shipments),
        ("tiers", report_stages.enrich_shipments),
        ("enriched", report_stages.publish_spend),
    ],
)
def test_report_stages_reject_empty_input(warehouse, emptied, stage):
    getattr(warehouse, emptied).publish([])
    with pytest.raises(CheckFailed, match="There (is|are) no"):
        stage(Run(warehouse))
    assert warehouse.report.version().notes["run_id"] == "first"


def test_publish_spend_fails_on_decimal_overflow(spark, warehouse):
    max_cost_records = [
        (f"P{n}", "ada", "99999999.99", "2024-01-01", None) for n in range(101)
    ]
    warehouse.shipments.replace(
        clean_shipments(example.make_raw_shipments(spark, max_cost_records))
    )
    run = Run(warehouse)
    report_stages.enrich_shipments(run)
    with pytest.raises(CheckFailed):
        report_stages.publish_spend(run)
    assert run_status(run) == (
        "failed",
        "Total 10099999998.99 does not fit decimal(12,2)",
    )
    assert_rows(warehouse.report.read().drop("calculated_at"), example.REPORT)


def test_rejected_shipments_remain_queryable(spark, tmp_path):
    page = example.body([("P" * 51, *example.SHIPMENTS[0][1:])])
    data_dir = write_tables(
        str(tmp_path), feed_responses=[(1, 1, example.NOON, 200, None, page)]
    )
    assert_rows(
        queries.ingest_shipments(spark, data_dir).select("shipment_id"), [("P" * 51,)]
    )


def test_audit_counts_match_sql_and_stop_after_failed_extract(cases, empty_dir):
    def check(spark, data_dir):
        audit_df = queries.refresh_with_audit(spark, data_dir).drop("run_id")
        if data_dir == empty_dir:
            expected_failure = "failed", 0, 0, 0, 0
            assert_rows(
                audit_df,
                [
                    (EXTRACT_SHIPMENTS, *expected_failure),
                    (EXTRACT_TIERS, *expected_failure),
                ],
            )
        else:
            assert_matches_sql(audit_df, REFRESH_COUNTS, data_dir)

    check_all_cases(cases, check)
