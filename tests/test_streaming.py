"""Tests for streaming jobs, including late data and recovery from mid-batch failures."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.errors import StreamingQueryException

from tallyhaul import schemas
from tallyhaul.session import get_shuffle_partitions
from tallyhaul.shipping.expected_sql import SPEND_BY_TIER_MONTH
from tallyhaul.sources.tables import TABLE_SCHEMAS, read_table
from tallyhaul.storage import folded
from tallyhaul.storage.snapshot import Snapshot
from tallyhaul.streaming import spend
from tallyhaul.streaming.intake import PageIngest, RejectionRateMonitor, ShipmentIngest
from tallyhaul.streaming.job import commit_batch, read_landing_stream
from tallyhaul.streaming.monitors import DeliveryTimes, StageMonitor
from tallyhaul.streaming.spend import SpendByTier, SpendWithTierChanges
from tests import example
from tests.awkward import to_arrow_table, frame
from tests.compare import assert_matches_sql, assert_rows, count_scanned_rows
from tests.example import NOON


class LandingZone:
    """A folder of Parquet files used as a streaming source."""

    def __init__(self, spark, parent: Path, schema: str) -> None:
        self.folder = parent / uuid4().hex
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_landing_stream(spark, str(self.folder), schema)

    def deliver(self, *rows: tuple) -> None:
        pq.write_table(
            to_arrow_table(list(rows), self.schema), self.folder / f"{uuid4()}.parquet"
        )


def crash_and_resume(job, table, stream) -> None:
    """Fail the next batch just before it publishes ``table``, then restart the job."""
    with patch.object(table, "publish", side_effect=OSError("planned")):
        with pytest.raises(StreamingQueryException, match="planned"):
            job.run(stream)
    job.run(stream)


def record(
    position, shipment_id, cost="1", day="2024-01-15", status=None, at=NOON
) -> tuple:
    return position, shipment_id, "ada", cost, day, status, at


def after_noon(**offset) -> datetime:
    return NOON + timedelta(**offset)


def make_bulk_records(
    spark, ids: range, load_order_offset: int, cost="1", status="in_transit"
):
    """Generate one shipment record per ID, each with a distinct customer."""
    return spark.range(ids.start, ids.stop, ids.step).selectExpr(
        f"id + {load_order_offset} AS load_order",
        "string(id) AS shipment_id",
        "string(id) AS customer_id",
        f"'{cost}' AS shipping_cost",
        "'2024-01-15' AS shipment_date",
        f"'{status}' AS status",
        "TIMESTAMP_NTZ '2024-01-15' AS loaded_at",
    )


@contextmanager
def rows_read_from(table: Snapshot) -> Iterator[Accumulator]:
    """Count the rows scanned from a table's folders and drafts inside the ``with`` block."""
    scanned = table.spark.sparkContext.accumulator(0)
    read = table.read_folders
    with patch.object(
        table, "read_folders", lambda *args: count_scanned_rows(read(*args), scanned)
    ):
        yield scanned


def test_ingest_writes_exactly_once_and_keeps_latest_record_per_id(spark, tmp_path):
    feed = LandingZone(spark, tmp_path, schemas.SHIPMENT_FEED)
    job = ShipmentIngest(spark, tmp_path)
    feed.deliver(record(5, "P1"), record(2, "P2"))
    job.run(feed.stream)
    feed.deliver(record(1, "P1"), record(6, "P2"), record(7, "P2", status="cancelled"))
    crash_and_resume(job, job.shipments, feed.stream)
    assert_rows(
        job.result().select("shipment_id", "load_order"), [("P1", 5), ("P2", 6)]
    )
    assert_rows(job.raw.read().select("load_order"), [(1,), (2,), (5,), (6,), (7,)])
    assert_rows(job.rejections.read().select("load_order"), [(7,)])
    with pytest.raises(RuntimeError, match="not at batch 0"):
        commit_batch(job.shipments, job.result(), 0)


def test_pages_are_counted_exactly_once(spark, tmp_path):
    pages = LandingZone(spark, tmp_path, schemas.FEED_RESPONSES)
    job = PageIngest(spark, tmp_path)
    body = example.body(example.SHIPMENTS[2:4])
    pages.deliver((1, 1, NOON, 200, None, '{"twice": 1, "twice": 2, ' + body[1:]))
    job.run(pages.stream)
    pages.deliver((2, 1, NOON, 500, None, body), (2, 2, NOON, 200, None, body))
    crash_and_resume(job, job.counts, pages.stream)
    counts = job.result().drop("request_date")
    assert_rows(counts, [("valid", 2), ("NEGATIVE_SHIPPING_COST", 2), ("http", 1)])
    assert_rows(job.quarantine.read().select("page_no", "body"), [(2, body)])


def test_correction_retracts_previous_amount(spark, tmp_path):
    feed = LandingZone(spark, tmp_path, schemas.SHIPMENT_FEED)
    history = frame(
        spark, [("ada", None, "Gold", date(2024, 2, 1))], schemas.STAGED_TIERS
    )
    job = SpendByTier(spark, tmp_path, history)
    replayed_record = record(4, "P2", "2", "2024-02-01")
    feed.deliver(record(2, "P1", "10"), replayed_record)
    job.run(feed.stream)
    assert_rows(
        job.result(), [("Unknown", "2024-01", 10, 1), ("Gold", "2024-02", 2, 1)]
    )
    feed.deliver(
        record(3, "P1", "7.5", "2024-02-02"), record(1, "P2", "99"), replayed_record
    )
    crash_and_resume(job, job.report, feed.stream)
    assert_rows(job.result(), [("Gold", "2024-02", Decimal("9.5"), 2)])


def test_spend_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    feed = LandingZone(spark, tmp_path, schemas.SHIPMENT_FEED)
    tiers = [
        ("ada", None, None, date(2024, 1, 1)),
        (None, None, "Gold", date(2024, 1, 1)),
    ]
    job = SpendByTier(spark, tmp_path, frame(spark, tiers, schemas.STAGED_TIERS))
    first_batch = [record(1, "P1", "10")] * 2 + [
        record(2, None),
        record(None, "P2", "5"),
    ]
    last_batch = [record(3, "P1", "7")] * 2 + [
        record(4, "P1", None),
        record(None, "P2", "6"),
    ]
    for rows in (first_batch, [], last_batch):
        feed.deliver(*rows)
        job.run(feed.stream)
    assert_rows(job.result(), [("Unknown", "2024-01", 12, 2)])


def test_late_tier_record_restates_published_months(spark, tmp_path):
    feed = LandingZone(spark, tmp_path, schemas.SHIPMENT_FEED)
    tiers = LandingZone(spark, tmp_path, schemas.TIER_FEED)
    job = SpendWithTierChanges(spark, tmp_path)
    combined_stream = job.combine(feed.stream, tiers.stream)
    feed.deliver(record(1, "P1", "1", "2024-01-09"), record(2, "P2", "2", "2024-01-10"))
    tiers.deliver((9, "ada", None, "Gold", "2024-01-10"))
    job.run(combined_stream)
    assert_rows(job.result(), [("Unknown", "2024-01", 1, 1), ("Gold", "2024-01", 2, 1)])
    tiers.deliver(
        (3, "ada", None, "Silver", "2024-01-10"), (2, "ada", None, "Iron", "2024-01-01")
    )
    crash_and_resume(job, job.report, combined_stream)
    assert_rows(
        job.result(), [("Unknown", "2024-01", 1, 1), ("Silver", "2024-01", 2, 1)]
    )


def test_tier_changes_and_corrections_in_same_batch_are_not_double_counted(
    spark, tmp_path
):
    def make_tier_record(position, tier, month_day, customer="ada"):
        return position, customer, None, tier, f"2024-{month_day}"

    feed = LandingZone(spark, tmp_path, schemas.SHIPMENT_FEED)
    tiers = LandingZone(spark, tmp_path, schemas.TIER_FEED)
    job = SpendWithTierChanges(spark, tmp_path)
    combined_stream = job.combine(feed.stream, tiers.stream)
    feed.deliver(*(record(n, f"P{n}", str(n), f"2024-0{n}-15") for n in range(1, 7)))
    tiers.deliver(
        make_tier_record(5, "Gold", "03-01"),
        make_tier_record(6, "Bronze", "05-15"),
        make_tier_record(7, "Gold", "06-01"),
    )
    job.run(combined_stream)
    feed.deliver(*[record(8, "P4", "40", "2024-04-16")] * 2, record(9, None))
    tiers.deliver(
        *[
            make_tier_record(8, "Silver", "02-01"),
            make_tier_record(9, "Platinum", "04-01"),
        ]
        * 2
    )
    tiers.deliver(
        make_tier_record(10, "Silver", "03-01"),
        make_tier_record(None, "Silver", "05-15"),
    )
    tiers.deliver(
        make_tier_record(7, "Gold", "06-01"),
        make_tier_record(1, None, "01-01"),
        make_tier_record(2, "Gold", "01-01", None),
    )
    job.run(combined_stream)
    tiers.deliver()
    job.run(combined_stream)
    assert_rows(
        job.result(),
        [
            ("Unknown", "2024-01", 1, 1),
            ("Silver", "2024-02", 2, 1),
            ("Gold", "2024-03", 3, 1),
            ("Platinum", "2024-04", 40, 1),
            ("Silver", "2024-05", 5, 1),
            ("Gold", "2024-06", 6, 1),
        ],
    )


def test_restatement_runs_one_tier_lookup_and_one_as_of_join(spark, tmp_path):
    def make_batch(ids: range, effective_date: str):
        tiers = example.tier_feed(spark, [("0", "", "Gold", effective_date)])
        return job.combine(make_bulk_records(spark, ids, 0), tiers)

    job = SpendWithTierChanges(spark, tmp_path)
    job.apply(make_batch(range(2), "2024-02-01"), 0)
    with (
        patch.object(
            job.tiers, "read_matching", wraps=job.tiers.read_matching
        ) as read_matching_spy,
        patch.object(spend, "with_tier", wraps=spend.with_tier) as with_tier_spy,
    ):
        job.apply(make_batch(range(2, 3), "2024-01-01"), 1)
    assert read_matching_spy.call_count == with_tier_spy.call_count == 1
    assert_rows(job.result(), [("Gold", "2024-01", 1, 1), ("Unknown", "2024-01", 2, 2)])


def test_alert_requires_rejection_rate_above_ten_percent(spark, tmp_path):
    feed = LandingZone(spark, tmp_path, schemas.SHIPMENT_FEED)
    job = RejectionRateMonitor(spark, tmp_path)
    feed.deliver(record(0, None), record(1, None, at=after_noon(days=90)))
    job.run(feed.stream)
    feed.deliver(*(record(position, "P1") for position in range(2, 11)))
    crash_and_resume(job, job.windows, feed.stream)
    normal_windows = [
        (after_noon(hours=-hours), 10, 1, 0.1, False) for hours in (0, 6, 12, 18)
    ]
    alert_windows = [
        (after_noon(days=90, hours=-hours), 1, 1, 1.0, True) for hours in (0, 6, 12, 18)
    ]
    assert_rows(job.result(), normal_windows + alert_windows)
    state = spark.read.format("state-metadata").load(str(tmp_path / "checkpoint"))
    assert (
        state.first().numPartitions == job.state_stores != get_shuffle_partitions(spark)
    )


def test_late_departure_event_shifts_delivery_window(spark, tmp_path):
    def make_event(shipment_id, status, day_offset):
        return record(0, shipment_id, status=status, at=after_noon(days=day_offset))

    feed = LandingZone(spark, tmp_path, schemas.SHIPMENT_FEED)
    job = DeliveryTimes(spark, tmp_path)
    feed.deliver(make_event("P1", "in_transit", 10), make_event("P1", "delivered", 20))
    feed.deliver(make_event("P2", "delivered", 14), make_event("P3", "IN_TRANSIT", 6))
    job.run(feed.stream)
    outcomes = job.result().select("shipment_id", "outcome")
    assert_rows(outcomes, [("P1", "delivered"), ("P3", "open")])
    feed.deliver(make_event("P1", "in_transit", 0), make_event("P2", "in_transit", 0))
    crash_and_resume(job, job.journeys, feed.stream)
    assert_rows(
        job.result(),
        [
            ("P1", NOON, None, "overdue"),
            ("P2", NOON, after_noon(days=14), "delivered"),
            ("P3", after_noon(days=6), None, "open"),
        ],
    )


def test_any_valid_record_advances_clock_for_overdue_deliveries(spark, tmp_path):
    def run_and_get_clock(*rows):
        feed.deliver(*rows)
        job.run(feed.stream)
        return datetime.fromisoformat(job.journeys.version().notes["clock"])

    feed = LandingZone(spark, tmp_path, schemas.SHIPMENT_FEED)
    job = DeliveryTimes(spark, tmp_path)
    departure = record(1, "P1", status="in_transit")
    assert run_and_get_clock(
        departure, departure, record(2, "P2", at=after_noon(days=3))
    ) == after_noon(days=3)
    assert run_and_get_clock(
        record(3, "P1", status="delivered", at=None)
    ) == after_noon(days=3)
    rejected = record(4, None, status="delivered", at=after_noon(days=99))
    assert run_and_get_clock(
        rejected, record(5, "P2", at=after_noon(days=15))
    ) == after_noon(days=15)
    assert run_and_get_clock() == after_noon(days=15)
    assert_rows(job.result(), [("P1", NOON, None, "overdue")])


def test_delivery_times_scans_each_input_record_once(spark, tmp_path):
    job = DeliveryTimes(spark, tmp_path)
    scanned = spark.sparkContext.accumulator(0)
    job.apply(
        job.prepare(
            count_scanned_rows(make_bulk_records(spark, range(100), 0), scanned)
        ),
        0,
    )
    assert scanned.value == job.result().count() == 100


def test_late_events_retract_alerts_and_timeouts_raise_new_ones(spark, tmp_path):
    def make_event(event_id, stage_run_id, status, minute_offset):
        return (
            event_id,
            stage_run_id,
            "run",
            "job",
            "stage",
            status,
            after_noon(minutes=minute_offset),
            *[None] * 5,
        )

    events = LandingZone(spark, tmp_path, schemas.STAGE_EVENTS)
    job = StageMonitor(spark, tmp_path)
    events.deliver(
        make_event(1, 1, "running", 0),
        make_event(4, 2, "success", 31),
        make_event(5, 3, "running", 1),
    )
    job.run(events.stream)
    assert_rows(
        job.result().select("stage_run_id", "alert"), [(1, "no_end"), (2, "no_start")]
    )
    events.deliver(
        make_event(2, 1, "success", 30),
        make_event(3, 2, "running", 0),
        make_event(6, 4, "noise", 32),
    )
    crash_and_resume(job, job.watched, events.stream)
    assert_rows(
        job.result().select("stage_run_id", "alert"), [(2, "slow"), (3, "no_end")]
    )


@pytest.mark.parametrize("kind", [SpendByTier, SpendWithTierChanges, DeliveryTimes])
def test_small_batch_avoids_full_scan_of_large_state(
    spark, tmp_path, monkeypatch, kind
):
    def make_batch(step: int, load_order_offset: int, status: str):
        records = spark.range(0, 500_000, step).selectExpr(
            f"id + {load_order_offset} AS load_order",
            "string(id) AS shipment_id",
            "string(id) AS customer_id",
            f"'{step}' AS shipping_cost",
            "'2024-01-15' AS shipment_date",
            f"'{status}' AS status",
            "TIMESTAMP_NTZ '2024-01-15' AS loaded_at",
        )
        if kind is SpendWithTierChanges:
            return job.combine(
                records, example.tier_feed(spark, [("0", "", "Gold", "2024-01-01")])
            )
        return job.prepare(records)

    extra_args = [frame(spark, [], schemas.STAGED_TIERS)] if kind is SpendByTier else []
    job = kind(spark, tmp_path, *extra_args)
    job.apply(make_batch(1, 0, "in_transit"), 0)
    scanned = spark.sparkContext.accumulator(0)
    read = Snapshot.read_folders
    monkeypatch.setattr(
        Snapshot, "read_folders", lambda *args: count_scanned_rows(read(*args), scanned)
    )
    job.apply(make_batch(50_000, 1, "delivered"), 1)
    monkeypatch.undo()
    assert 1_000 < scanned.value < 25_000
    if kind is DeliveryTimes:
        assert job.result().filter("outcome = 'delivered'").count() == 10
    else:
        assert_rows(job.result().groupBy().sum(), [(999_990, 500_000)])


def test_large_batch_is_not_scanned_for_bucket_pruning(spark, tmp_path):
    job = SpendByTier(spark, tmp_path, frame(spark, [], schemas.STAGED_TIERS))
    existing_ids = range(20_000)
    incoming_ids = range(10_000, 60_000)
    job.apply(make_bulk_records(spark, existing_ids, 0), 0)
    with rows_read_from(job.shipments) as scanned:
        job.apply(make_bulk_records(spark, incoming_ids, 100_000, cost="2"), 1)
    # Allow three scans of the batch: to bucket it, to read its IDs and to read its amounts.
    assert scanned.value <= len(existing_ids) + 3 * len(incoming_ids)
    assert_rows(job.result(), [("Unknown", "2024-01", 110_000, 60_000)])


def test_micro_batches_with_compaction_match_batch_report(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def stream_table(name: str, num_partitions: int):
        read_table(spark, awkward_dir, name).repartition(num_partitions).write.parquet(
            f"{tmp_path}/{name}"
        )
        return read_landing_stream(
            spark, f"{tmp_path}/{name}", TABLE_SCHEMAS[name], files_per_batch=1
        )

    monkeypatch.setattr(folded, "MERGE_EVERY", 2)
    job = SpendWithTierChanges(spark, tmp_path)
    combined_stream = job.combine(
        stream_table("shipment_feed", 6), stream_table("tier_feed", 4)
    )
    query = job.start(combined_stream, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.report.version().number == 6
    assert_matches_sql(job.result(), SPEND_BY_TIER_MONTH, awkward_dir)
