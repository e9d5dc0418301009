"""Queries that run the source readers on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.schemas import TIER_FIELDS
from tallyhaul.shipping.tiers import trim_tiers
from tallyhaul.sources import pages
from tallyhaul.sources.csv_files import parse_csv_documents
from tallyhaul.sources.envelopes import COUNT_ONLY, parse_responses
from tallyhaul.sources.lookups import get_earliest_records, filter_by_date_range
from tallyhaul.sources.service import RetryPolicy
from tallyhaul.sources.tables import read_table, read_tables
from tallyhaul.storage.scratch import create_temp_folder
from tallyhaul.storage.snapshot import Snapshot


def fetch_with_retries(
    spark: SparkSession,
    data_dir: str,
    policy: RetryPolicy = RetryPolicy(),
    strict: bool = False,
) -> DataFrame:
    """Return each page's fetch outcome under the retry policy, using recorded service responses."""
    table = Snapshot(spark, create_temp_folder(spark), pages.PAGE_OUTCOMES)
    outcomes = pages.page_outcomes(_read_classified_responses(spark, data_dir), policy)
    draft = table.draft(outcomes, **pages.FetchSummary.metrics())
    pages.FetchSummary(**draft.metrics).report(strict, draft.folders[0])
    return draft.rows.drop("last_error")


def suspect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages to refetch because of exhausted retries or a record count mismatch."""
    return pages.suspect_pages(
        pages.page_outcomes(_read_classified_responses(spark, data_dir))
    )


def parse_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON pages into raw shipment records, numbered in source order."""
    responses = read_table(spark, data_dir, "feed_responses")
    return pages.read_records(responses).drop("attempt", "position")


def parse_tier_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tier CSV files into records of trimmed strings, numbered within each file."""
    return trim_tiers(
        parse_csv_documents(read_table(spark, data_dir, "tier_files"), TIER_FIELDS)
    )


def feed_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2024-02-01",
    end: str | None = "2024-04-30",
) -> DataFrame:
    """Return the raw records in a date range, matching the source's own filter semantics."""
    return filter_by_date_range(
        read_table(spark, data_dir, "shipment_feed"), start, end
    ).drop("loaded_at")


def feed_first_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest raw source record for each staged shipment."""
    records, staged = read_tables(spark, data_dir, "shipment_feed", "staged_shipments")
    return get_earliest_records(records.drop("loaded_at"), staged)


def _read_classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_responses(read_table(spark, data_dir, "feed_responses"), COUNT_ONLY)
