"""Entry points that run the data quality reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.quality import (
    customers,
    distortions,
    intake,
    integrity,
    profiling,
    tier_sources,
)
from tallyhaul.shipping.spend import spend_report
from tallyhaul.shipping.tiers import validate_files, tier_history
from tallyhaul.sources.tables import read_staged, read_table, read_tables


def feed_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept, superseded and rejected records per load date, splitting rejections by reason."""
    return intake.count_outcomes_by_day(read_table(spark, data_dir, "shipment_feed"))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment ids that came more than once, and how their copies differ."""
    return intake.find_conflicting_duplicates(
        read_table(spark, data_dir, "shipment_feed")
    )


def cancelled_still_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments that remain in the report although the source later cancelled them."""
    return intake.find_unapplied_cancellations(
        read_table(spark, data_dir, "shipment_feed")
    )


def overstated_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reported spend that comes from shipments that were later cancelled."""
    records, tier_records = read_tables(spark, data_dir, "shipment_feed", "tier_feed")
    return spend_report(
        intake.find_unapplied_cancellations(records), tier_history(tier_records)
    )


def rejection_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how fast the source sends a valid replacement, per rejection reason."""
    return intake.rejection_recovery(read_table(spark, data_dir, "shipment_feed"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's spend arrives or changes after month end."""
    return intake.summarize_late_arrivals(read_table(spark, data_dir, "shipment_feed"))


def spend_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of monthly spend as of each month end."""
    return distortions.spend_as_known(read_table(spark, data_dir, "shipment_feed"))


def lookalike_shipment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments double-counted because their ids differ only in case, spaces or tabs."""
    return distortions.find_near_duplicate_ids(
        read_table(spark, data_dir, "shipment_feed")
    )


def implausible_shipment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid dates so far from the load date that they add spurious months to the report."""
    return distortions.find_implausible_dates(
        read_table(spark, data_dir, "shipment_feed")
    )


def rejection_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of rejections, stratified by reason, for manual review."""
    return intake.sample_rejections(read_table(spark, data_dir, "shipment_feed"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, distinct values and lengths per raw column and load month."""
    return profiling.profile_columns(read_table(spark, data_dir, "shipment_feed"))


def bad_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable costs and dates by pattern to show which formats to fix upstream."""
    return profiling.find_bad_value_patterns(
        read_table(spark, data_dir, "shipment_feed")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in the feed each month, including ignored fields."""
    return profiling.detect_schema_drift(read_table(spark, data_dir, "feed_responses"))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customers in the raw feed, with estimated record counts."""
    return profiling.find_frequent_customers(
        read_table(spark, data_dir, "shipment_feed")
    )


def duplicate_tier_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and days that the tier export gives more than once, and if the tiers conflict."""
    return tier_sources.repeated_keys(read_table(spark, data_dir, "tier_feed"))


def refused_file_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected tier files with the next accepted redelivery, if any, and the time it took."""
    files = read_table(spark, data_dir, "tier_files")
    return tier_sources.find_rejected_file_redeliveries(files, validate_files(files))


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, uniqueness, value and length violations in the unfiltered feeds."""
    feeds = read_tables(spark, data_dir, "shipment_feed", "tier_feed")
    return integrity.count_constraint_violations(*feeds)


def reference_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the audit, ledger and shipment tables."""
    names = {
        *integrity.FOREIGN_KEYS,
        *(parent for _, parent in integrity.FOREIGN_KEYS.values()),
    }
    return integrity.orphan_counts(
        {name: read_table(spark, data_dir, name) for name in names}
    )


def reconcile_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and spend totals from the raw feed through to the report."""
    return integrity.reconcile_feeds(
        *read_tables(spark, data_dir, "shipment_feed", "tier_feed")
    )


def unknown_tier_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down spend in the 'Unknown' tier by customer and cause."""
    return customers.unknown_tier_customers(*read_staged(spark, data_dir))


def orphan_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match orphaned, probably mistyped customer ids to known customers."""
    return customers.suggest_customer_ids(*read_staged(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are linked by conflicting duplicates of the same shipment."""
    return customers.find_linked_accounts(read_table(spark, data_dir, "shipment_feed"))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid costs far from the customer's median, e.g. from a misplaced decimal point."""
    return customers.find_cost_outliers(read_table(spark, data_dir, "staged_shipments"))
