"""Extract raw records in source order from parsed shipment service responses."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    format_string,
    lit,
    max_by,
    min_by,
    posexplode,
    when,
)

from tallyhaul.functions.periods import timestamp_literal, utc_now
from tallyhaul.functions.totals import sum_counts
from tallyhaul.operators.checks import CheckFailed
from tallyhaul.operators.dedup import top_n_per_group
from tallyhaul.operators.ordering import PrecedingSum, add_global_running_aggregates
from tallyhaul.operators.skew import MAX_LOOKUP_ROWS, apply_join_hint
from tallyhaul.schemas import SHIPMENT_FIELDS
from tallyhaul.sources.documents import read_documents
from tallyhaul.sources.envelopes import parse_responses
from tallyhaul.sources.service import RetryPolicy
from tallyhaul.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

PAGE_OUTCOMES = (
    "page_no bigint, fetched boolean, accepted_attempt int, retry_count int, last_failure string, "
    "record_count bigint, declared_count bigint, last_error string"
)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files as successful responses, one page per file in name order."""
    return read_documents(spark, path).select(
        col("file_id").alias("page_no"),
        lit(1).alias("attempt"),
        timestamp_literal(utc_now()).alias("requested_at"),
        lit(200).alias("http_status"),
        lit(None).cast("string").alias("error_text"),
        col("content").alias("body"),
    )


def page_outcomes(parsed: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Summarize each page's attempts, up to its first successful response or the attempt limit."""
    is_failed = col("failure").isNotNull()
    error_message = (
        when(col("failure") == "transport", coalesce("error_text", lit("no answer")))
        .when(col("failure") == "http", format_string("HTTP status %d", "http_status"))
        .when(col("failure") == "bad_json", "the body is not valid JSON")
        .when(col("failure") == "no_data", "the body has no data array")
    )
    attempt_results = parsed.select(
        "page_no",
        "attempt",
        "failure",
        "record_count",
        "declared_count",
        error_message.alias("error"),
    )
    accepted_attempt = F.min(when(~is_failed, col("attempt"))).over(
        Window.partitionBy("page_no")
    )
    failed_attempt = when(is_failed, col("attempt"))
    return (
        top_n_per_group(
            attempt_results, ["page_no"], ["attempt"], policy.attempts, "_try"
        )
        .withColumn("accepted", accepted_attempt)
        .filter(col("accepted").isNull() | (col("attempt") <= col("accepted")))
        .groupBy("page_no")
        .agg(
            bool_or(~is_failed).alias("fetched"),
            F.max("accepted").alias("accepted_attempt"),
            count("failure").cast("int").alias("retry_count"),
            max_by("failure", failed_attempt).alias("last_failure"),
            F.max(when(~is_failed, col("record_count"))).alias("record_count"),
            F.max(when(~is_failed, col("declared_count"))).alias("declared_count"),
            max_by("error", failed_attempt).alias("last_error"),
        )
    )


def suspect_pages(outcomes: DataFrame) -> DataFrame:
    """Return pages to refetch because of exhausted retries or a record count mismatch."""
    is_fetched = col("fetched")
    count_columns = ("declared_count", "record_count")
    mismatch_message = format_string("declares %d records but holds %d", *count_columns)
    return outcomes.filter(
        ~is_fetched | (col("declared_count") != col("record_count"))
    ).select(
        "page_no",
        when(is_fetched, "miscounted").otherwise("exhausted").alias("problem"),
        "retry_count",
        when(is_fetched, mismatch_message).otherwise(col("last_error")).alias("detail"),
    )


@dataclass(frozen=True)
class FetchSummary:
    """Counts of failed attempts and pages that exhausted retries, with the first such page's error."""

    retry_count: int
    exhausted_pages: int
    first_error: str | None

    @staticmethod
    def metrics() -> dict[str, Column]:
        """Return the aggregate expressions over ``page_outcomes`` that populate this summary."""
        message = format_string(
            "API failed after %d attempts: %s", "retry_count", "last_error"
        )
        exhausted_page = when(~col("fetched"), col("page_no"))
        return {
            "retry_count": sum_counts("retry_count"),
            "exhausted_pages": count(exhausted_page),
            "first_error": min_by(message, exhausted_page),
        }

    def report(self, strict: bool, outcomes_path: str) -> None:
        """If any page exhausted its retries, warn with the outcomes path and raise if ``strict``."""
        if not self.exhausted_pages:
            return
        warning = (
            "%d pages are unusable, each listed with its last error in %s; first: %s"
        )
        logger.warning(warning, self.exhausted_pages, outcomes_path, self.first_error)
        if strict:
            raise CheckFailed(self.first_error)


def get_accepted_responses(
    parsed: DataFrame, outcomes: DataFrame, pages: int
) -> DataFrame:
    """Return the accepted response for each fetched page, joined with its outcome.

    ``pages`` is the row count of ``outcomes``. Elements are shuffled only if ``outcomes`` is too
    large to broadcast.
    """
    accepted = outcomes.filter("fetched").withColumnRenamed(
        "accepted_attempt", "attempt"
    )
    return parsed.join(apply_join_hint(accepted, pages), ["page_no", "attempt"])


def explode_records(responses: DataFrame, *carry: str) -> DataFrame:
    """Explode elements into the ``carry`` columns, a 1-based ``position`` and five string fields."""
    fields = (
        col("col")[index].alias(name) for index, name in enumerate(SHIPMENT_FIELDS)
    )
    elements = responses.select(*carry, posexplode("elements"))
    return elements.select(*carry, (col("pos") + 1).alias("position"), *fields)


def extract_page_records(
    parsed: DataFrame, outcomes: DataFrame, pages: int
) -> DataFrame:
    """Return records from all fetched pages with their source position and 1-based ``load_order``.

    Page offsets come from a running total over the materialized ``outcomes``, which has ``pages``
    rows, so the records themselves are never sorted.
    """
    preceding_count = PrecedingSum(col("record_count"))
    block_count = math.ceil(pages / MAX_LOOKUP_ROWS)
    offsets = add_global_running_aggregates(
        outcomes, ["page_no"], {"offset": preceding_count}, block_count
    )
    accepted = get_accepted_responses(parsed, offsets, pages)
    records = explode_records(accepted, "page_no", "attempt", "offset")
    load_order = (col("offset") + col("position")).alias("load_order")
    return records.select(
        load_order, "page_no", "attempt", "position", *SHIPMENT_FIELDS
    )


def materialize_page_outcomes(parsed: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``page_outcomes`` and return the result with its row count."""
    outcomes, metrics = materialize_with_metrics(
        page_outcomes(parsed), pages=count("*")
    )
    return outcomes, metrics["pages"]


def read_records(responses: DataFrame) -> DataFrame:
    """Parse responses and run ``extract_page_records``, for jobs that do not track page outcomes."""
    parsed = parse_responses(responses)
    return extract_page_records(parsed, *materialize_page_outcomes(parsed))
