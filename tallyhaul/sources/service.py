"""Fetch pages from the live shipment service. Requests run on the executors."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tallyhaul import schemas
from tallyhaul.sources.unlimited_json import parse_envelope

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ERROR_STATUS_RANGE = (400, 599)
# Number of consecutive missing pages that marks the end of the feed.
LOOKAHEAD_PAGES = 3

_NOT_FOUND_STATUSES = (404, 410)
_MAX_EMPTY_PAGES = 1_000

Transport = Callable[[str, float], tuple[int, str]]

_RESPONSES_SCHEMA = pa.schema(
    {
        "page_no": pa.int64(),
        "attempt": pa.int32(),
        "requested_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "error_text": pa.string(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per page, delay between attempts and request timeout."""

    attempts: int = 3
    delay_seconds: float = 5.0
    timeout_seconds: float = 30.0

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A page needs at least one attempt")


class PageNotFoundError(OSError):
    """Raised by a transport when the service reports that a page does not exist."""


class PaginatedService(Protocol):
    """A feed with 1-based page numbers whose end is only detected by requesting pages past it."""

    def ask(self, spark: SparkSession, pages: range, policy: RetryPolicy) -> DataFrame:
        """Fetch the pages that exist and return one response per attempt, numbered from 1."""


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Return a URL's response status and body. Raise on a transport error or a missing page."""
    try:
        response = urlopen(url, timeout=timeout_seconds)
    except HTTPError as http_error:
        response = http_error
    except URLError as error:
        if isinstance(error.reason, FileNotFoundError):
            raise PageNotFoundError(str(error.reason)) from error
        raise
    with response:
        if response.status in _NOT_FOUND_STATUSES:
            raise PageNotFoundError(f"HTTP status {response.status}")
        return response.status or 200, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the service at ``url``, where ``{page}`` is replaced with the page number.

    A URL without the placeholder is treated as a single page. Past the last page, the service must
    respond with not found, or with an empty ``data`` array if ``ends_with_empty_page`` is set.
    """

    url: str
    connections: int = 8
    ends_with_empty_page: bool = False
    transport: Transport = http_get

    def ask(self, spark: SparkSession, pages: range, policy: RetryPolicy) -> DataFrame:
        """Fetch pages with retries, using one task per connection.

        A task stops at the end of the feed or when a page exhausts its retries, which fails the
        load. Every action on the result repeats the requests, so materialize it before use.
        """
        if not self._is_paged:
            pages = range(pages.start, min(pages.stop, 2))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in batch["id"].to_pylist():
                    yield from self._walk(pages[offset :: self.connections], policy)

        tasks = spark.range(0, self.connections, numPartitions=self.connections)
        return tasks.mapInArrow(fetch_partition, schemas.FEED_RESPONSES)

    @property
    def _is_paged(self) -> bool:
        return "{page}" in self.url

    def _walk(self, pages: range, policy: RetryPolicy) -> Iterator[pa.RecordBatch]:
        consecutive_missing = consecutive_empty = 0
        for page_no in pages:
            attempts, record_count = self._try(page_no, policy)
            page_exists = attempts and not (
                record_count == 0 and self.ends_with_empty_page
            )
            consecutive_missing = 0 if page_exists else consecutive_missing + 1
            consecutive_empty = consecutive_empty + 1 if record_count == 0 else 0
            if consecutive_empty == _MAX_EMPTY_PAGES:
                raise RuntimeError(
                    "The service sends only empty pages; does it end with one?"
                )
            if page_exists:
                yield pa.RecordBatch.from_pylist(attempts, _RESPONSES_SCHEMA)
            if consecutive_missing == LOOKAHEAD_PAGES or (
                page_exists and record_count is None
            ):
                return

    def _try(self, page_no: int, policy: RetryPolicy) -> tuple[list[dict], int | None]:
        """Fetch a page; return its attempts (empty if missing) and record count (None on failure)."""
        url = self.url.replace("{page}", str(page_no))
        attempts = []
        for attempt in range(1, policy.attempts + 1):
            if attempts:
                time.sleep(policy.delay_seconds)
            now = datetime.now(timezone.utc)
            request = {"page_no": page_no, "attempt": attempt, "requested_at": now}
            try:
                status, body = self.transport(url, policy.timeout_seconds)
            except (OSError, HTTPException) as error:
                if (
                    isinstance(error, PageNotFoundError)
                    and self._is_paged
                    and not attempts
                ):
                    break
                attempts.append({**request, "error_text": str(error)})
                continue
            attempts.append({**request, "http_status": status, "body": body})
            if not ERROR_STATUS_RANGE[0] <= status <= ERROR_STATUS_RANGE[1]:
                if (
                    record_count := parse_envelope(body, bool)["record_count"]
                ) is not None:
                    return attempts, record_count
        return attempts, None
