"""Tests for the HTTP, JSON and CSV sources. All responses are synthetic."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.errors import PythonException

from tallyhaul.operators import skew
from tallyhaul.operators.checks import CheckFailed
from tallyhaul.quality.profiling import detect_schema_drift
from tallyhaul.schemas import SHIPMENT_FIELDS
from tallyhaul.sources import documents, lookups, pages, queries
from tallyhaul.sources.csv_export import read_csv_export
from tallyhaul.sources.csv_files import parse_csv_documents
from tallyhaul.sources.documents import read_documents
from tallyhaul.sources.envelopes import parse_responses
from tallyhaul.sources.expected_sql import FEED_FIRST_LOOKUP, PARSE_FEED_PAGES
from tallyhaul.sources.lookups import filter_by_date_range
from tallyhaul.sources.pages import page_outcomes, read_page_files, read_records
from tallyhaul.sources.service import HttpService, RetryPolicy
from tallyhaul.storage.scratch import materialize
from tests import example
from tests.compare import assert_matches_sql, assert_rows

NO_DELAY_RETRY = RetryPolicy(delay_seconds=0)


def get_page_outcomes(responses):
    return page_outcomes(parse_responses(responses))


def make_small_split_session(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


def test_pages_are_retried_until_valid_or_exhausted(spark):
    valid_response = 200, '{"data": [{}]}'
    responses_by_url = {
        "page/1": [valid_response, valid_response],
        "page/2": [(503, valid_response[1]), (200, '{"data": null}'), valid_response],
        "page/3": [(200, "<html>"), (200, '{"data": [NaN]}'), None, valid_response],
    }

    def transport(url, timeout_seconds):
        if response := responses_by_url[url].pop(0):
            return response
        raise TimeoutError(f"silent for {timeout_seconds} s")

    service = HttpService("page/{page}", connections=1, transport=transport)
    responses = materialize(service.ask(spark, range(1, 9), NO_DELAY_RETRY))
    assert_rows(responses.groupBy("page_no").count(), [(1, 1), (2, 3), (3, 3)])
    assert_rows(
        get_page_outcomes(responses).select(
            "page_no", "accepted_attempt", "retry_count", "last_error"
        ),
        [
            (1, 1, 0, None),
            (2, 3, 2, "the body has no data array"),
            (3, None, 3, "silent for 30.0 s"),
        ],
    )


def test_retries_wait_for_configured_delay(spark):
    def transport(url, timeout_seconds):
        return 500, str(time.monotonic())

    policy = RetryPolicy(attempts=2, delay_seconds=0.2)
    service = HttpService("page", connections=2, transport=transport)
    first, second = service.ask(spark, range(1, 9), policy).collect()
    assert float(second.body) - float(first.body) >= 0.2


def test_default_transport_reads_urls(spark, tmp_path):
    (tmp_path / "1.json").write_text(example.body(example.SHIPMENTS))
    (tmp_path / "2.json").mkdir()
    responses = HttpService(tmp_path.as_uri() + "/{page}.json").ask(
        spark, range(1, 9), NO_DELAY_RETRY
    )
    outcomes = get_page_outcomes(responses).select(
        "page_no", "record_count", "last_failure"
    )
    assert_rows(outcomes, [(1, len(example.SHIPMENTS), None), (2, None, "transport")])


def test_strict_fetch_fails_when_retries_are_exhausted(spark, awkward_dir):
    with pytest.raises(CheckFailed, match="API failed after 1 attempts"):
        queries.fetch_with_retries(
            spark, awkward_dir, RetryPolicy(attempts=1), strict=True
        )


def test_json_files_are_read_as_pages_in_filename_order(spark, tmp_path):
    (tmp_path / "b 100%.json").write_text(example.body(example.SHIPMENTS[4:]))
    (tmp_path / "ab.json").write_text("")
    (tmp_path / "a.json").write_text(example.body(example.SHIPMENTS[:4]))
    responses = read_page_files(spark, str(tmp_path))
    outcomes = get_page_outcomes(responses)
    assert_rows(
        outcomes.select("page_no", "fetched"), [(1, True), (2, False), (3, True)]
    )
    expected = [(position, *row) for position, row in enumerate(example.SHIPMENTS, 1)]
    assert_rows(
        read_records(responses).drop("page_no", "attempt", "position"), expected
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_file_listing_is_broadcast_only_within_row_limit(
    strained, tmp_path, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", limit)
    (tmp_path / "a").write_text("")
    (tmp_path / "b é+#").write_text("text")
    files = read_documents(strained, str(tmp_path))
    files.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert_rows(files.drop("file_name"), [(1, None), (2, "text")])


def test_duplicate_json_key_does_not_invalidate_page(spark):
    responses = example.responses(spark, '{"data": [{"status": "a", "status": "b"}]}')
    assert_rows(read_records(responses).select("status"), [("b",)])
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_valid_pages_exceeding_parser_limits_return_same_records(spark):
    data = r"""[{"shipment_id": "a\"\u00e9", "customer_id": [], "shipping_cost": 25.500,
                 "shipment_date": true, "status": 1e7, "note": null}, 7]"""
    ignored_values = [
        "0",
        "1" * 1001,
        "[" * 1000 + "]" * 1000,
        f'{{"{"n" * 50_001}": 0}}',
    ]
    ignored_values.append(f'"{"s" * 20_100_000}"')
    bodies = (
        f'{{"x": {value}, "data": {data}, "count": 3}}' for value in ignored_values
    )
    responses = example.responses(spark, *bodies)
    records = [('a"é', None, "25.5", "true", "10000000"), (None,) * 5] * 5
    assert_rows(read_records(responses).select(*SHIPMENT_FIELDS), records)
    assert_rows(
        get_page_outcomes(responses).select("record_count", "declared_count"),
        [(2, 3)] * 5,
    )
    json_types = "string", "array", "number", "boolean", "number", "null"
    fields = [
        (name, json_type, 5)
        for name, json_type in zip([*SHIPMENT_FIELDS, "note"], json_types)
    ]
    assert_rows(
        detect_schema_drift(responses).select(
            "field_name", "json_type", "record_count"
        ),
        fields,
    )


def test_numbers_outside_double_range_use_plain_notation(spark):
    responses = example.responses(
        spark, '{"data": [{"status": 1e400}, {"status": -1E-400}]}'
    )
    expected = [("1" + "0" * 400,), ("-0." + "0" * 399 + "1",)]
    assert_rows(read_records(responses).select("status"), expected)


def test_excessive_nesting_raises_instead_of_marking_page_invalid(spark):
    responses = example.responses(
        spark, '{"data": ' + "[" * 500_000 + "]" * 500_000 + "}"
    )
    with pytest.raises(PythonException, match="nested too deeply"):
        parse_responses(responses)


def test_results_are_unchanged_when_pages_and_ids_exceed_lookup_limit(
    strained, awkward_dir, monkeypatch
):
    for module in (skew, pages, lookups):
        monkeypatch.setattr(module, "MAX_LOOKUP_ROWS", 9)
    records = queries.parse_feed_pages(strained, awkward_dir)
    assert_matches_sql(records, PARSE_FEED_PAGES, awkward_dir)
    first_matches = queries.feed_first_lookup(strained, awkward_dir)
    assert_matches_sql(first_matches, FEED_FIRST_LOOKUP, awkward_dir)


def test_thousands_of_files_are_numbered_in_filename_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(documents, "MAX_LOOKUP_ROWS", 300)
    contents = {
        number: str(number) if number % 7 else None for number in range(1, 2001)
    }
    for number, content in contents.items():
        (tmp_path / f"{number:04}.json").write_text(content or "")
    assert_rows(
        read_documents(spark, str(tmp_path)).drop("file_name"), contents.items()
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'b,other,a\r\n1,x,"two\r\nlines"\r\n\r\n2\r\n')
    (tmp_path / "2.csv").write_bytes(b'a,B\n"say ""hi""",3,surplus')
    records = parse_csv_documents(read_documents(spark, str(tmp_path)), ["a", "b"])
    assert_rows(
        records,
        [(1, 2, "two\nlines", "1"), (1, 3, None, "2"), (2, 2, 'say "hi"', None)],
    )


def test_csv_export_rows_are_numbered_across_files_and_splits(spark, tmp_path):
    session = make_small_split_session(spark, 700)
    parts = {
        "a.csv": range(2, 40),
        "b.csv": [],
        "c.csv": range(40, 500),
        "d.csv": range(500, 503),
    }
    for name, numbers in parts.items():
        (tmp_path / name).write_text(
            "note,n\n" + "".join(f'"\0, ""y""",{n}\n' for n in numbers)
        )
    records = read_csv_export(session, str(tmp_path), ["n", "note", "absent"])
    assert_rows(records, [(n, str(n), '\0, "y"', None) for n in range(2, 503)])


def test_csv_export_handles_newlines_whitespace_lines_and_case_sensitive_headers(
    spark, tmp_path
):
    first_csv = b'Tier,name,tier\r\nx,"Ada\r\n\rLtd",Gold\r\n\r\n   \nx,Ben,Iron'
    (tmp_path / "1.csv").write_bytes(first_csv)
    (tmp_path / "2.csv").write_text('tier,name\n5" pipe,Cy\n')
    assert_rows(
        read_csv_export(spark, str(tmp_path), ["name", "tier"]),
        [
            (2, "Ada\n\nLtd", "Gold"),
            (3, None, None),
            (4, "Ben", "Iron"),
            (5, "Cy", '5" pipe'),
        ],
    )


def test_csv_export_split_read_matches_whole_file_read(spark, tmp_path):
    values = ["", "x", 'a"b', '""', '"\n"', '",\n\n"",x"', '"""\n"""', '"a"b"']
    values.append('"' + "x,\n" * 90 + '"')
    rng = random.Random(0)
    for name in "12":
        lines = (",".join(rng.choices(values, k=rng.randint(0, 3))) for _ in range(60))
        (tmp_path / name).write_text("\n".join(["a,b", *lines]))
    whole_file_rows = parse_csv_documents(
        read_documents(spark, str(tmp_path)), ["a", "b"]
    ).collect()
    expected = [
        (number, *row[2:]) for number, row in enumerate(sorted(whole_file_rows), 2)
    ]
    assert_rows(
        read_csv_export(
            make_small_split_session(spark, 100), str(tmp_path), ["a", "b"]
        ),
        expected,
    )


def test_csv_export_with_unclosed_quote_is_rejected(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n1,"two\nlines')
    with pytest.raises(CheckFailed, match="never closed in .*cut.csv"):
        read_csv_export(spark, str(tmp_path), ["a"])


@pytest.mark.parametrize("content", ["", "a,b\n"])
def test_csv_export_without_records_returns_no_rows(spark, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    assert_rows(read_csv_export(spark, str(tmp_path), ["a"]), [])


@pytest.mark.parametrize(
    ("start", "end", "count"),
    [("2024-05-04", "", 2), (None, "2024-04-02", 2), ("", None, 9)],
)
def test_empty_date_bound_is_ignored(spark, start, end, count):
    assert (
        filter_by_date_range(
            example.make_raw_shipments(spark, example.SHIPMENTS), start, end
        ).count()
        == count
    )
