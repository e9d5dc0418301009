"""Tests for WARC round trips, random access and reader compatibility, using synthetic pages."""

from __future__ import annotations

import hashlib
import io
import shutil
from email.parser import BytesHeaderParser
from pathlib import Path
from uuid import UUID

import pytest
import zstandard

from tallyhaul.llm import queries, warc
from tallyhaul.llm.expected_sql import ARCHIVED_PAGES
from tallyhaul.llm.seekable import SeekableReader, SeekableWriter
from tests.awkward import frame
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    generate_text,
    add_conflicting_columns,
)

LARGE, SMALL = "é" * 500, "é" * 499 + "e"
PAGES = [
    (1, None, None),
    (2, "http://a.test/a b\r\nWARC-Type: x", ""),
    (3, "http://a.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\r\n\r\n"),
    (4, "", generate_text(4, 100_000)),
    *((n, f"http://a.test/{n}", SMALL) for n in (5, 6)),
    *((n, f"http://a.test/{n}", LARGE) for n in (None, 7, 7, *range(10, 40), 39)),
]
EXPECTED_RECORDS = [
    (
        n,
        (html or "").encode(),
        *(("revisit", 39) if 7 <= (n or 0) < 39 else ("response", None)),
    )
    for n, _, html in PAGES
]


def write(spark, archive_dir: Path, rows=PAGES):
    pages = add_conflicting_columns(
        frame(spark, rows, "page_id bigint, url string, html string")
    )
    return warc.write_archive(
        pages.coalesce(2), str(archive_dir), frame_bytes=2000, bundle_frames=3
    )


def read_indexed_records(index, archive_dir: Path):
    records = warc.resolve_revisits(warc.read_records(index, str(archive_dir)))
    return records.select("page_id", "payload", "record_type", "refers_to")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archives") / "new one"
    write(spark, archive_dir)
    return archive_dir


def test_edge_case_pages_round_trip(spark, archive):
    assert_rows(
        read_indexed_records(warc.read_index(spark, str(archive)), archive),
        EXPECTED_RECORDS,
    )


def test_round_trip_with_shuffle_joins_and_empty_input(strained, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "MAX_LOOKUP_ROWS", 0)
    assert_rows(
        read_indexed_records(write(strained, tmp_path / "all"), tmp_path / "all"),
        EXPECTED_RECORDS,
    )
    assert_rows(
        read_indexed_records(write(strained, tmp_path / "none", []), tmp_path / "none"),
        [],
    )


def test_standard_zstd_decoder_reads_valid_warc_records(archive):
    record_types = []
    for bundle in archive.glob("*.warc.zst"):
        decoder = zstandard.ZstdDecompressor()
        remaining = decoder.stream_reader(
            bundle.read_bytes(), read_across_frames=True
        ).read()
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, header_lines = header.split(b"\r\n", 1)
            fields = BytesHeaderParser().parsebytes(header_lines)
            length = int(fields["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                b"WARC/1.1",
                b"\r\n\r\n",
            )
            assert (
                UUID(fields["WARC-Record-ID"].strip("<>")).version == 3
                and fields["WARC-Date"]
            )
            payload = remaining[:length].split(b"\r\n\r\n", 1)[1]
            remaining = remaining[length + 4 :]
            record_types += fields.get_all("WARC-Type")
            full_payload = payload + (
                LARGE.encode() if record_types[-1] == "revisit" else b""
            )
            assert (
                fields["WARC-Payload-Digest"]
                == f"sha1:{hashlib.sha1(full_payload).hexdigest()}"
            )
    assert sorted(record_types) == sorted(
        record_type for _, _, record_type, _ in EXPECTED_RECORDS
    )


def test_single_record_lookup_requires_only_its_bundle(spark, archive, tmp_path):
    index = warc.read_index(spark, str(archive))
    assert index.filter("offset > 0 AND frame > 0").count()
    index_entry = index.filter("page_id = 6")
    shutil.copy(archive / index_entry.first().bundle, tmp_path)
    result_df = warc.read_records(index_entry, str(tmp_path)).select("url", "payload")
    assert_rows(result_df, [("http://a.test/6", SMALL.encode())])


def test_frames_decompress_independently_and_corruption_is_detected():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    assert [writer.add_frame(content) for content in (b"first frame", b"second")] == [
        0,
        1,
    ]
    writer.finish()
    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(stream.getvalue().replace(b"first", b"worst")))
    assert (len(reader), reader.frame(1)) == (2, b"second")
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(stream.getvalue()[:-1]))


def test_archived_pages_match_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.archived_pages(spark, sample_dir), ARCHIVED_PAGES, sample_dir
    )
