"""WARC 1.1 archives stored as seekable Zstandard bundles with a record index.

Records are compressed together in frames, which gives a better ratio than per-record compression.
Each bundle ends with a seek table, and the index maps each record id to its bundle, frame and
offset within the frame. Fetching a record therefore takes one small read, and any number of tasks
can read the same bundle. Spark builds and parses the records; Python only handles frame I/O.

Each task attempt writes uniquely named bundles. Only the index, which Spark commits, determines
which bundles belong to the archive, so bundles orphaned by a lost executor are never read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    md5,
    regexp_replace,
    replace,
    sha1,
    sha2,
    str_to_map,
    when,
)

from tallyhaul.llm.ragged import split_by_weight, from_binary_array
from tallyhaul.llm.seekable import SeekableReader, SeekableWriter
from tallyhaul.operators.skew import MAX_LOOKUP_ROWS, salted_join
from tallyhaul.session import get_shuffle_partitions
from tallyhaul.storage.files import Folder
from tallyhaul.storage.scratch import materialize

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_frames: int = 4096,
) -> DataFrame:
    """Write one record per page to a new ``folder`` on shared storage and return the index.

    The payload is the UTF-8 encoded page. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is a response, and the rest are revisits of it.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a page with a null
    id is always a response. Duplicate rows are all written and share a record id. Other columns
    are ignored.
    """
    spark = pages.sparkSession
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    captures = pages.select(
        col(id_col).cast("long").alias("page_id"),
        coalesce(col(url_col), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("earliest"))
        .filter("earliest < original")
        .drop("earliest")
    )
    if originals.count() <= MAX_LOOKUP_ROWS:
        joined = captures.join(broadcast(originals), "content", "left")
    else:
        joined = salted_join(captures, originals, ["content"], "left")
    records = _build_records(joined, captured_at or datetime.now(UTC))
    write_fn = partial(
        _write_bundles, Folder(spark, folder).uri(), frame_bytes, bundle_frames
    )
    records.mapInArrow(write_fn, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of each record's ``bundle``, ``frame`` and ``offset`` within the frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index rows, fetching only the required frames, once each.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, all
    ``header_lines`` and the ``payload``, which is empty for a revisit.
    """
    spark = index.sparkSession
    frame_bucket = floor(col("frame") / _FRAMES_PER_READ)
    read_fn = partial(_read_frames, Folder(spark, folder).uri())
    headers = col("headers")
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(get_shuffle_partitions(spark), "bundle", frame_bucket)
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_fn, "header_lines string, payload binary")
        .withColumn("headers", str_to_map("header_lines", lit("\r\n"), lit(": ")))
        .select(
            headers["WARC-Record-ID"].alias("record_id"),
            headers["WARC-Type"].alias("record_type"),
            headers["Page-ID"].cast("long").alias("page_id"),
            headers["WARC-Target-URI"].alias("url"),
            headers["WARC-Refers-To"].alias("refers_to_record"),
            "header_lines",
            "payload",
        )
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join revisits to their response to get its ``inherited_cols`` and page id (``refers_to``).

    These columns are null for a revisit whose response is not in ``records``.
    """
    records = materialize(records)
    is_revisit = col("record_type") == "revisit"
    revisits = records.filter(is_revisit)
    responses = records.filter(~is_revisit)
    referenced_ids = revisits.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    originals = (
        responses.join(referenced_ids, "record_id")
        .select(col("record_id").alias("refers_to_record"), "page_id", *inherited_cols)
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["refers_to_record"])
    )
    resolved = salted_join(
        revisits.drop(*inherited_cols), originals, ["refers_to_record"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _build_records(captures: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = coalesce(col("page_id") < col("original"), lit(False))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    target_uri = col("url")
    for char in "\r\n\t ":
        target_uri = replace(target_uri, lit(char), lit(f"%{ord(char):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    record = concat(_format_header("WARC/1.1", fields), "block", lit(_BLANK_LINE))
    enriched = captures.withColumns(
        {"record_id": _record_id("page_id"), "block": block}
    )
    return enriched.select("record_id", "page_id", record.alias("record"))


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page_id: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can derive its response's id."""
    digest = md5(concat_ws("/", col(page_id).cast("string"), "content"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _get_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _iter_frames(
    batches: Iterator[pa.RecordBatch], frame_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Group whole records into frames, yielding each frame's rows, bytes and record offsets."""
    for batch in batches:
        content, offsets = from_binary_array(batch["record"], np.uint8)
        for row_slice in split_by_weight(np.diff(offsets), frame_bytes):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            yield batch[row_slice], content[bounds[0] : bounds[-1]], bounds - bounds[0]


def _write_bundles(
    uri: str, frame_bytes: int, bundle_frames: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _get_file_system(uri)
    frames = _iter_frames(batches, frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{folder}/{bundle}", compression=None) as stream:
            writer = SeekableWriter(stream)
            for rows, content, offsets in chain(
                [first_frame], islice(frames, bundle_frames - 1)
            ):
                yield pa.record_batch(
                    {
                        "record_id": rows["record_id"],
                        "page_id": rows["page_id"],
                        "bundle": pa.repeat(bundle, len(rows)),
                        "frame": np.full(
                            len(rows), writer.add_frame(content.data), np.int32
                        ),
                        "offset": offsets[:-1],
                        "length": np.diff(offsets),
                    }
                )
            writer.finish()


def _read_frames(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _get_file_system(uri)
    index_rows = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    )
    for bundle, bundle_rows in groupby(index_rows, itemgetter(0)):
        with fs.open_input_file(f"{folder}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame, frame_rows in groupby(bundle_rows, itemgetter(1)):
                content = reader.frame(frame)
                records = (
                    content[offset : offset + length]
                    for *_, offset, length in frame_rows
                )
                lines, payloads = map(pa.array, zip(*map(_split_record, records)))
                yield pa.record_batch({"header_lines": lines, "payload": payloads})


def _split_record(record: bytes) -> tuple[str, bytes]:
    """Split a record into its WARC header fields and the payload after the HTTP header."""
    if not (record.startswith(b"WARC/") and record.endswith(_BLANK_LINE)):
        raise ValueError("The index points at something that is no WARC record")
    header, _, payload = record[: -len(_BLANK_LINE)].split(_BLANK_LINE, 2)
    return header.partition(b"\r\n")[2].decode(errors="replace"), payload
