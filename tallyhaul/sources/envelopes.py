"""Parse each shipment service response body once, in the task that reads it.

A body is an envelope, ``{"data": [record, ...], "count": n}``. Live, recorded and file-based
responses all use the ``schemas.FEED_RESPONSES`` schema and share the same code path.

Spark's parser rejects some valid JSON: duplicate keys, very long numbers, keys and strings, deep
nesting and very large bodies. These rare cases fall back to Python, so parser limits never cause a
page to be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    isnotnull,
    isnull,
    make_valid_utf8,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from tallyhaul.functions import json_values
from tallyhaul.functions.parsing import evaluate_once
from tallyhaul.schemas import SHIPMENT_FIELDS
from tallyhaul.sources.service import ERROR_STATUS_RANGE
from tallyhaul.sources.unlimited_json import field_texts, member_types, parse_envelope
from tallyhaul.storage.scratch import cached, materialize, materialize_with_metrics


@dataclass(frozen=True)
class ElementParser:
    """Spark and Python extractors for ``data`` elements, which Spark parses as ``element_type``."""

    element_type: str
    in_spark: Callable[[Column], Column]
    in_python: Callable[[Any], Any]


def _extract_field_texts(element: Column) -> Column:
    members = array(*(element[name] for name in SHIPMENT_FIELDS))
    return transform(members, json_values.scalar_text)


def _extract_member_types(element: Column) -> Column:
    return transform_values(element, lambda _, member: json_values.json_type(member))


_RECORD_SCHEMA = f"struct<{', '.join(f'{name}: variant' for name in SHIPMENT_FIELDS)}>"

FIELD_TEXTS = ElementParser(_RECORD_SCHEMA, _extract_field_texts, field_texts)
MEMBER_TYPES = ElementParser(
    "map<string, variant>", _extract_member_types, member_types
)
# Booleans are the cheapest elements to produce.
COUNT_ONLY = ElementParser("boolean", lambda element: element, bool)


def parse_responses(
    responses: DataFrame, parser: ElementParser = FIELD_TEXTS
) -> DataFrame:
    """Parse and materialize responses.

    Adds ``failure``, ``record_count``, ``declared_count`` and ``elements``. ``failure`` is
    'transport', 'http', 'bad_json' or 'no_data'. For a successful response it is null, and ``body``
    is also set to null because it is no longer needed.
    """
    classified = _parse_in_spark(responses, parser)
    parsed, metrics = materialize_with_metrics(
        classified, doubtful=count_if("_doubtful")
    )
    if metrics["doubtful"]:
        reparsed = _parse_in_python(parsed.filter("_doubtful"), parser.in_python)
        parsed = parsed.filter("NOT _doubtful").union(materialize(reparsed))
    return parsed.drop("_doubtful")


@contextmanager
def parsed_batch(responses: DataFrame) -> Iterator[DataFrame]:
    """Parse like ``parse_responses``, caching only until exit so streams do not leak storage."""
    with cached(_parse_in_spark(responses, FIELD_TEXTS)) as parsed:
        if parsed.filter("_doubtful").count():
            reparsed = _parse_in_python(
                parsed.filter("_doubtful"), FIELD_TEXTS.in_python
            )
            parsed = parsed.filter("NOT _doubtful").union(reparsed)
        yield parsed.drop("_doubtful")


def _parse_in_spark(responses: DataFrame, parser: ElementParser) -> DataFrame:
    status = col("http_status")
    body = col("body")
    wrapped_json = col("_boxed")
    is_http_ok = ~status.between(*ERROR_STATUS_RANGE)
    data = try_variant_get(wrapped_json, "$[0].data", f"array<{parser.element_type}>")
    envelope_columns = evaluate_once(
        _is_json=json_values.is_single_value(body, wrapped_json),
        declared_count=json_values.parse_json_integer(
            try_variant_get(wrapped_json, "$[0].count", "variant")
        ),
        elements=transform(data, parser.in_spark),
    )
    failure = (
        when(status.isNull(), "transport")
        .when(~is_http_ok, "http")
        .when(~col("_is_json"), "bad_json")
        .when(isnull("elements"), "no_data")
    )
    needs_fallback = when(col("_is_json"), json_values.may_overflow_double(body))
    needs_fallback = needs_fallback.when(is_http_ok, json_values.may_be_json(body))
    return (
        responses.withColumn(
            "_boxed", json_values.parse_wrapped_json(when(is_http_ok, body))
        )
        .select(*responses.columns, envelope_columns)
        .withColumns({"failure": failure, "_doubtful": needs_fallback.eqNullSafe(True)})
        .withColumn("record_count", array_size("elements").cast("bigint"))
        .withColumn("body", when(isnotnull("failure") | col("_doubtful"), body))
        .drop("_is_json")
    )


def _parse_in_python(
    responses: DataFrame, parse_element: Callable[[Any], Any]
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row.update(parse_envelope(row["body"], parse_element))
                row["body"] = row["body"] if row["failure"] else None
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return responses.withColumn("body", make_valid_utf8("body")).mapInArrow(
        parse_batches, responses.schema
    )
