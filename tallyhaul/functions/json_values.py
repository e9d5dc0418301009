"""JSON parsing with Spark's variant type, which distinguishes quoted from unquoted values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    create_map,
    format_string,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    schema_of_variant,
    substring_index,
    translate,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_wrapped_json(text: Column) -> Column:
    """Parse text containing exactly one JSON value; the value is at ``$[0]`` of the result.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. ``is_single_value`` finds
    the sentinel at ``$[1]`` only if the text was one complete value.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), _sentinel_hash(text), lit("]"))
    )


def is_single_value(text: Column, wrapped: Column) -> Column:
    """Check whether ``text``, parsed by ``parse_wrapped_json``, is exactly one valid JSON value."""
    return try_variant_get(wrapped, "$[1]", "string").eqNullSafe(_sentinel_hash(text))


def may_be_json(text: Column) -> Column:
    """Heuristically check text of any size: valid JSON passes, HTML and truncated JSON fail."""
    masked = regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', "0")
    len_without_open, len_without_close = (
        length(translate(masked, brackets, "")) for brackets in ("[{", "]}")
    )
    return masked.rlike(r"\A\s*+[\[\]{},:\s0-9+\-.Ea-z]++\z") & (
        len_without_open == len_without_close
    )


def may_overflow_double(text: Column) -> Column:
    """Check whether JSON text appears to have an exponent of 3+ digits, which may overflow."""
    return text.rlike(r"[0-9][eE][+-]?[0-9]{3,}+\s*+[,}\]]")


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'object' or 'array'; null if missing."""
    spark_type = regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    type_mapping = {
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    lookup = create_map(*(lit(name) for pair in type_mapping.items() for name in pair))
    return try_element_at(lookup, spark_type)


def parse_json_integer(value: Column) -> Column:
    """Return the value as a bigint if it is an integer literal that fits in 64 bits, else null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def scalar_text(value: Column) -> Column:
    """Cast a JSON scalar to string, numbers in plain decimal. Null, objects and arrays yield null."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", value.cast("string"))
        .when(spark_type == "DOUBLE", format_plain_decimal(value.cast("double")))
        .when(~spark_type.contains("<"), value.cast("string"))
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a double to 15 significant digits, with no exponent or trailing fractional zeros."""
    scientific = format_string("%.14e", F.abs(number))
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    exponent = substring_index(scientific, "e", -1).try_cast("int")
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    unsigned = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    return concat(
        when(number < 0, "-").otherwise(""), regexp_replace(unsigned, r"\.?0*$", "")
    )


def _sentinel_hash(text: Column) -> Column:
    return xxhash64(text).cast("string")
