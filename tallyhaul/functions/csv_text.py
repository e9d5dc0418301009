"""Column expressions for parsing CSV text.

Spark's CSV reader applies one schema to all files. These expressions split records and fields
without a schema, so that each file's columns can be mapped from its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# A quote opens a value only at the start of a field. The quantifiers are possessive, so matching
# takes linear time and constant stack on text of any length.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD = rf"(?:\A|(?=[^\n])){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_VALUE = r'"(?:[^"]++|"")*+'
_UNCLOSED_RECORD = rf'\A(?:(?:{_UNCLOSED_VALUE}"|(?!"))[^,]*+,)*+{_UNCLOSED_VALUE}\z'


def split_csv_records(content: Column) -> Column:
    """Split a CSV document into records, header first. Empty lines after the header are skipped."""
    normalized = replace(content, lit("\r\n"), lit("\n"))
    return regexp_extract_all(normalized, lit(_RECORD), 0)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted value."""
    return line.rlike(_UNCLOSED_RECORD)


def split_csv_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
