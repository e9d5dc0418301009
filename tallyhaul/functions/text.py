"""String trimming and comparison helpers."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, regexp_like, translate, trim

# Unicode whitespace and the separators U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def blank_to_null(text: Column | str, padding: str = " ") -> Column:
    """Trim the ``padding`` characters from both ends and convert empty strings to null."""
    trimmed = trim(text) if padding == " " else btrim(text, lit(padding))
    return nullif(trimmed, lit(""))


def equals_ignore_case(text: Column | str, expected: str) -> Column:
    """Check whether the text equals ``expected``, ignoring ASCII case. Null input returns null."""
    return regexp_like(text, lit(rf"(?i)\A{re.escape(expected)}\z"))


def comparable_id(text: Column | str) -> Column:
    """Normalize an ID for comparison: uppercase ASCII letters and remove spaces and tabs."""
    return translate(text, ascii_lowercase + " \t", ascii_uppercase)
