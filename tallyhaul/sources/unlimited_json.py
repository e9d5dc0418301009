"""Parse a JSON envelope in Python, avoiding Spark's size and numeric limits."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from decimal import Decimal
from typing import Any

from pyspark import cloudpickle

from tallyhaul.schemas import SHIPMENT_FIELDS

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _RawNumber(str):
    """A JSON number preserved as its source text."""


_TYPE_NAMES = {
    _RawNumber: "number",
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def parse_envelope(body: str, parse_element: Callable[[Any], Any]) -> dict[str, Any]:
    """Parse a body into ``failure``, ``record_count``, ``declared_count`` and ``elements``.

    Raises RuntimeError if nesting exceeds Python's recursion limit, since the page may be valid.
    """
    null_fields = dict.fromkeys(["record_count", "declared_count", "elements"])
    try:
        # NaN and Infinity are not valid JSON; int() rejects them.
        envelope = json.loads(
            body, parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
        )
    except ValueError:
        return {"failure": "bad_json", **null_fields}
    except RecursionError:
        raise RuntimeError("A page is nested too deeply to be read") from None
    if not (isinstance(envelope, dict) and isinstance(envelope.get("data"), list)):
        return {"failure": "no_data", **null_fields}
    return {
        "failure": None,
        "record_count": len(envelope["data"]),
        "declared_count": _to_int64(envelope.get("count")),
        "elements": list(map(parse_element, envelope["data"])),
    }


def field_texts(element: Any) -> list[str | None]:
    """Extract the five shipment fields as strings, matching ``json_values.scalar_text``."""
    members = element if isinstance(element, dict) else {}
    return [_to_text(members.get(name)) for name in SHIPMENT_FIELDS]


def member_types(element: Any) -> dict[str, str] | None:
    """Return the JSON type of each member, or None if the element is not an object."""
    if not isinstance(element, dict):
        return None
    return {
        _to_text(name): _TYPE_NAMES.get(type(value), "null")
        for name, value in element.items()
    }


def _to_int64(value: Any) -> int | None:
    is_integer = isinstance(value, _RawNumber) and re.fullmatch(r"-?[0-9]{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def _to_text(value: Any) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    if not isinstance(value, _RawNumber):
        return (
            value.encode(errors="replace").decode() if isinstance(value, str) else None
        )
    # Reject huge exponents, since expanding them could exhaust executor memory.
    if re.search(r"[eE][+-]?0*[1-9][0-9]{4}", value):
        return None
    fixed_point = format(Decimal(value), "f")
    return fixed_point.rstrip("0").rstrip(".") if "." in fixed_point else fixed_point
