"""The shipment service's date range filter and ID lookup, implemented over its raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tallyhaul.operators.dedup import keep_first
from tallyhaul.operators.skew import MAX_LOOKUP_ROWS


def filter_by_date_range(
    records: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    """Filter records by their raw date string. Bounds are inclusive, and ignored if empty."""
    if start:
        records = records.filter(col("shipment_date") >= start)
    if end:
        records = records.filter(col("shipment_date") <= end)
    return records


def get_earliest_records(records: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the earliest raw record, valid or not, for each exact ``shipment_id`` in ``wanted``.

    A small ID set is broadcast to filter records before the shuffle. A large one is joined after
    deduplication, which reduces each hot key to one record and so avoids a skewed join.
    """
    join_key = ["shipment_id"]
    ids = wanted.select(*join_key)
    if ids.count() <= MAX_LOOKUP_ROWS:
        return keep_first(
            records.join(broadcast(ids), join_key, "left_semi"), join_key, "load_order"
        )
    return keep_first(records, join_key, "load_order").join(ids, join_key, "left_semi")
