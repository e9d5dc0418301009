"""From raw tier records to each customer's tier history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    find_in_set,
    format_string,
    isnull,
    lit,
    nullif,
    when,
)

from tallyhaul.functions.parsing import evaluate_once, strict_date
from tallyhaul.functions.text import WHITESPACE, blank_to_null
from tallyhaul.operators.checks import max_lengths
from tallyhaul.operators.dedup import flag_duplicates, keep_first, keep_last
from tallyhaul.operators.rules import (
    ValidationRule,
    apply_rules,
    first_error,
    is_rejected,
    rejected_rows,
    filter_valid_rows,
)
from tallyhaul.operators.skew import MAX_LOOKUP_ROWS, salted_join
from tallyhaul.schemas import TIER_FIELDS, TIER_KEY
from tallyhaul.sources.csv_files import parse_csv_documents
from tallyhaul.storage.scratch import materialize

# The tiers from lowest to highest, and what stands in where a customer has none.
TIERS = ("Bronze", "Silver", "Gold", "Platinum")
UNKNOWN_TIER = "Unknown"

# Rejection codes with their messages, in the order in which their rules are tried.
ERROR_MESSAGES = {
    "MISSING_CUSTOMER_ID": "Row %s: missing customer_id",
    "INVALID_TIER": "Row %s: invalid tier value '%s'",
    "MISSING_TIER_UPDATED_DATE": "Row %s: missing tier_updated_date",
    "INVALID_TIER_UPDATED_DATE": "Row %s: invalid tier_updated_date '%s'",
    "DUPLICATE_HISTORY_KEY": "Duplicate same-day history rows for customer_id '%s' on %s",
}

# The most code points that each field may have.
TIER_MAX_LENGTHS = {
    "customer_id": 50,
    "customer_name": 200,
    "tier": 50,
    "tier_updated_date": 50,
}

FILE_VALIDATION_SCHEMA = (
    "file_id bigint, file_name string, outcome string, rows_read bigint, rows_rejected bigint, "
    "rows_written bigint, first_error string"
)


def tier_rank(tier: Column | str) -> Column:
    """1 for the lowest tier up to 4 for the highest; null for any other text."""
    return nullif(find_in_set(tier, lit(",".join(TIERS))), lit(0))


def trim_tiers(records: DataFrame) -> DataFrame:
    """Strip all outer white space from the four fields. Other columns pass through."""
    others = [name for name in records.columns if name not in TIER_FIELDS]
    trimmed = {name: blank_to_null(name, WHITESPACE) for name in TIER_FIELDS}
    # No rule looks at the name. Kept apart, it is not even read by jobs that do not need it.
    name = trimmed.pop("customer_name").alias("customer_name")
    return records.select(*others, name, evaluate_once(**trimmed)).select(
        *others, *TIER_FIELDS
    )


def field_rules() -> list[ValidationRule]:
    """The rules that a trimmed record can break on its own."""
    row = "source_row_number"
    day = col("tier_updated_date")
    tier = coalesce("tier", lit(""))
    return [
        _build_rule("MISSING_CUSTOMER_ID", isnull("customer_id"), row),
        _build_rule("INVALID_TIER", ~tier.isin(*TIERS), row, tier),
        _build_rule("MISSING_TIER_UPDATED_DATE", day.isNull(), row),
        _build_rule("INVALID_TIER_UPDATED_DATE", strict_date(day).isNull(), row, day),
    ]


def classify_tiers(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Trim the records and add code and message; ``within`` names columns that separate loads.

    The first sound record of a customer and day wins, and later ones are rejected even if they
    are exact copies. A record that breaks another rule does not claim its key.
    """
    return classify_trimmed(trim_tiers(records), within)


def classify_trimmed(trimmed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """``classify_tiers`` for records that are trimmed already."""
    rules = field_rules()
    judged = apply_rules(trimmed, rules)
    keys = [*within, *TIER_KEY]
    flagged = flag_duplicates(
        judged, keys, "source_row_number", ~is_rejected(), "_repeat"
    )
    repeat = _build_rule("DUPLICATE_HISTORY_KEY", col("_repeat"), *TIER_KEY)
    return apply_rules(flagged, [*rules, repeat]).drop("_repeat")


def cast_tier_dates(sound: DataFrame) -> DataFrame:
    """Turn the date text of records that passed the rules into a date."""
    return sound.withColumn(
        "tier_updated_date", col("tier_updated_date").try_cast("date")
    )


def get_well_formed_tiers(records: DataFrame) -> DataFrame:
    """The records that break no field rule, trimmed and typed, repeated keys included."""
    return cast_tier_dates(
        filter_valid_rows(apply_rules(trim_tiers(records), field_rules()))
    )


def first_per_day(sound: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The record with the lowest ``source_row_number`` of each customer and day."""
    return keep_first(sound, [*within, *TIER_KEY], "source_row_number")


def tier_history(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The typed history: exactly the records that ``classify_tiers`` does not reject."""
    return first_per_day(get_well_formed_tiers(records), within).select(
        *within, *TIER_FIELDS
    )


def get_latest_tiers(history: DataFrame) -> DataFrame:
    """``customer_id, tier`` from each customer's most recent row."""
    return keep_last(history, ["customer_id"], "tier_updated_date").select(
        "customer_id", "tier"
    )


def file_verdicts(
    files: DataFrame, records: DataFrame, rejections: DataFrame, any_width: bool = False
) -> DataFrame:
    """Whether each file is 'empty', 'too_long', 'rejected' or 'accepted', with its counts.

    ``records`` are the files' trimmed records and ``rejections`` those of them that were rejected.
    """
    sizes = records.groupBy("file_id").agg(
        count("*").alias("rows_read"),
        max_lengths(TIER_MAX_LENGTHS).violations.alias("too_long"),
    )
    errors = rejections.groupBy("file_id").agg(
        count("*").alias("rows_rejected"),
        first_error("source_row_number").alias("first_error"),
    )
    outcome = (
        when(col("rows_read") == 0, "empty")
        .when((col("too_long") > 0) & lit(not any_width), "too_long")
        .when(col("rows_rejected") > 0, "rejected")
        .otherwise("accepted")
    )
    written = when(is_accepted(), col("rows_read")).otherwise(0)
    counts = "rows_read", "rows_rejected", written.alias("rows_written")
    return (
        files.select("file_id", "file_name")
        .join(sizes, "file_id", "left")
        .join(errors, "file_id", "left")
        .fillna(0, ["rows_read", "rows_rejected"])
        .withColumn("outcome", outcome)
        .select("file_id", "file_name", "outcome", *counts, "first_error")
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """The trimmed records of CSV files, stored so that each file is parsed once."""
    return materialize(trim_tiers(parse_csv_documents(files, TIER_FIELDS)))


def validate_files(files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """The ``file_verdicts`` that CSV files would get. Pass their ``file_records`` if known."""
    records = parse_file_records(files) if records is None else records
    rejections = rejected_rows(classify_trimmed(records, within=["file_id"]))
    return file_verdicts(files, records, rejections)


def is_accepted() -> Column:
    """Whether a row of ``file_verdicts`` lets its file in."""
    return col("outcome") == "accepted"


def build_history_from_files(
    records: DataFrame, verdicts: DataFrame, refused_files: int | None = None
) -> DataFrame:
    """The typed records of the accepted files. Where they share a key, the latest file wins.

    Pass the number of ``refused_files`` if it is already known.
    """
    refused = verdicts.filter(~is_accepted()).select("file_id")
    if (refused.count() if refused_files is None else refused_files) <= MAX_LOOKUP_ROWS:
        admitted = records.join(broadcast(refused), "file_id", "left_anti")
    else:
        admitted = salted_join(records, refused, ["file_id"], "left_anti")
    return keep_last(cast_tier_dates(admitted), TIER_KEY, "file_id")


def _build_rule(code: str, broken: Column, *arguments: Column | str) -> ValidationRule:
    return ValidationRule(code, broken, format_string(ERROR_MESSAGES[code], *arguments))
