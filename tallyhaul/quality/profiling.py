"""Profile the raw shipment feed before validation."""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    inline,
    length,
    lit,
    min_by,
    spark_partition_id,
    to_date,
    translate,
    trim,
    when,
)

from tallyhaul.functions.parsing import strict_date, strict_decimal
from tallyhaul.functions.periods import month_label, month_number, year_month
from tallyhaul.functions.text import blank_to_null
from tallyhaul.functions.totals import sum_counts
from tallyhaul.schemas import SHIPMENT_FIELDS
from tallyhaul.sources.envelopes import MEMBER_TYPES, parse_responses
from tallyhaul.sources.pages import get_accepted_responses, materialize_page_outcomes

# A frequent-items sketch of this size has a count error below 0.03% of its input rows.
_TRACKED_CUSTOMERS = 10_000
_MERGE_GROUPS = 256


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts and max length per column and load month."""
    value, count = col("value"), col("count")
    is_blank = trim(value) == ""
    return (
        records.withColumn("month", month_number(to_date("loaded_at")))
        .unpivot("month", list(SHIPMENT_FIELDS), "column_name", "value")
        .groupBy("month", "column_name", "value")
        .count()
        .groupBy("month", "column_name")
        .agg(
            sum_counts(count).alias("row_count"),
            sum_counts(when(value.isNull(), count)).alias("null_count"),
            sum_counts(when(is_blank, count)).alias("blank_count"),
            sum_counts(when(~is_blank & (trim(value) != value), count)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
        .select(month_label(col("month")).alias("year_month"), "*")
        .drop("month")
    )


def find_bad_value_patterns(records: DataFrame) -> DataFrame:
    """Group unparseable costs and dates by pattern, masking digits as 9 and letters as a."""
    parsers = {"shipping_cost": strict_decimal, "shipment_date": strict_date}
    unparseable_values = [
        when(parse(trim(name)).isNull(), blank_to_null(name)).alias(name)
        for name, parse in parsers.items()
    ]
    pattern = translate(
        "text", digits + ascii_letters, "9" * 10 + "a" * len(ascii_letters)
    )
    return (
        records.select("load_order", *unparseable_values)
        .unpivot("load_order", list(parsers), "column_name", "text")
        .filter(col("text").isNotNull())
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("records"), F.min("load_order").alias("first_seen"))
        .groupBy("column_name", pattern.alias("pattern"))
        .agg(
            sum_counts("records").alias("record_count"),
            F.count("*").alias("distinct_values"),
            min_by("text", "first_seen").alias("example"),
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count accepted records by month, field and JSON type, flagging those the schema expects."""
    field_name = col("field_name")
    expected_type = when(field_name == "shipping_cost", "number").when(
        field_name.isin(*SHIPMENT_FIELDS), "string"
    )
    month = year_month(to_date("requested_at")).alias("year_month")
    parsed = parse_responses(responses, MEMBER_TYPES)
    return (
        get_accepted_responses(parsed, *materialize_page_outcomes(parsed))
        .select("page_no", month, "elements")
        .select("page_no", "year_month", explode("elements"))
        .select(
            "page_no", "year_month", explode("col").alias("field_name", "json_type")
        )
        .groupBy("year_month", field_name, "json_type")
        .agg(
            F.count("*").alias("record_count"), F.min("page_no").alias("first_page_no")
        )
        .withColumn("expected", col("json_type").eqNullSafe(expected_type))
    )


def find_frequent_customers(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customers with roughly ``min_share`` or more of the raw records, in a single pass.

    Only frequent-items sketches are shuffled, never customer ids. They are merged in two stages so
    that no task receives one from every input split. The threshold is 25% below ``min_share`` to
    allow for sketch error.
    """
    customer_ids = records.select(
        blank_to_null("customer_id").alias("customer_id")
    ).dropna()
    threshold = 0.75 * min_share
    max_items_tracked = lit(_TRACKED_CUSTOMERS)
    k = lit(int(1 / threshold) + 1)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("customer_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        customer_ids.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("records"))
        # Group by a constant so an empty feed returns no rows; merging zero sketches would fail.
        .groupBy(lit("all"))
        .agg(
            merged_sketch.alias("sketch"), sum_counts("records").alias("total_records")
        )
        .select(inline(top_k).alias("customer_id", "record_estimate"), "total_records")
        .filter(col("record_estimate") >= col("total_records") * threshold)
    )
