"""Read CSV exports of any size in parallel splits, with support for multiline values.

Whether a line starts inside quotes depends on all preceding lines, but each line applies one of
only four transitions to that quote state: keep, toggle, set or clear. These transitions can be
composed without knowing the initial state. Each split therefore composes its own lines into one
summary row, which determines the next split's initial state. No file has to be processed by a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhaul.functions.csv_text import split_csv_fields, has_unclosed_quote, unquoted
from tallyhaul.operators.checks import CheckFailed
from tallyhaul.operators.skew import apply_join_hint
from tallyhaul.storage.scratch import materialize, materialize_with_metrics

_SPLIT_KEY = ["file", "start"]


def read_csv_export(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read ``fields`` from an export, with ``source_row_number`` running from 2 across all files.

    Files are ordered by name and parsed as in ``parse_csv_documents``, except that a lone CR also
    counts as a line break. Raises ``CheckFailed`` if a file ends inside quotes.
    """
    lines = materialize(_read_lines(spark, path))
    unclosed_quote_file = F.min(
        when(col("is_last") & (col("quoted_after") == 1), col("file"))
    )
    splits, metrics = materialize_with_metrics(
        _compute_split_offsets(lines), splits=F.count("*"), unclosed=unclosed_quote_file
    )
    if metrics["unclosed"]:
        raise CheckFailed(f"A quote is never closed in {metrics['unclosed']}")
    split_offsets = splits.select(
        *_SPLIT_KEY, "entry", "records_before", "earlier_records"
    )
    records = _assemble_records(
        lines.join(apply_join_hint(split_offsets, metrics["splits"]), _SPLIT_KEY)
    )

    header = transform(split_csv_fields(col("text")), unquoted)
    field_indexes = array(
        *(array_position("header", name).cast("int") - 1 for name in fields)
    )
    layouts = (
        records.filter("record = 1")
        .withColumn("header", header)
        .select("file", field_indexes)
    )
    values = (get("values", col("places")[index]) for index in range(len(fields)))
    return (
        records.filter("record > 1")
        .join(
            apply_join_hint(layouts.toDF("file", "places"), metrics["splits"]), "file"
        )
        .withColumn("values", split_csv_fields(col("text")))
        .select(col("earlier_records") + col("record"), *map(unquoted, values))
        .toDF("source_row_number", *fields)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their quote states (``starts``, ``ends``) and a running ``records`` count.

    ``records`` counts the records started so far in the split. All three columns are pairs: one
    value for a split that starts outside quotes, and one for a split that starts inside.
    """
    text = col("text")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("serial")
    line_end_states = has_unclosed_quote(text), has_unclosed_quote(
        concat(lit('"'), text)
    )
    is_header = (col("start") == 0) & (row_number().over(split_window) == 1)
    record_counts = (
        count_if(col("counts") & (col("starts")[initial_state] == 0))
        for initial_state in (0, 1)
    )
    return (
        spark.read.text(path)
        .select("_metadata.file_path", "_metadata.file_block_start", "value")
        .toDF(*_SPLIT_KEY, "text")
        .withColumn("serial", monotonically_increasing_id())
        .withColumn(
            "step", when(text.contains('"'), array(*line_end_states).cast("array<int>"))
        )
        .withColumn("step", coalesce("step", lit([0, 1])))
        .withColumn("counts", is_header | (text != ""))
        .transform(_with_quote_states, split_window)
        .withColumn(
            "records", array(*(count.over(split_window) for count in record_counts))
        )
    )


def _with_quote_states(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """Add the quote state before (``starts``) and after (``ends``) each ``step`` transition.

    States are computed for both possible initial states. Each is the value from the last set or
    clear transition (or the initial state), inverted once for every toggle since.
    """
    transition = col("step")
    toggle_count = col("flips")
    last_set_state = last(
        when(transition[0] == transition[1], transition[0] + toggle_count),
        ignorenulls=True,
    ).over(order)
    end_states = (
        (coalesce(last_set_state, lit(initial_state)) + toggle_count) % 2
        for initial_state in (0, 1)
    )
    return (
        steps.withColumn("flips", count_if(transition[0] > transition[1]).over(order))
        .withColumn("ends", array(*end_states).cast("array<int>"))
        .withColumn("starts", coalesce(lag("ends").over(order), lit([0, 1])))
        .drop("step", "flips")
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's ``entry`` quote state and record offsets within and across files."""
    file_window = Window.partitionBy("file").orderBy("start")
    export_window = Window.orderBy(*_SPLIT_KEY)
    record_count = col("own")
    file_running_count = col("records_before") + col("own")
    earlier_headers = count_if(col("start") == 0).over(export_window) - 1
    return (
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            max_by(struct(col("ends").alias("step"), "records"), "serial").alias("last")
        )
        .select(*_SPLIT_KEY, "last.*")
        .transform(_with_quote_states, file_window)
        .withColumns({"entry": col("starts")[0], "quoted_after": col("ends")[0]})
        .withColumn("is_last", lead("start").over(file_window).isNull())
        .withColumn("own", get("records", "entry"))
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .withColumn(
            "earlier_records",
            F.sum(record_count).over(export_window)
            - file_running_count
            - earlier_headers,
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into the ``text`` of each ``record``. Only multiline records are shuffled."""
    key = ["file", "earlier_records", "record"]
    numbered = lines.withColumn(
        "record", col("records_before") + get("records", "entry")
    )
    is_multiline = get("starts", "entry") + get("ends", "entry") > 0
    sorted_lines = sort_array(collect_list(struct("serial", "text")))
    multiline_records = (
        numbered.filter(is_multiline)
        .groupBy(*key)
        .agg(array_join(sorted_lines["text"], "\n"))
    )
    return (
        numbered.filter(~is_multiline & col("counts"))
        .select(*key, "text")
        .union(multiline_records)
    )
