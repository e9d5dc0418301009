"""Cluster free-text error messages into recurring failure causes.

Messages are normalized to templates in three steps. First, quoted values and tokens containing
digits are masked. Next, tokens that take many values across otherwise identical lines are masked.
Finally, lines are deduplicated within each message, so stack traces that differ only in depth
share a template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhaul.audit.events import is_end_event
from tallyhaul.audit.names import FAILED
from tallyhaul.operators.dedup import keep_last
from tallyhaul.operators.skew import salted_join
from tallyhaul.storage.scratch import materialize

WILDCARD = "<*>"
NO_MESSAGE = "(no message)"

_QUOTED_TEXT_PATTERN = r"«[^«»\n]*+»|\"[^\"\n]*+\"|(?<!\w)'[^'\n]*+'"
_TOKEN_WITH_DIGITS_PATTERN = r"(?<![\w.:-])(?=[\w.:-]*\d)[\w-]++(?:[.:][\w-]++)*+"


def failed_attempts(stage_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per attempt whose latest status is failed. Events override stored rows."""
    common_cols = "stage_run_id", "run_id", "stage_name", "status", "error_message"
    stored = stage_runs.select(
        *common_cols, coalesce("finished_at", "started_at").alias("failed_at")
    )
    end_events = events.filter(is_end_event()).select(
        *common_cols, col("event_at").alias("failed_at"), "event_id"
    )
    outcomes = stored.unionByName(end_events, allowMissingColumns=True)
    latest = keep_last(outcomes, ["stage_run_id"], "event_id")
    return latest.filter(col("status") == FAILED).drop("status", "event_id")


def cluster_failure_causes(failures: DataFrame, min_variants: int = 5) -> DataFrame:
    """Return failure counts, first and last seen times and the latest message per ``template``."""
    masked = regexp_replace(
        "error_message",
        f"{_QUOTED_TEXT_PATTERN}|{_TOKEN_WITH_DIGITS_PATTERN}",
        WILDCARD,
    )
    normalized = regexp_replace(masked, r"[^\S\n]+", " ")
    lines = regexp_extract_all(normalized, lit(r"\S(?:[^\n]*\S)?"), 0)
    lines_or_default = when(array_size(lines) > 0, lines).otherwise(lit([NO_MESSAGE]))
    failures = materialize(
        failures.withColumn("lines", array_distinct(lines_or_default))
    )
    attempt_lines = failures.select(
        "stage_run_id", posexplode("lines").alias("place", "line")
    )
    patterns = _extract_line_patterns(
        attempt_lines.select("line").distinct(), min_variants
    )
    templates = (
        salted_join(attempt_lines, patterns, ["line"])
        .groupBy("stage_run_id")
        .agg(
            array_join(array_distinct(_collect_in_order("pattern")), " | ").alias(
                "template"
            )
        )
    )
    return (
        failures.join(templates, "stage_run_id")
        .groupBy("template")
        .agg(
            count("*").alias("failure_count"),
            count_distinct("run_id").alias("run_count"),
            F.min("failed_at").alias("first_seen"),
            F.max("failed_at").alias("last_seen"),
            max_by("error_message", "stage_run_id").alias("example"),
        )
        .orderBy(desc("failure_count"), "template")
    )


def _extract_line_patterns(lines: DataFrame, min_variants: int) -> DataFrame:
    """Map each distinct ``line`` to a ``pattern``, masking words that vary in the same context."""
    # The line hash is the XOR of its word hashes, so XORing one out gives the hash of the rest.
    word_hashes = transform("words", lambda word, pos: xxhash64(pos, word))
    line_hash = aggregate(
        word_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    words = materialize(
        lines.withColumn("words", split("line", " "))
        .select(md5("line").alias("line_id"), line_hash.alias("context"), "words")
        .select("line_id", "context", posexplode("words").alias("place", "word"))
        .withColumn("context", col("context").bitwiseXOR(xxhash64("place", "word")))
    )
    variable_contexts = (
        words.groupBy("context").count().filter(col("count") >= min_variants)
    )
    # Skip single-word lines: they have no context and would collapse to a bare wildcard.
    is_masked = col("count").isNotNull() & (col("context") != 0)
    patterns = (
        salted_join(words, variable_contexts, ["context"], "left")
        .withColumn("word", when(is_masked, WILDCARD).otherwise(col("word")))
        .groupBy("line_id")
        .agg(array_join(_collect_in_order("word"), " ").alias("pattern"))
    )
    return lines.join(patterns, md5("line") == col("line_id")).select("line", "pattern")


def _collect_in_order(column: str) -> Column:
    """Aggregate ``column`` into an array ordered by position in the line or message."""
    return sort_array(collect_list(struct("place", column)))[column]
