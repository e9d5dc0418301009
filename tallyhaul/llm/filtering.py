"""Filter documents using rejected ids and duplicate class assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count

from tallyhaul.operators.skew import apply_join_hint
from tallyhaul.storage.scratch import materialize


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns.

    Rows with the same id are kept or dropped together. Rows with a null id are always dropped,
    since they cannot be matched to a filtering decision. Texts are shuffled only if there are too
    many rejected ids to broadcast.
    """
    ids = materialize(rejected.select("doc_id").distinct())
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.join(
        apply_join_hint(ids, ids.count()),
        valid_docs["doc_id"] == ids["doc_id"],
        "left_anti",
    )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep each class's canonical document (``doc_id == class_id``), dropping duplicate rows."""
    is_canonical = bool_or(col("doc_id") == col("class_id"))
    id_stats = classes.groupBy("doc_id").agg(
        is_canonical.alias("leads"), count("*").alias("times")
    )
    duplicate_ids = materialize(id_stats.filter("NOT leads OR times > 1"))
    unique_docs = without(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("leads")
    num_repeated = repeated_ids.count()
    if not num_repeated:
        return unique_docs
    copies = docs.join(
        apply_join_hint(repeated_ids, num_repeated),
        docs["doc_id"] == repeated_ids["doc_id"],
        "semi",
    )
    return unique_docs.union(copies.dropDuplicates(["doc_id", "text"]))
