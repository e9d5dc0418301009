"""Build a bounded sample of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, count, xxhash64

from tallyhaul.operators.skew import apply_join_hint
from tallyhaul.storage.scratch import materialize, materialize_with_metrics


def sample_labelled_docs(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` has two columns: id and label. Null ids and labels other than 0 and 1 are ignored.
    Duplicate ids are reduced to one row with the highest label and the last text in sort order.
    """
    labelled_ids, metrics = materialize_with_metrics(
        _deduplicate_labels(labels).join(texts.select("doc_id").distinct(), "doc_id"),
        labelled=count("*"),
    )
    # Pre-filter to hashes that could be among the lowest, since the final top-N runs in one task.
    fraction = min((2 * max_rows + 100) / max(metrics["labelled"], 1), 1.0)
    id_hash = xxhash64("doc_id")
    sample = (
        labelled_ids.filter(id_hash <= (fraction - 0.5) * 2.0**64)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    return materialize(
        texts.join(apply_join_hint(sample, max_rows), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def deduplicate_labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``label`` per group of labelled documents with identical text.

    Each group keeps its minimum id and its majority label, with ties resolved to 1.
    """
    return (
        texts.select("doc_id", xxhash64("text").alias("digest"))
        .distinct()
        .groupBy("doc_id")
        .agg(bit_xor("digest").alias("digest"))
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (avg("label") >= 0.5).cast("int").alias("label"),
        )
        .drop("digest")
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.toDF("doc_id", "label")
        .selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
