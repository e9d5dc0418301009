"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the tables ``documents``, ``labels`` and ``benchmark``. The classifiers are
trained on its labelled documents, regardless of what earlier stages have removed.

All stages but the last preserve the schema of ``docs``, including any extra columns. They filter
by ``doc_id``: rows with the same id are kept or dropped together, and rows with a null id are
dropped. Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.llm.corpus import (
    score_corpus_quality,
    build_packing_plan,
    read_corpus,
    read_labelled_docs,
)
from tallyhaul.llm.decontamination import find_overlaps
from tallyhaul.llm.filtering import deduplicate_by_class, without
from tallyhaul.llm.jaccard_join import near_duplicates
from tallyhaul.llm.toxicity import fit_toxicity, score_toxicity
from tallyhaul.session import build_session
from tallyhaul.storage.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being high quality is below 0.5."""
    return without(
        docs,
        score_corpus_quality(docs, *read_labelled_docs(spark, sf_dir)).filter(
            "NOT keep"
        ),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher."""
    model = fit_toxicity(*read_labelled_docs(spark, sf_dir))
    return without(docs, score_toxicity(docs, model).filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return deduplicate_by_class(docs, near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return without(docs, find_overlaps(docs, read_corpus(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` in order, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
