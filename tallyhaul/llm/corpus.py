"""Corpus table readers and the settings shared by the queries and the pipeline.

- ``documents``: ``doc_id``, ``text``, ``lang`` and ``source``.
- ``labels``: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents.
- ``benchmark``: ``item_id`` and ``text``.
- ``embeddings``: ``vec_id`` and ``embedding``.
- ``pages``: ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhaul.llm.packing import split_documents, pack_pieces
from tallyhaul.llm.quality import fit_quality, score_quality
from tallyhaul.sources.tables import table_path

END_ID = 2


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_labelled_docs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the documents and labels used to train the classifiers."""
    return [read_corpus(spark, data_dir, name) for name in ("documents", "labels")]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_corpus_quality(
    docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Score the quality of documents without URLs, using source as host and language as section."""
    return score_quality(
        docs, fit_quality(labelled_docs, labels), col("source"), col("lang")
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence, with a token ID checksum."""
    chunks = split_documents(docs, get_tokenizer_path("byte_bpe_50k.json"), END_ID)
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
