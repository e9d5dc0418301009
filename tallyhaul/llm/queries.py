"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha1

from tallyhaul.llm import warc
from tallyhaul.llm.corpus import (
    score_corpus_quality,
    build_packing_plan,
    read_corpus,
    read_labelled_docs,
    get_tokenizer_path,
)
from tallyhaul.llm.decontamination import find_overlaps, flag_contaminated
from tallyhaul.llm.jaccard_join import near_duplicates
from tallyhaul.llm.lm_scoring import score_texts
from tallyhaul.llm.sharding import assign_shards, build_even_layout, shard_for_key
from tallyhaul.llm.token_counts import count_tokens, read_piece_scores
from tallyhaul.llm.top_k import quantize, top_k_inner_products
from tallyhaul.llm.toxicity import fit_toxicity, score_toxicity
from tallyhaul.storage.scratch import create_temp_folder

SHARDS = 40

_RECORD_OVERHEAD_BYTES = 16


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a quarter of the labels out of training."""
    docs, labels = read_labelled_docs(spark, data_dir)
    scores = score_toxicity(docs, fit_toxicity(docs, labels.filter(~_is_holdout(4))))
    return scores.select(
        "doc_id", _is_holdout(4).alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unigram tokens per document using a 32,000-piece vocabulary."""
    piece_scores = read_piece_scores(get_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_corpus(spark, data_dir, "documents"), piece_scores)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by inner product for every 100th embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, find_overlaps(docs, benchmark))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards, and report its shard after resharding to 41."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    digests = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = shard_for_key(col("doc_id"), build_even_layout(SHARDS + 1))
    return assign_shards(digests, build_even_layout(SHARDS)).withColumn(
        "grown_shard", new_shard
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using its text and priors for its source and language."""
    docs, labels = read_labelled_docs(spark, data_dir)
    return score_corpus_quality(docs, docs, labels)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into as few 1,024-token sequences as the search can find."""
    return build_packing_plan(read_corpus(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, read them back and hash each full payload."""
    archive_dir = create_temp_folder(spark)
    index = warc.write_archive(read_corpus(spark, data_dir, "pages"), archive_dir)
    digests = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = warc.read_records(index, archive_dir).withColumns(digests)
    resolved = warc.resolve_revisits(
        records.drop("payload", "header_lines", "url"), list(digests)
    )
    return resolved.select("page_id", *digests, "record_type", "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model trained on six sevenths of the corpus."""
    return score_texts(read_corpus(spark, data_dir, "documents"), _is_holdout(7))


def _is_holdout(n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
