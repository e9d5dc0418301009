"""Read whole text files, one row per file."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, regexp_replace

from tallyhaul.operators.ordering import PrecedingSum, add_global_running_aggregates
from tallyhaul.operators.skew import MAX_LOOKUP_ROWS, apply_join_hint
from tallyhaul.storage.scratch import materialize


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read files under a path as ``file_id, file_name, content``, numbered from 1 in name order.

    IDs come from Spark's existing file listing. Scans skip zero-byte files, so those are added
    from the listing with null content.
    """
    texts = spark.read.text(path, wholetext=True)
    listing = _list_numbered_files(texts)
    file_name = _normalize_uri("_metadata.file_path")
    # Unlike the text reader, binaryFile can return a file's name without reading its content.
    non_empty_files = spark.read.format("binaryFile").load(path).select(file_name)
    return (
        texts.select(file_name, col("value").alias("content"))
        .join(apply_join_hint(listing, listing.count()), "file_name")
        .unionByName(
            listing.join(non_empty_files, "file_name", "left_anti"),
            allowMissingColumns=True,
        )
        .select("file_id", "file_name", "content")
    )


def _list_numbered_files(scan: DataFrame) -> DataFrame:
    """Number the files in the scan's file index without passing the listing through Python."""
    spark = scan.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    names = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    sorted_names = names.select(_normalize_uri("value")).orderBy("file_name")
    indexed = materialize(
        sorted_names.withColumn("serial", monotonically_increasing_id())
    )
    block_count = math.ceil(input_files.size() / MAX_LOOKUP_ROWS)
    offsets = add_global_running_aggregates(
        indexed, ["serial"], {"earlier": PrecedingSum(lit(1))}, block_count
    )
    return materialize(offsets.selectExpr("earlier + 1 AS file_id", "file_name"))


def _normalize_uri(uri: str) -> Column:
    """Normalize URIs without a host, which Spark reports as either ``file:///a`` or ``file:/a``."""
    return regexp_replace(uri, "^([^:/]+):///", "$1:/").alias("file_name")
