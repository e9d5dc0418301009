"""End-to-end pipeline tests on the sample corpus with injected defects and edge-case rows."""

from __future__ import annotations

from pyspark.sql.functions import col

import corpus_pipeline
from tallyhaul.llm.filtering import deduplicate_by_class, without
from tallyhaul.llm.corpus import read_corpus
from tallyhaul.storage.scratch import materialize
from tests.awkward import frame
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, add_conflicting_columns


def collect_doc_ids(docs) -> list[int]:
    return [row.doc_id for row in docs.select("doc_id").collect()]


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs, labels, benchmark = (
        read_corpus(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    benchmark_texts = [item.text for item in benchmark.collect()]
    clean_docs = docs.join(
        labels.filter("quality = 1 AND toxic = 0"), "doc_id"
    ).orderBy("doc_id")
    texts = (
        row.text
        for row in clean_docs.filter("lang = 'en' AND n_chars > 2000").collect()
    )
    clean_texts = [
        text for text in texts if not any(item in text for item in benchmark_texts)
    ][:4]
    # Synthetic defects, keyed by the stage that should filter them out.
    defects = {
        "quality": {101: clean_texts[0].upper().replace(" ", "!! ")},
        "toxicity": {102: f"{clean_texts[1]} idiot moron scum."},
        "near_duplicates": {103: clean_texts[3], 104: f"{clean_texts[3]} The end."},
        "decontamination": {105: f"{clean_texts[2]}\n{benchmark_texts[0]}"},
        "packing": {},
    }
    cases = [
        (100, clean_texts[3]),
        (100, clean_texts[3]),
        *(c for s in defects.values() for c in s.items()),
    ]
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in [*cases, *EDGE_CASE_DOCS]
    ]
    docs = add_conflicting_columns(spark.createDataFrame(rows, docs.schema))
    columns = docs.columns
    expected_ids = {doc_id for doc_id, _ in cases}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        expected_ids -= defects[name].keys()
        assert (
            set(collect_doc_ids(docs.filter("doc_id BETWEEN 100 AND 200")))
            == expected_ids
        ), name
    assert collect_doc_ids(docs.filter("doc_id = 100 AND piece = 0")) == [100]


def test_empty_corpus_produces_no_sequences(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])


def test_filtering_and_deduplication_are_keyed_on_doc_id(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (None, "d")]
    )
    assert sorted(collect_doc_ids(without(docs, docs.filter(col("text") == "b")))) == [
        1,
        1,
        2,
    ]
    classes = frame(
        spark, [(1, 1), (1, 1), (2, 1), (3, 3), (3, 3)], "doc_id int, class_id int"
    )
    deduplicated_df = deduplicate_by_class(docs, classes).select("doc_id", "text")
    assert_rows(deduplicated_df, [(1, "a"), (3, "b"), (3, "c")])
