"""Tests for snapshots, ledgers and scratch storage."""

from __future__ import annotations

import json
import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from tallyhaul.storage import bucketed, folded
from tallyhaul.storage.files import Folder
from tallyhaul.storage.ledger import Ledger
from tallyhaul.storage.monthly import MonthlySnapshot
from tallyhaul.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_temp_folder,
)
from tallyhaul.storage.snapshot import Snapshot
from tests.awkward import frame
from tests.compare import assert_rows

IDS_SCHEMA = "id bigint"
MONTHLY_SCHEMA = "id bigint, year_month string"


@pytest.fixture
def table(spark, tmp_path) -> Snapshot:
    table = Snapshot(spark, str(tmp_path / "table"), IDS_SCHEMA)
    table.replace(spark.range(1))
    return table


def test_draft_is_not_visible_until_committed(spark, table):
    draft = table.draft(spark.range(5, 7), highest=F.max("id"))
    assert (draft.row_count, draft.metrics) == (2, {"highest": 6})
    assert_rows(table.read(), [(0,)])
    table.commit(draft, reason="reload")
    assert_rows(table.read(), [(5,), (6,)])
    assert table.version().notes == {"reason": "reload"}
    assert_rows(table.read(1), [(0,)])
    assert_rows(table.read(0), [])


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert_rows(table.read(), [(0,)])


def test_version_returns_latest_after_each_publish(table):
    for number in range(2, 12):
        assert table.publish([]).number == table.version().number == number


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    copy = Snapshot(
        spark, str(shutil.copytree(table.path, tmp_path / "copy")), IDS_SCHEMA
    )
    assert all("/copy/" in name for name in copy.read().inputFiles())
    assert_rows(copy.read(), [(0,)])


def test_unused_folders_are_listed_but_not_deleted(spark, table):
    initial_folders = table.version().folders
    uncommitted_folders = table.draft(spark.range(1)).folders
    table.replace(spark.range(2))
    assert table.unused_folders(kept_versions=5) == uncommitted_folders
    assert table.unused_folders() == sorted([*initial_folders, *uncommitted_folders])
    assert_rows(table.read(1), [(0,)])
    with pytest.raises(ValueError, match="current version"):
        table.unused_folders(kept_versions=0)


def test_ledger_appends_runs_and_rerun_overwrites_only_its_own_rows(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), IDS_SCHEMA)
    for run_id in ("007", "7", "../a b*"):
        ledger.record(run_id, spark.range(1))
    ledger.record("007", spark.range(0))
    assert_rows(ledger.read().select("run_id", "id"), [("7", 0), ("../a b*", 0)])
    assert all("/run-7/" in name for name in ledger.read_run("7").inputFiles())
    assert_rows(ledger.read_run("never"), [])


def test_ledger_reads_thousands_of_runs_without_opening_each_on_driver(
    spark, tmp_path, monkeypatch
):
    ledger = Ledger(spark, str(tmp_path), IDS_SCHEMA)
    ledger.record("0", spark.range(1))
    for number in range(1, 2_000):
        run_dir = tmp_path / f"run-{number}"
        manifest = {"folders": [f"<table>/data/{number}"]}
        for folder in (f"data/{number}", "versions"):
            (run_dir / folder).mkdir(parents=True)
        arrow_table = pa.table({"run_id": [str(number)], "id": [number]})
        pq.write_table(arrow_table, run_dir / f"data/{number}/part.parquet")
        (run_dir / "versions/0000000001.json").write_text(json.dumps(manifest))
    monkeypatch.delattr(Folder, "read_text")
    assert_rows(
        ledger.read().drop("loaded_at"),
        [(str(number), number) for number in range(2_000)],
    )


def test_replace_months_overwrites_only_specified_partitions(spark, tmp_path):
    table = MonthlySnapshot(spark, str(tmp_path), MONTHLY_SCHEMA, ["id"])
    initial_rows = [
        (3, "2024-01"),
        (1, "2024-01"),
        (2, "2024-01"),
        (4, "2024-02"),
        (5, "2024-03"),
    ]
    january_folder = table.replace(frame(spark, initial_rows, MONTHLY_SCHEMA)).folders[
        0
    ]
    table.replace_months(
        {"2024-02", "2024-03"}, frame(spark, [(6, "2024-03")], MONTHLY_SCHEMA)
    )
    assert_rows(table.read(), [*initial_rows[:3], (6, "2024-03")])
    assert january_folder in table.version().folders
    assert table.months_changed_since(1) == {"2024-02", "2024-03"}
    files = [
        pq.ParquetFile(path).read() for path in Path(january_folder).glob("*.parquet")
    ]
    assert [file["id"].to_pylist() for file in files] == [[1, 2, 3]]
    with pytest.raises(ValueError, match="2024-01"):
        table.replace_months(
            {"2024-02", "2024-03"}, frame(spark, initial_rows, MONTHLY_SCHEMA)
        )


def test_merge_on_read_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(folded, "MERGE_EVERY", 2)
    table = folded.MergeOnReadTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_id
    )
    drafts = (
        table.draft(spark.range(n).withColumn("n", lit(1))) for n in (1, 2, 3, 1, 1, 2)
    )
    versions = [table.commit(draft) for draft in drafts]
    assert [len(version.folders) for version in versions] == [1, 1, 2, 1, 2, 2]
    assert versions[5].folders[0] == versions[3].folders[0]
    assert_rows(table.read(4), [(0, 4), (1, 2), (2, 1)])
    assert_rows(table.read(), [(0, 6), (1, 3), (2, 1)])


def test_key_lookup_handles_folders_with_different_bucket_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "BUCKET_ROWS", 2)
    table = bucketed.BucketedTable(
        spark, str(tmp_path), IDS_SCHEMA, lambda df: df.distinct(), "id"
    )
    for size in (3, 40, 100):
        table.commit(table.draft(spark.range(size)))
    lookup_keys = spark.range(2, 150, 35)
    assert_rows(
        table.read_matching(lookup_keys), [(2,), (2,), (2,), (37,), (37,), (72,)]
    )
    assert_rows(table.read_matching(lookup_keys, 1), [(2,)])
    assert table.read_buckets(lookup_keys).count() < 40
    assert table.read_matching(spark.range(999)).count() == 143
    assert_rows(table.read(), spark.range(100).collect())


def test_bucket_lookup_uses_partition_pruning(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(bucketed, "BUCKET_ROWS", 2)
    table = bucketed.BucketedTable(
        spark, str(tmp_path), IDS_SCHEMA, lambda df: df.distinct(), "id"
    )
    table.commit(table.draft(spark.range(40)))
    table.read_buckets(spark.range(2)).explain()
    assert "PartitionFilters: [bucket" in capsys.readouterr().out
    assert_rows(table.read_buckets(spark.range(0)), [])
    for file in tmp_path.rglob("bucket=*/*.parquet"):
        ids = pq.ParquetFile(file).read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in name for name in files)


def test_cluster_never_falls_back_to_local_folder():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_temp_folder(cluster_session)
