"""Tests for sinks: read consistency during and after failed writes, and file cleanup."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logtally import workspace
from logtally.files import FileStore, list_input_files, list_files
from logtally.sinks.folders import SnapshotFolder, save_parquet, swap_in
from logtally.sinks.ledger import Ledger
from logtally.sinks.versioned import (
    COMPACTION_THRESHOLD,
    UpdateId,
    Partitioning,
    VersionedTable,
    by_hour,
    read_versioned,
    sum_rollup,
)
from tests.support import (
    fail_nth_move,
    snapshot_files,
    create_df,
    list_entry_names,
    collect_rows,
)


def counts(spark, **counts_by_day):
    return create_df(spark, counts_by_day.items(), "day string, connection_count long")


def with_failing_column(df):
    return df.withColumn(
        "connection_count", F.raise_error("made up for the test").cast("long")
    )


def read_stored_counts(spark, folder):
    return dict(collect_rows(spark.read.parquet(str(folder))))


def open_table(spark, folder, **options):
    table = VersionedTable(
        spark, str(folder), Partitioning("part", F.col("day")), **options
    )
    table.create(counts(spark).schema, sum_rollup("day"))
    return table


def add(table, df, sequence):
    table.add(df, UpdateId("test", sequence))


def test_overwrite_backs_up_existing_folder(spark, tmp_path):
    save_parquet(counts(spark, mon=1), str(tmp_path / "out"))
    save_parquet(counts(spark, tue=2), str(tmp_path / "out"))
    assert list_entry_names(tmp_path) == ["_replaced", "out"]
    assert read_stored_counts(spark, tmp_path / "out") == {"tue": 2}
    assert [
        read_stored_counts(spark, backup)
        for backup in (tmp_path / "_replaced").iterdir()
    ] == [{"mon": 1}]


def test_failed_write_leaves_folder_unchanged(spark, tmp_path):
    save_parquet(counts(spark, mon=1), str(tmp_path / "out"))
    files_before = snapshot_files(tmp_path / "out")
    with pytest.raises(Exception, match="made up for the test"):
        save_parquet(
            with_failing_column(counts(spark, tue=2).repartition(1)),
            str(tmp_path / "out"),
        )
    assert list_entry_names(tmp_path) == ["out"]
    assert snapshot_files(tmp_path / "out") == files_before


def test_failed_swap_restores_original_folder(spark, tmp_path):
    save_parquet(counts(spark, mon=1), str(tmp_path / "out"))
    with pytest.raises(Exception, match="missing"):
        swap_in(FileStore(spark), str(tmp_path / "missing"), str(tmp_path / "out"))
    assert read_stored_counts(spark, tmp_path / "out") == {"mon": 1}


def test_snapshots_delete_only_their_own_files(spark, tmp_path):
    folder = tmp_path / "out"
    counts(spark, foreign=9).write.parquet(str(folder))
    snapshots = SnapshotFolder(spark, str(folder))
    for total in (1, 2, 3):
        snapshots.replace(counts(spark, mon=total))
        assert read_stored_counts(spark, folder) == {"mon": total}
    assert list_entry_names(tmp_path) == ["_replaced", "out"]
    assert [
        read_stored_counts(spark, backup)
        for backup in (tmp_path / "_replaced").iterdir()
    ] == [{"foreign": 9}]


@pytest.mark.parametrize("after_a_restart", [False, True])
@pytest.mark.parametrize("failing_rename", [0, 1])
def test_failed_rename_preserves_previous_snapshot(
    spark, tmp_path, monkeypatch, failing_rename, after_a_restart
):
    folder = tmp_path / "out"
    snapshots = SnapshotFolder(spark, str(folder))
    snapshots.replace(counts(spark, mon=1, tue=1).repartition(2))
    if after_a_restart:
        snapshots = SnapshotFolder(spark, str(folder))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        fail_nth_move(patch, failing_rename)
        snapshots.replace(counts(spark, mon=2, tue=2).repartition(2))
    assert read_stored_counts(spark, folder) == {"mon": 1, "tue": 1}
    snapshots.replace(counts(spark, mon=3))
    assert read_stored_counts(spark, folder) == {"mon": 3}
    assert not any(tmp_path.glob("*_tmp_*"))


def test_snapshot_replace_backs_up_externally_added_file(spark, tmp_path):
    snapshots = SnapshotFolder(spark, str(tmp_path / "out"))
    snapshots.replace(counts(spark, mon=1))
    (tmp_path / "out" / "_remark").write_text("mine")
    snapshots.replace(counts(spark, mon=2))
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/_remark")] == [
        "mine"
    ]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert collect_rows(table.read()) == []
    add(table, counts(spark, mon=1, tue=2), 0)
    pre_merge_version = table.version()
    pre_merge_df = table.read()
    table.merge(counts(spark, tue=5, wed=1), sum_rollup("day"), UpdateId("test", 1))
    assert dict(collect_rows(table.read())) == {"mon": 1, "tue": 7, "wed": 1}
    assert table.version().folders["part=tue"] == table.version().folders["part=wed"]
    assert table.version().folders["part=mon"] == pre_merge_version.folders["part=mon"]
    assert dict(collect_rows(pre_merge_df)) == {"mon": 1, "tue": 2}


def test_update_is_applied_exactly_once_after_failed_attempt(spark, tmp_path):
    add(open_table(spark, tmp_path), counts(spark, mon=1), 0)
    with pytest.raises(Exception, match="made up for the test"):
        add(
            open_table(spark, tmp_path),
            with_failing_column(counts(spark, mon=2).repartition(1)),
            1,
        )
    assert dict(collect_rows(read_versioned(spark, str(tmp_path)))) == {"mon": 1}
    for sequence in (1, 1, 0):
        add(open_table(spark, tmp_path), counts(spark, mon=2), sequence)
    assert dict(collect_rows(read_versioned(spark, str(tmp_path)))) == {"mon": 3}


def test_writer_deletes_only_its_own_superseded_files(spark, tmp_path):
    add(open_table(spark, tmp_path), counts(spark, mon=1), 0)
    table = open_table(spark, tmp_path, grace=timedelta(0))
    add(table, counts(spark, mon=1, tue=1), 1)
    for sequence in range(2, COMPACTION_THRESHOLD):
        add(table, counts(spark, mon=1), sequence)
    retained_partitions = [
        (int(path.parent.name.split("_")[1]), path.name)
        for path in tmp_path.glob("*/part=*")
    ]
    assert sorted(retained_partitions) == [
        (1, "part=mon"),
        (2, "part=tue"),
        (COMPACTION_THRESHOLD + 1, "part=mon"),
    ]
    assert dict(collect_rows(table.read())) == {"mon": COMPACTION_THRESHOLD, "tue": 1}
    first_run_paths = [
        *sorted(tmp_path.glob("_versions/*[01].json")),
        *tmp_path.glob("*_1_0_*/p*"),
    ]
    assert table.outdated() == list(map(str, first_run_paths))


def test_compaction_leaves_one_stored_row_per_key(spark, tmp_path):
    for sequence in range(2):
        add(open_table(spark, tmp_path), counts(spark, mon=1, tue=sequence), sequence)
    table = VersionedTable(spark, str(tmp_path))
    table.fold()
    files = table.read().inputFiles()
    assert sorted(collect_rows(spark.read.parquet(*files))) == [("mon", 2), ("tue", 1)]
    assert collect_rows(table.read(["part=tue"])) == [("tue", 1)]


def test_empty_update_is_committed_without_data_folder(spark, tmp_path):
    table = open_table(spark, tmp_path)
    add(table, counts(spark), 0)
    assert table.version().contains(UpdateId("test", 0))
    assert list_entry_names(tmp_path) == ["_versions"]


def test_table_rejects_partitioning_change(spark, tmp_path):
    add(open_table(spark, tmp_path), counts(spark, mon=1), 0)
    with pytest.raises(ValueError, match="not partitioned by utc_hour"):
        VersionedTable(spark, str(tmp_path), by_hour("day")).create(
            counts(spark).schema
        )


def test_reading_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_versioned(spark, str(tmp_path))


def test_ledger_commits_only_first_of_two_concurrent_runs(spark, tmp_path):
    first_ledger, second_ledger = (Ledger.load(spark, str(tmp_path)) for _ in range(2))
    with first_ledger.adding(["a.csv"]):
        pass
    with pytest.raises(FileExistsError), second_ledger.adding(["a.csv", "b.csv"]):
        pass
    files_df = create_df(spark, [("a.csv",), ("b.csv",)], "file string")
    assert Ledger.load(spark, str(tmp_path)).uncovered(files_df) == ["b.csv"]
    assert len(list_entry_names(tmp_path)) == 1


def test_file_names_round_trip_through_uri_encoding(spark, tmp_path):
    folder = tmp_path / "d\u00e9j\u00e0 vu"
    folder.mkdir()
    (folder / "50% + more.txt").write_text("line")
    assert list_input_files(spark.read.text(str(folder)), str(folder)) == [
        "50% + more.txt"
    ]
    assert collect_rows(list_files(spark, str(folder))) == [("50% + more.txt", 4)]


def test_intermediate_data_is_written_to_shared_folder(spark, shared_dir):
    assert Path(workspace.create_scratch_folder(spark, "test")).parent == shared_dir
    df = workspace.materialize(counts(spark, mon=1))
    assert collect_rows(df) == [("mon", 1)]
    assert {uri.startswith(shared_dir.as_uri()) for uri in df.inputFiles()} == {True}


def test_workspace_keeps_only_its_result(spark, shared_dir):
    entries_before = set(list_entry_names(shared_dir))
    with workspace.Workspace(spark) as ws:
        intermediate_df = ws.keep(counts(spark, mon=1))
        result_df = ws.result(intermediate_df.union(intermediate_df))
    assert collect_rows(result_df) == [("mon", 1)] * 2
    assert len(set(list_entry_names(shared_dir)) - entries_before) == 1


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(
        workspace, "SHARED_FOLDER_SETTING", "spark.setting.that.is.unset"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        workspace.shared_folder(spark)
