"""Tests that compaction preserves rows, recovers from interruptions and skips ineligible folders."""

import random
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logtally.maintenance import compaction
from logtally.maintenance.compaction import (
    compact_json,
    compact_parquet,
    compact_subfolders,
    write_parquet_copy,
)
from logtally.maintenance.live_compaction import compact_new_files, read_compacted
from logtally.operators.fingerprints import compute_fingerprint
from logtally.streaming.outputs import AppendOutput
from logtally.streaming.supervisor import run_available_now, run_outputs
from tests.support import (
    collect_row_counts,
    snapshot_files,
    create_df,
    list_entry_names,
    collect_rows,
    parse_utc,
)

# Synthetic lines: duplicates, a field in only one file, a mistyped count, and a truncated line.
JSON_LINES = [
    *['{"ip":"a","connection_count":1}'] * 3,
    '{"connection_count":"2","collector":"b"}',
    '{"ip":"Nébula","torn":',
]


def write_small_parquet_files(folder, files=7, rows_per_file=9):
    folder.mkdir(parents=True, exist_ok=True)
    existing_count = len(list_entry_names(folder))
    for file_index in range(existing_count, existing_count + files):
        rows = [
            {
                "window": {"start": parse_utc("2025-03-01")},
                "ip": ["a", None][i % 2],
                "count": file_index,
            }
            for i in range(rows_per_file)
        ]
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{file_index}.parquet")
    return str(folder)


def write_small_json_files(folder):
    folder.mkdir(parents=True)
    for file_index, line in enumerate(JSON_LINES):
        (folder / f"{file_index}.json").write_text(line, encoding="utf-8")
    return str(folder)


def read_compacted_lines(folder):
    (compacted_file,) = (folder / "compacted").glob("*.json")
    return Counter(compacted_file.read_text(encoding="utf-8").splitlines())


def read_row_counts(spark, folder):
    return collect_row_counts(spark.read.parquet(folder))


@pytest.mark.parametrize(
    ("files", "rows_per_file", "after"), [(7, 9, 4), (5, 1, 4), (1, 3, 3)]
)
def test_parquet_compacts_to_four_files_or_one_per_row(
    spark, tmp_path, files, rows_per_file, after
):
    folder = write_small_parquet_files(tmp_path / "out", files, rows_per_file)
    before = read_row_counts(spark, folder)
    result = compact_parquet(spark, folder)
    assert (result.status, result.files_after) == ("compacted", after)
    assert read_row_counts(spark, folder) == before
    assert compact_parquet(spark, folder).status == "unchanged"
    assert list_entry_names(tmp_path) == ["_replaced", "out"]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_target_file_size_determines_file_count(spark, tmp_path, file_format):
    rng = random.Random(3)
    folder = tmp_path / "out"
    target_bytes = 20_000
    folder.mkdir()
    # Mix tiny files, highly compressible files, and a few rows close to the target size.
    for file_index in range(30):
        values = [rng.randbytes(8).hex() for _ in range(file_index * 10)] + [
            "same" * 20
        ] * 50
        values += [rng.randbytes(9_000).hex() for _ in range(6 * (file_index == 0))]
        if file_format == "json":
            (folder / f"{file_index}.json").write_text(
                "".join(f'{{"a":"{value}"}}\n' for value in values)
            )
        else:
            pq.write_table(pa.table({"a": values}), folder / f"{file_index}.parquet")
    before = collect_row_counts(spark.read.load(str(folder), file_format))
    (result,) = compact_subfolders(spark, [str(tmp_path)], target_bytes)
    file_sizes = [
        path.stat().st_size for path in Path(result.copy).glob(f"*.{file_format}")
    ]
    assert (
        4
        < result.files_after
        == len(file_sizes)
        <= 1 + 2 * sum(file_sizes) / target_bytes
    )
    assert max(file_sizes) <= 2 * target_bytes
    assert collect_row_counts(spark.read.load(result.copy, file_format)) == before
    assert [
        rerun.status
        for rerun in compact_subfolders(spark, [str(tmp_path)], target_bytes)
    ] == ["unchanged"]
    (default_result,) = compact_subfolders(spark, [str(tmp_path)])
    assert default_result.files_after == {"parquet": 4, "json": 1}[file_format]


@pytest.mark.parametrize(
    ("schema", "one", "other"),
    [
        ("a string, b string", ("x", None), (None, "x")),
        ("a struct<b:string, c:string>", (("x", None),), ((None, "x"),)),
        ("a array<string>", (["x", None],), ([None, "x"],)),
    ],
)
def test_fingerprint_is_sensitive_to_null_position(spark, schema, one, other):
    assert compute_fingerprint(create_df(spark, [one], schema)) != compute_fingerprint(
        create_df(spark, [other], schema)
    )


def test_unchanged_json_folder_triggers_no_spark_job(spark, tmp_path):
    folder = write_small_json_files(tmp_path / "out")
    field_names = compact_json(spark, folder).members
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup("unchanged", "")
    try:
        assert compact_json(spark, folder).members == field_names
        assert get_job_ids("unchanged") == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_parquet_compaction_merges_schemas(spark, tmp_path):
    folder = write_small_parquet_files(tmp_path / "out")
    pq.write_table(pa.table({"collector.name": ["b"]}), tmp_path / "out" / "z.parquet")
    assert "collector.name" in compact_parquet(spark, folder).members


@pytest.mark.parametrize("original_was_moved", [False, True])
def test_compact_subfolders_resumes_interrupted_compaction(
    spark, tmp_path, original_was_moved
):
    folder = write_small_parquet_files(tmp_path / "root" / "out")
    before = read_row_counts(spark, folder)
    staged_files = snapshot_files(write_parquet_copy(spark, folder))
    assert read_row_counts(spark, folder) == before
    if original_was_moved:
        (tmp_path / "root" / "out").rename(tmp_path / "aside")

    assert [
        result.status for result in compact_subfolders(spark, [str(tmp_path / "root")])
    ] == ["compacted"]
    assert snapshot_files(folder) == staged_files
    assert read_row_counts(spark, folder) == before
    assert not any("_tmp_" in name for name in list_entry_names(tmp_path / "root"))


def test_stale_copy_is_not_reused_after_new_files_arrive(spark, tmp_path):
    folder = write_small_parquet_files(tmp_path / "out")
    write_parquet_copy(spark, folder)
    before = read_row_counts(
        spark, write_small_parquet_files(tmp_path / "out", files=1)
    )
    compact_parquet(spark, folder)
    assert read_row_counts(spark, folder) == before


def test_compaction_aborts_on_concurrent_write(spark, tmp_path, monkeypatch):
    def copy_with_concurrent_write(*args):
        staging_dir = write_parquet_copy(*args)
        write_small_parquet_files(tmp_path / "out", files=1)
        return staging_dir

    monkeypatch.setattr(compaction, "write_parquet_copy", copy_with_concurrent_write)
    with pytest.raises(compaction.CopyMismatchError):
        compact_parquet(spark, write_small_parquet_files(tmp_path / "out"))
    assert len(list_entry_names(tmp_path / "out")) == 8


def test_copy_with_missing_rows_is_not_published(spark, tmp_path, monkeypatch):
    folder = write_small_parquet_files(tmp_path / "out")
    before = snapshot_files(tmp_path)
    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "repartitionByRange", lambda df, *_: df.distinct()
    )
    with pytest.raises(compaction.CopyMismatchError):
        compact_parquet(spark, folder)
    assert snapshot_files(tmp_path) == before


def test_json_compaction_preserves_lines_and_picks_up_new_files(spark, tmp_path):
    folder = write_small_json_files(tmp_path / "out")
    source_files = snapshot_files(folder)
    assert compact_json(spark, folder).members == (
        "collector",
        "connection_count",
        "ip",
    )
    assert read_compacted_lines(tmp_path / "out") == Counter(JSON_LINES)
    assert compact_json(spark, folder).status == "unchanged"

    (tmp_path / "out" / "new.json").write_text("{}\n")
    assert compact_json(spark, folder).status == "compacted"
    assert read_compacted_lines(tmp_path / "out") == Counter([*JSON_LINES, "{}"])
    assert source_files.items() <= snapshot_files(folder).items()


def test_json_compaction_retry_cleans_up_temp_files(spark, tmp_path, monkeypatch):
    def interrupt(*args):
        raise KeyboardInterrupt

    folder = write_small_json_files(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compaction, "swap_in", interrupt)
        compact_json(spark, folder)
    compact_json(spark, folder)
    assert read_compacted_lines(tmp_path / "out") == Counter(JSON_LINES)
    assert not any("_tmp_" in name for name in list_entry_names(folder))


def test_compact_subfolders_continues_after_failure_and_skips_ineligible_folders(
    spark, tmp_path
):
    write_small_parquet_files(tmp_path / "hours")
    write_small_json_files(tmp_path / "minutes")
    unchanged_folders = [
        "damaged",
        "job_checkpoint",
        "progress",
        "delta_table",
        "segment",
        "day=1",
    ]
    for name in unchanged_folders:
        write_small_parquet_files(tmp_path / name)
    # Intentionally corrupt file.
    (tmp_path / "damaged" / "0.parquet").write_bytes(b"not Parquet")
    for subfolder in (
        "progress/offsets",
        "progress/commits",
        "delta_table/_delta_log",
        "empty",
    ):
        (tmp_path / subfolder).mkdir()
    (tmp_path / "segment" / "_covered_files").write_text("a.csv")
    (tmp_path / "note.json").write_text("{}")
    before = [snapshot_files(tmp_path / name) for name in unchanged_folders]

    results = compact_subfolders(spark, [str(tmp_path), str(tmp_path / "missing")])
    assert {result.folder.rpartition("/")[2]: result.status for result in results} == {
        "hours": "compacted",
        "minutes": "compacted",
        "damaged": "failed",
        **dict.fromkeys([*unchanged_folders[1:], "empty"], "skipped"),
    }
    assert [snapshot_files(tmp_path / name) for name in unchanged_folders] == before
    assert not any(tmp_path.rglob("*_tmp_*"))


def create_offsets_output(spark, topic, tmp_path):
    return AppendOutput(
        topic.stream(spark).select("msg_offset"), str(tmp_path / "out"), "json"
    )


def expected_offset_lines(count):
    return Counter(f'{{"msg_offset":{offset + 1}}}' for offset in range(count))


def test_compaction_ignores_uncommitted_stream_files(spark, mailbox, tmp_path):
    mailbox.send("a", "b")
    run_available_now(create_offsets_output(spark, mailbox, tmp_path))
    (tmp_path / "out" / "part-of-a-failed-write.json").write_text('{"msg_offset":1}\n')
    compact_json(spark, str(tmp_path / "out"))
    assert read_compacted_lines(tmp_path / "out") == expected_offset_lines(2)


def test_readers_see_each_line_exactly_once_during_live_compaction(
    spark, mailbox, tmp_path
):
    output = create_offsets_output(spark, mailbox, tmp_path)
    stop_event = threading.Event()
    mailbox.send("a", "b")
    run_available_now(output)
    snapshots = []
    with ThreadPoolExecutor(1) as pool:
        writer_future = pool.submit(run_outputs, [output], timedelta(0), stop_event)
        try:
            for _ in range(6):
                mailbox.send("a", "b")
                committed_count = output.read().count()
                compact_new_files(spark, output.folder)
                snapshots.append(
                    (committed_count, read_compacted(spark, output.folder))
                )
        finally:
            stop_event.set()
        writer_future.result()
    run_available_now(output)
    compact_new_files(spark, output.folder)

    final_df = read_compacted(spark, output.folder)
    for committed_count, snapshot_df in [*snapshots, (14, final_df)]:
        lines = [line for (line,) in collect_rows(snapshot_df)]
        assert len(lines) >= committed_count
        assert Counter(lines) == expected_offset_lines(len(lines))
    assert all("_segments" in path for path in final_df.inputFiles())
    assert output.read().count() == 14


def test_input_file_count_stays_bounded_across_compactions(spark, tmp_path):
    input_file_counts = []
    for file_index in range(12):
        (tmp_path / f"{file_index}.json").write_text(f'{{"n":{file_index + 10}}}\n')
        assert compact_new_files(spark, str(tmp_path)) == 1
        input_file_counts.append(len(read_compacted(spark, str(tmp_path)).inputFiles()))
    assert max(input_file_counts) <= 3
    assert read_compacted(spark, str(tmp_path)).distinct().count() == 12
    assert read_compacted(spark, str(tmp_path)).count() == 12
