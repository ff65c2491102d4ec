"""Test what address erasure and storage reclamation delete or retain, and failure recovery."""

import itertools
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logtally.files import StagingDirectory
from logtally.maintenance.compaction import compact_json, compact_parquet
from logtally.maintenance.daily_archive import archive_retention
from logtally.maintenance.erasure import ErasureResult, erase_addresses
from logtally.maintenance.reclaim import (
    IncompleteStoreError,
    describe_store,
    find_obsolete_paths,
    reclaim_storage,
)
from logtally.sinks.versioned import VersionedTable
from logtally.streaming.json_tables import IP_COUNTS, run_json_tables
from tests.support import (
    collect_row_counts,
    fail_nth_move,
    snapshot_files,
    create_df,
    json_record,
    list_entry_names,
    generate_churning_traffic,
    collect_rows,
    parse_utc,
)


@pytest.fixture
def home(spark, tmp_path) -> StagingDirectory:
    return StagingDirectory(spark, f"{tmp_path}/home_")


def write_store(store_dir: Path | str, **ips_per_file: list) -> str:
    Path(store_dir).mkdir(parents=True)
    for name, ips in ips_per_file.items():
        table = pa.table({"number": range(len(ips)), "ip": pa.array(ips, pa.string())})
        pq.write_table(table, f"{store_dir}/{name}.parquet")
    return str(store_dir)


def requests(spark, *ips):
    return create_df(spark, zip(ips), "ip string")


def test_reclaim_deletes_files_replaced_by_compaction(spark, home):
    parquet_dir = write_store(f"{home.path}/hours", a=list("abcde"))
    json_dir = Path(home.path, "lines")
    compact_parquet(spark, parquet_dir)
    json_dir.mkdir()
    for name in "ab":
        (json_dir / f"{name}.json").write_text("{}\n")
        compact_json(spark, str(json_dir))
    assert collect_rows(
        describe_store(spark.read.parquet(parquet_dir), parquet_dir)
    ) == [(5, 5, 10)]

    assert min(reclaim_storage(spark, home, [parquet_dir, str(json_dir)])) > 0
    assert collect_rows(
        describe_store(spark.read.parquet(parquet_dir), parquet_dir)
    ) == [(5, 5, 5)]
    assert not any(Path(home.path).rglob("_replaced"))
    assert list_entry_names(json_dir) == ["a.json", "b.json", "compacted"]
    assert reclaim_storage(spark, home, [parquet_dir, str(json_dir)]) == (0, 0)


def test_store_outside_staging_dir_can_be_listed_but_not_reclaimed(
    spark, home, tmp_path
):
    external_store = write_store(tmp_path / "foreign", a=list("abcde"))
    compact_parquet(spark, external_store)
    Path(home.path).mkdir()
    before = snapshot_files(tmp_path)
    assert find_obsolete_paths(spark, [external_store]) == list(
        map(str, tmp_path.glob("_replaced/*"))
    )
    for path in (external_store, f"{home.path}/../foreign"):
        with pytest.raises(ValueError, match="not in a folder that this run made"):
            reclaim_storage(spark, home, [path])
    assert snapshot_files(tmp_path) == before


def test_reclaim_deletes_nothing_if_any_replacement_is_missing(spark, home):
    stores = [
        write_store(f"{home.path}/{name}", a=list("abcde")) for name in ("one", "two")
    ]
    for store in stores:
        compact_parquet(spark, store)
    Path(stores[1]).rename(f"{home.path}/mislaid")
    before = snapshot_files(home.path)
    with pytest.raises(IncompleteStoreError):
        reclaim_storage(spark, home, stores)
    assert snapshot_files(home.path) == before


def test_stream_resumes_after_old_versions_are_deleted(spark, home, mailbox):
    table = VersionedTable(spark, f"{home.path}/{IP_COUNTS.name}")
    for sent_count in (1, 2, 3):
        mailbox.send(json_record("2025-04-07 10:00:00"))
        run_json_tables(spark, mailbox.topic(), home.path, tables=[IP_COUNTS])
        table.fold()
        checkpoint_snapshot = snapshot_files(f"{table.path}_checkpoint")
        reclaim_storage(spark, home, [table.path])
        assert snapshot_files(f"{table.path}_checkpoint") == checkpoint_snapshot
        assert collect_rows(describe_store(table.read(), table.path)) == [
            (1, sent_count, 1)
        ]


def test_retention_deletes_expired_rows_from_disk(spark, odd_dir, shared_dir):
    existing_dirs = set(shared_dir.glob("retention_*"))
    archive_retention(spark, odd_dir)
    (root,) = set(shared_dir.glob("retention_*")) - existing_dirs
    assert list_entry_names(root) == ["archive", "summary"]
    stored_df = spark.read.parquet(*map(str, root.glob("archive/**/*.parquet")))
    assert stored_df.filter(stored_df.event_time < parse_utc("2025-03-24")).isEmpty()


def test_erasure_nulls_all_variants_of_requested_addresses(spark, tmp_path):
    matching_ips = [
        "10.0.8.1",
        " 010.000.8.01:443",
        '"9.9.9.9, 10.0.8.1"',
        "[FD00::A]:80",
        "odd one",
    ]
    other_ips = ["10.0.8.10", "110.0.8.1", "10.0.8.1.5", "fd00::a:80", "odd", "", None]
    store = write_store(
        tmp_path / "store", hit=matching_ips + other_ips, clean=other_ips
    )
    clean_file = snapshot_files(store)["clean.parquet"]
    requests_df = requests(
        spark, "10.0.8.1", "10.0.8.1", "fd00::a", "ODD ONE", "1.2.3.4", None
    )

    assert erase_addresses([store], requests_df) == [ErasureResult(store, 5, 1)]
    expected = [*enumerate([None] * 5 + other_ips), *enumerate(other_ips)]
    assert collect_row_counts(spark.read.parquet(store)) == collect_row_counts(
        create_df(spark, expected, "number long, ip string")
    )
    after = snapshot_files(store)
    assert after["clean.parquet"] == clean_file
    assert erase_addresses([store], requests_df) == [ErasureResult(store, 0, 0)]
    assert snapshot_files(store) == after


def test_bytes_per_row_after_erasure_do_not_grow_with_store_size(spark, tmp_path):
    def measure_bytes_per_row(row_count: int) -> float:
        store = tmp_path / str(row_count)
        generate_churning_traffic(spark, row_count).write.parquet(str(store))
        (result,) = erase_addresses([str(store)], requests(spark, "client7"))
        assert (
            result.rows_changed
            == spark.read.parquet(str(store)).filter("ip IS NULL").count()
            > 0
        )
        return sum(map(len, snapshot_files(store).values())) / row_count

    assert measure_bytes_per_row(1_000_000) < 1.1 * measure_bytes_per_row(100_000)


def test_erasure_retry_recovers_from_any_failed_rename(spark, home, monkeypatch):
    for failing_rename in itertools.count():
        store = f"{home.path}/store{failing_rename}"
        for day in (1, 2):
            write_store(f"{store}/day={day}", part=["secret", "other"])
        with monkeypatch.context() as patch:
            fail_nth_move(patch, failing_rename)
            try:
                erase_addresses([store], requests(spark, "secret"))
                break
            except OSError:
                erase_addresses([store], requests(spark, "secret"))
        reclaim_storage(spark, home, [store])
        expected = [(0, None, 1), (0, None, 2), (1, "other", 1), (1, "other", 2)]
        assert sorted(collect_rows(spark.read.parquet(store))) == expected
        assert not any(
            b"secret" in content for content in snapshot_files(home.path).values()
        )
    assert failing_rename == 7


def test_erasure_rejects_streaming_file_sink(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="commit log"):
        erase_addresses([str(tmp_path)], requests(spark, "a"))
