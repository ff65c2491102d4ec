"""Test helpers for building small inputs and comparing results."""

import itertools
import json
import os
import random
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from logtally.files import FileStore
from logtally.plain_sql import load_query_sql
from logtally.session import map_concurrently
from logtally.sources.archive import ARCHIVE_SCHEMA, CSV_OPTIONS
from logtally.sources.topics import TableTopic
from logtally.streaming.outputs import Output, TableOutput

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MESSAGE_SCHEMA = {
    "msg_partition": pa.int64(),
    "msg_offset": pa.int64(),
    "broker_time": _TIMESTAMP_TYPE,
    "payload": pa.binary(),
}
TABLE_SCHEMAS = {
    "csv_messages": _MESSAGE_SCHEMA,
    "json_messages": _MESSAGE_SCHEMA,
    "raw_archive": {"file_id": pa.int64()}
    | dict.fromkeys(["log_time", "ip", "browser", "event_time"], pa.string()),
    "metric_lines": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "hourly_history": {
        "file_id": pa.int64(),
        "time_window": pa.struct(
            {"start_time": _TIMESTAMP_TYPE, "end_time": _TIMESTAMP_TYPE}
        ),
        "ip": pa.string(),
        "connection_count": pa.int64(),
    },
    "stored_files": {
        "file_id": pa.int64(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "byte_size": pa.int64(),
        "modified_at": _TIMESTAMP_TYPE,
        "is_committed": pa.bool_(),
    },
    "ip_labels": {
        "ip": pa.string(),
        "is_bot": pa.bool_(),
        "reviewed_at": _TIMESTAMP_TYPE,
    },
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _create_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _create_arrow_table(rows, to_arrow_schema(struct)), struct
    )


def create_records_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of parsed records from (event_time, ip, browser) rows."""
    return create_df(spark, rows, "event_time timestamp, ip string, browser string")


def write_csv_archive(
    spark: SparkSession, folder: Path, rows: Iterable[Sequence]
) -> str:
    """Add (timestamp, ip, browser) to a CSV archive as one more file."""
    archive_df = create_df(
        spark, [(*row, None) for row in rows], ARCHIVE_SCHEMA
    ).coalesce(1)
    archive_df.write.mode("append").options(**CSV_OPTIONS).csv(str(folder))
    return str(folder)


def generate_mutations(samples: Sequence[str], alphabet: str, count: int) -> list[str]:
    """Return random samples with up to three characters inserted, replaced or removed."""
    rng, texts = random.Random(1), []
    for _ in range(count):
        text = rng.choice(samples)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", rng.choice(alphabet), rng.choice(alphabet)])
            text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
        texts.append(text)
    return texts


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        table = _create_arrow_table(rows_by_table.get(name, ()), pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_churning_traffic(spark: SparkSession, num_rows: int) -> DataFrame:
    """Traffic made up for the tests: every 50,000 rows, 2,000 new clients take turns."""
    client_id_expr = "cast(id DIV 50000 * 2000 + id % 2000 AS string)"
    df = spark.range(num_rows, numPartitions=1)
    return df.selectExpr(
        f"'client' || {client_id_expr} AS ip", f"sha2({client_id_expr}, 512) AS browser"
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order, normalised for comparison.

    Timestamps are cast to UTC, structs become tuples and floats are rounded to 12 significant digits.
    """
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = []
    for column in table.columns:
        values = (
            column.cast(_TIMESTAMP_TYPE)
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        if pa.types.is_floating(column.type):
            values = [value and float(f"{value:.12g}") for value in values]
        if pa.types.is_struct(column.type):
            values = [value and tuple(value.values()) for value in values]
        columns.append(values)
    return list(zip(*columns))


def collect_row_counts(result: DataFrame | pa.Table) -> Counter:
    return Counter(collect_rows(result))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_reference_sql(
    spark: SparkSession, query, data_dirs: Sequence[str]
) -> None:
    def compare(data_dir: str) -> None:
        actual = query(spark, data_dir)
        expected = run_sql(data_dir, load_query_sql(query))
        assert actual.columns == expected.column_names
        actual_rows = collect_row_counts(actual)
        expected_rows = collect_row_counts(expected)
        assert (
            actual_rows == expected_rows
        ), f"{data_dir}: extra {actual_rows - expected_rows}, missing {expected_rows - actual_rows}"

    map_concurrently(spark, compare, data_dirs)


def snapshot_files(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of all files under ``folder`` by relative path, to detect changes."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def list_entry_names(folder: Path | str) -> list[str]:
    """List top-level entries in ``folder``, excluding dotfiles such as Hadoop checksum files."""
    return sorted(
        path.name for path in Path(folder).iterdir() if not path.name.startswith(".")
    )


def fail_nth_move(monkeypatch, call_index: int) -> None:
    """Patch ``FileStore.move`` to fail on call ``call_index``, where 0 is the next call."""
    original_move = FileStore.move
    call_counter = itertools.count()

    def failing_move(store, source, target):
        if next(call_counter) == call_index:
            raise OSError("made up for the test")
        original_move(store, source, target)

    monkeypatch.setattr(FileStore, "move", failing_move)


def csv_record(time: str, ip: str = "10.0.0.1", browser: str = "fetchlet/2.4") -> str:
    return f'{time},{ip},"{browser}"'


def json_record(
    time: str | None, ip: str | None = "10.0.0.1", browser: str | None = "fetchlet/2.4"
) -> str:
    return json.dumps(
        {"timestamp": time, "device_info": {"ip_address": ip, "browser": browser}}
    )


class FakeTopic:
    """File-backed test topic that writes one Parquet file per ``send`` call."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.folder = folder
        self._offset = 0
        self._delivered_ns = 0

    def send(
        self, *payloads: str | None, partition: int = 0, seconds_behind: int = 0
    ) -> Path:
        rows = []
        for payload in payloads:
            self._offset += 1
            broker_time = parse_utc("2025-05-01") + timedelta(
                seconds=self._offset - seconds_behind
            )
            payload_bytes = None if payload is None else payload.encode()
            rows.append((partition, self._offset, broker_time, payload_bytes))
        path = self.folder / f"{self._offset:08d}-{uuid.uuid4().hex}.parquet"
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(_create_arrow_table(rows, pa.schema(_MESSAGE_SCHEMA)), temp_path)
        # The streaming file source orders files by mtime in milliseconds, so each must be unique.
        self._delivered_ns = max(
            temp_path.stat().st_mtime_ns, self._delivered_ns + 1_000_000
        )
        os.utime(temp_path, ns=(self._delivered_ns, self._delivered_ns))
        return temp_path.rename(path)

    def topic(self, **options) -> TableTopic:
        return TableTopic(str(self.folder), **options)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.topic().all_messages(spark)


class CrashingOutput(Output):
    """``TableOutput`` wrapper that simulates a crash before or after writing a micro-batch."""

    def __init__(self, output: TableOutput, after_writing: bool):
        super().__init__(output.rows, output.folder, output.checkpoint)
        self.output = output
        self.after_writing = after_writing

    def writer(self) -> DataStreamWriter:
        def crash(batch_df: DataFrame, batch_id: int) -> None:
            if self.after_writing:
                self.output.write_batch(batch_df, batch_id)
            raise RuntimeError("crash made up for the test")

        return self.output.writer().foreachBatch(crash)

    def read(self) -> DataFrame:
        return self.output.read()
