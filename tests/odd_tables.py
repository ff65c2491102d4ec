"""Generate a small synthetic dataset of edge cases, including intentionally malformed records."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import json_record, parse_utc, write_tables

GATEWAY_IP = "10.0.8.1"

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IPS = [
    *(None, "", " ", "UNKNOWN", "10.0.8.1 ", "10.0.8.01", "10.0.8.256", "10.0.8.1:80"),
    *(
        "10.0.8.1\n",
        "0.0.0.0",
        "255.255.255.255",
        "2001:db8::1",
        '"10.1.1.1, 10.0.8.2"',
    ),
    *("\uff5e", "\U0001f4f1"),
]
USER_AGENTS = [
    '"Navorin/6.0 (Pelmar 9.0; x64) Brisket/604.2 (BHTML, like Fennik) Lumvar/110.0"',
    '"NAVORIN/6.0 (PELMAR 9.0; X64) LUMVAR/0110.0"',
    '"fetchlet/2.4"',
]
EDGE_CASE_USER_AGENTS = [
    *(
        None,
        "",
        '""',
        " padded ",
        '"line\r\nbreak"',
        '"C:\\apps\\"',
        '"say ""hi"", then go"',
    ),
    *('"( x) (Later) a-b/12x/ /3"', '"N\u00e9bula/1"', '"Ne\u0301bula/1"'),
    '"' + "long/1 " * 900 + '"',
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "n/a",
        "2025-03-11",
        "2025-02-29 10:00:00",
        "2025-03-11 24:00:00",
        "1741582968698",
    ),
    *(
        "0000-01-01 00:00:00",
        "2025-03-11 10:00:00+18:01",
        "2025-03-11 10:00:00.1234567",
    ),
    *("1970-01-01 00:00:00", "1970-01-01T00:30:00+02:00", "1969-12-31 23:59:59.999999"),
    *("0001-01-10 12:00:00", "1582-10-10 12:00:00", "\t2025-03-30T00:59:59.5Z\r\n"),
    *("2025-03-30 22:00:00", "2025-03-24 00:00:00", "2025-03-23 23:59:59.999999"),
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        "   ",
        ",,",
        "null",
        "{}",
        "keepalive",
        "timestamp,ip,browser,event_time",
    ),
    *('2025-04-08 10:00:00,10.1.1.1,"cut off, here', "2025-04-08 10:00:00,10.1.1.1"),
    *('2025-04-08 10:00:00,"10.1.1.1",bare,extra', '2025-04-08 10:00:00, "" ,"a"'),
    *(
        ' \n{"timestamp":"2025-04-08 10:00:00"}',
        '{"timestamp":"2025-04-08 10:00:00"} debris',
    ),
    '{"timestamp":"2025-04-08 10:00:00","device_info":"{\\"ip_address\\":\\"10.1.1.1\\"}"}',
    '{"timestamp":"2025-04-08 10:00:00","device_info":{"ip_address":7,"browser":{"a": [1, 2]}}}',
    '[{"timestamp":"2025-04-08 10:00:00"}]',
]


def _generate_connections(
    rng: random.Random, start: datetime, days: int, count: int
) -> list[tuple]:
    """Generate (event time, log time, ip, browser) rows; a third of baseline rows use GATEWAY_IP."""
    rows = []

    def add_row(event_time: datetime, ip: str | None, browser: str | None) -> None:
        rows.append(
            (event_time, event_time.replace(tzinfo=None).isoformat(" "), ip, browser)
        )

    for _ in range(count):
        event_time = start + timedelta(
            hours=rng.randrange(days * 24), seconds=rng.randrange(400)
        )
        regular_ip = f"10.{rng.randrange(2)}.{rng.randrange(9)}.{rng.randrange(5)}"
        ip = rng.choices(
            [GATEWAY_IP, regular_ip, rng.choice(EDGE_CASE_IPS)], [3, 5, 1]
        )[0]
        add_row(
            event_time,
            ip,
            rng.choice(rng.choice([USER_AGENTS, USER_AGENTS, EDGE_CASE_USER_AGENTS])),
        )

    midnight = start + timedelta(days=2)
    for step in range(-70, 70):
        add_row(
            midnight + timedelta(seconds=step * 1.5, microseconds=step % 3),
            "10.9.0.1",
            USER_AGENTS[2],
        )
    for step in range(90):
        add_row(midnight + timedelta(hours=1, seconds=2 * step), "10.9.0.2", None)
    for _ in range(45):
        add_row(midnight + timedelta(hours=2), "10.9.0.3", USER_AGENTS[2])
        rows.append((midnight, "1970-01-01T00:58:30+01:00", "10.9.0.4", USER_AGENTS[2]))
    half_hour = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    for offset in (
        microsecond,
        half_hour + microsecond,
        2 * half_hour + 2 * microsecond,
    ):
        add_row(midnight + offset, "10.9.0.5", None)
    for log_time in EDGE_CASE_TIMESTAMPS:
        event_time = start + timedelta(hours=rng.randrange(days * 24))
        rows.append((event_time, log_time, GATEWAY_IP, USER_AGENTS[0]))
    return rows + rng.sample(rows, count // 20)


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    rows = [
        row[1:] for row in _generate_connections(rng, parse_utc("2025-03-10"), 28, 1500)
    ]
    rows.append(("9999-12-30 23:59:59", GATEWAY_IP, USER_AGENTS[0]))
    ip_chain = [f"172.16.0.{i}" for i in range(40)]
    rng.shuffle(ip_chain)
    for i in range(len(ip_chain) - 1):
        rows += [(None, ip, f"roamer/{i}") for ip in ip_chain[i : i + 2]]
    for size in (10, 11):
        rows += [
            ("2025-03-12 08:00:00", f"172.{size}.0.{n}", f"swarm/{size}")
            for n in range(size)
        ]
    archive_rows = []
    for log_time, ip, browser in rows:
        file_id = rng.randrange(100, 108)
        event_time = (
            log_time and log_time + ("Z", "+01:00", "-03:30", " junk")[file_id % 4]
        )
        archive_rows.append((file_id, log_time, ip, browser, event_time))
    return archive_rows


def _generate_messages(rng: random.Random, as_json: bool) -> list[tuple]:
    start = parse_utc("2025-04-07")
    messages = [
        (start + timedelta(hours=rng.randrange(168)), text)
        for text in EDGE_CASE_PAYLOADS
    ]
    connections = _generate_connections(rng, start, 7, 600)
    connections.append((start, "2025-03-20 05:10:00", None, USER_AGENTS[0]))
    if as_json:
        connections.append((start, "2037-01-01 00:00:00", GATEWAY_IP, USER_AGENTS[0]))
    for event_time, *fields in connections:
        delays = [0, rng.random() * 3, -60, -61, 4000, 200_000]
        delay = timedelta(seconds=rng.choices(delays, [20, 60, 1, 1, 4, 4])[0])
        line = ",".join(field for field in fields if field is not None)
        messages.append((event_time + delay, json_record(*fields) if as_json else line))
    offsets = [2**20 - 100, 5]
    rows = []
    for broker_time, text in sorted(messages, key=lambda message: message[0]):
        partition = int(rng.random() < 0.2)
        offsets[partition] += rng.choices([1, 2, 3 * 2**20], [200, 3, 1])[0]
        payload = None if text is None else text.encode()
        rows.append((partition, offsets[partition], broker_time, payload))
    rng.shuffle(rows)
    return rows


def _generate_metric_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for _ in range(120):
        day = parse_utc("2025-02-24") + timedelta(days=rng.randrange(3))
        window_start = day + timedelta(minutes=rng.randrange(90))
        common_fields = {
            "window_start": f"{window_start:%Y-%m-%dT%H:%M:%S}.000Z",
            "connection_count": 2,
        }
        ip = rng.choice([GATEWAY_IP, None, ""])
        browser = rng.choice(USER_AGENTS + EDGE_CASE_USER_AGENTS[:7])
        lines.append((rng.choice([1, 2]), json.dumps(common_fields | {"ip": ip})))
        lines.append((3, json.dumps(common_fields | {"browser": browser})))
    lines += [(file_id, text) for _, text in lines[:5] for file_id in (5, 6, 7, 999)]
    json_prefix = '{"window_start":"2025-02-27T10:17:30+01:00",'
    lines += [
        (4, '{"date":"2025-02-24T00:00:00.000Z","connection_count":500}'),
        (
            4,
            '{"date":"2025-02-25T00:00:00.000Z","connection_count":1,"window_start":"ignored"}',
        ),
        (4, '{"date":"1969-12-31T00:00:00.000Z","connection_count":3}'),
        (
            1,
            json_prefix
            + '"connection_count":4,"collector":"b","ratio":1,"tags":[],"Ip":null}',
        ),
        (
            2,
            json_prefix
            + '"connection_count":"4","ratio":0.5,"is_test":true,"origin":{"a":1}}',
        ),
        (3, json_prefix + '"connection_count":4.0,"collector":7}'),
        (3, json_prefix + '"connection_count":9223372036854775808}'),
        *((1, text) for text in ("", " \t", json_prefix, "[1]", "7")),
        *((1, text) for text in ('{"ip":"a"}{"ip":"b"}', "{}", "a\rb")),
    ]
    return [
        (file_id, line_no, text)
        for line_no, (file_id, text) in enumerate(lines, start=1)
    ]


def _generate_file_listing() -> list[tuple]:
    by_ip_dir = "data/metrics/connections_by_ip"
    old_mtime = parse_utc("2025-03-01")
    recent_mtime = parse_utc("2025-04-06")
    rows = [
        (1, by_ip_dir, "a.json", 10, old_mtime, True),
        (2, by_ip_dir, "b.json", 2**25, old_mtime, True),
        (3, "data/metrics/connections_by_agent", "a.json", 2**27 + 1, old_mtime, True),
        (4, "data/metrics/connections_by_day", "a.json", 0, old_mtime, True),
        (5, by_ip_dir, "c.json", 10, old_mtime, False),
        (6, by_ip_dir, "d.json", 2**25 - 1, old_mtime, None),
        (7, by_ip_dir + "/other", "a.json", 10, old_mtime, True),
    ]
    days = ["03-10", "03-15", "03-20", "03-24", "03-30", "03-31", "04-08"]
    for i, (day, is_committed) in enumerate(zip(days, [True, None, *[True] * 5])):
        modified_at = parse_utc(f"2025-{day}")
        rows.append((100 + i, "data/raw", f"{i}.csv", 9, modified_at, is_committed))
    extra_files = [
        (by_ip_dir + "/batch_20250301_000000", "_SUCCESS", old_mtime, None),
        (by_ip_dir + "/batch_20250301_000000", "a.csv", old_mtime, None),
        (by_ip_dir + "/batch_20250301_000000", "b.csv", recent_mtime, None),
        (by_ip_dir + "/batch_20250301_000000", "c.csv", old_mtime, False),
        (by_ip_dir + "/batch_20250301_000000/inner", "a.csv", old_mtime, None),
        (by_ip_dir + "/batch_20250302_000000", "_SUCCESS", recent_mtime, None),
        (by_ip_dir + "/batch_20250302_000000", "a.csv", old_mtime, None),
        (by_ip_dir + "/batch_20250303_000000", "a.csv", old_mtime, None),
        (by_ip_dir + "/my_batch_20250101_000000", "a.csv", old_mtime, None),
        ("batch_20250101_000000", "a.csv", old_mtime, None),
        ("batch_20250102_000000", "_SUCCESS", old_mtime, None),
        ("data/raw_checkpoint/offsets", "a.json", old_mtime, False),
        ("data/checkpoint", "a.json", old_mtime, None),
        ("data/checkpoints", "a.json", old_mtime, None),
        ("data/out_tmp_1", "a.parquet", old_mtime, None),
        ("data/outXtmpX1", "a.parquet", old_mtime, None),
        ("data/delta/ip_counts", "a.parquet", old_mtime, None),
        *(
            ("data/delta", name, old_mtime, None)
            for name in "a.parquet .csv _a.csv csv a.CSV".split()
        ),
    ]
    for i, (folder, name, modified_at, is_committed) in enumerate(
        extra_files, start=200
    ):
        rows.append((i, folder, name, i, modified_at, is_committed))
    return rows


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    hours = [
        parse_utc("2025-03-20 05:00"),
        parse_utc("2025-03-21 00:00"),
        parse_utc("2025-04-09 00:00"),
    ]
    history = [
        (1, (hour, hour + timedelta(hours=1)), ip, 3)
        for hour in hours
        for ip in (None, None, "", GATEWAY_IP, "10.9.0.1", "10.9.0.1")
    ]
    earlier = parse_utc("2025-03-01")
    later = parse_utc("2025-03-02")
    labels = [
        *(
            (GATEWAY_IP, True, earlier),
            (GATEWAY_IP, False, later),
            (GATEWAY_IP, False, later),
        ),
        *(("10.9.0.1", False, later), ("10.9.0.1", True, later)),
        *(
            ("10.9.0.2", True, earlier),
            ("10.9.0.2", None, later),
            ("10.9.0.3", None, later),
        ),
        *(
            ("10.0.0.0", False, earlier),
            ("10.1.1.3", True, earlier),
            ("192.0.2.9", True, earlier),
        ),
    ]
    return write_tables(
        folder,
        csv_messages=_generate_messages(rng, as_json=False),
        json_messages=_generate_messages(rng, as_json=True),
        raw_archive=_generate_archive_rows(rng),
        metric_lines=_generate_metric_lines(rng),
        hourly_history=history,
        stored_files=_generate_file_listing(),
        ip_labels=labels,
    )
