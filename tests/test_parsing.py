"""Test the parsers against plain Python on synthetic records, most deliberately corrupted."""

import ipaddress
import itertools
import random

import pytest
from pyspark.sql import functions as F

from logtally.functions.addresses import normalize_address
from logtally.functions.times import parse_time
from logtally.operators.strict_json import skeleton, with_member_types
from logtally.session import settings
from logtally.sources.metric_files import TEXT_MEMBERS, parse_metric_lines
from logtally.sources.records import parse_csv, parse_json, parse_mixed
from tests import plain_python
from tests.odd_tables import EDGE_CASE_PAYLOADS, EDGE_CASE_TIMESTAMPS
from tests.support import (
    csv_record,
    create_df,
    json_record,
    generate_mutations,
    collect_rows,
)

SAMPLE_TIMESTAMP = "2025-04-07 09:15:02"
JSON_ALPHABET = "{}[]\":, \n\t\\a7'/"
METRIC_LINES = [
    '{"window_start":"2025-02-25T10:17:00.000Z","ip":"10.1.86.72","connection_count":12}',
    '{"browser": "\\"a\\u00e9\\\\\\"", "connection_count": -3, "collector": null}',
    '{"connection_count":"1","connection_count":2,"date":true,"ip":[1,{"a":"b"}],"":"x"}',
    '{"connection_count":{"a":1,"a":2},"ip":"kept"}',
    '{"connection_count":9223372036854775807}',
]


def parse_payloads(spark, parser, payloads):
    rows = [
        (payload.encode() if isinstance(payload, str) else payload,)
        for payload in payloads
    ]
    parsed_df = parser(create_df(spark, rows, "payload binary"))
    return collect_rows(parsed_df.select("timestamp", "ip", "browser"))


def assert_matches_reference(inputs, outputs, reference_fn):
    assert len(outputs) == len(inputs)
    mismatches = {
        value: output
        for value, output in zip(inputs, outputs)
        if output != reference_fn(value)
    }
    assert not mismatches, str(mismatches)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_parse_time_matches_reference(spark, zone):
    samples = [
        *(
            SAMPLE_TIMESTAMP,
            "2025-03-30 02:30:00",
            "2024-02-29 23:59:59",
            "2025-12-31 23:59:60",
        ),
        *(
            "1582-10-04 20:50:50",
            "2025-04-07T09:15:02.123456Z",
            " 1969-12-31 23:59:59.5-18:00",
        ),
        "2025-02-25T10:17:00.000Z",
    ]
    inputs = EDGE_CASE_TIMESTAMPS + generate_mutations(
        samples, "0123456789" * 3 + " T:-+.Z\n\u0663", 5000
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed_df = create_df(spark, zip(inputs), "text string").select(
            parse_time(F.col("text")).alias("t")
        )
        actual = [
            micros for (micros,) in collect_rows(parsed_df.select(F.unix_micros("t")))
        ]
    assert_matches_reference(inputs, actual, plain_python.epoch_micros)


def test_parse_time_uses_utc_when_session_timezone_changes_after_planning(spark):
    parsed_df = create_df(spark, [(SAMPLE_TIMESTAMP,)], "text string").select(
        F.unix_micros(parse_time(F.col("text")))
    )
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        assert collect_rows(parsed_df) == [
            (plain_python.epoch_micros(SAMPLE_TIMESTAMP),)
        ]


def test_parse_csv_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"\n', repeat=length)
    ]
    assert_matches_reference(
        lines, parse_payloads(spark, parse_csv, lines), plain_python.csv_fields
    )


def test_long_lines_are_not_truncated(spark):
    agent = '"' + 'say ""hi"", ' * 50_000 + '"'
    assert parse_payloads(
        spark, parse_csv, [f"{SAMPLE_TIMESTAMP},a,{agent},extra"]
    ) == [(SAMPLE_TIMESTAMP, "a", agent)]
    assert parse_payloads(
        spark, parse_json, [json_record(SAMPLE_TIMESTAMP, "a", agent)]
    ) == [(SAMPLE_TIMESTAMP, "a", agent)]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    rng = random.Random(1)
    alphabet = b'a,"\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff'
    payloads = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]
    assert_matches_reference(
        payloads,
        parse_payloads(spark, parse_csv, payloads),
        lambda payload: plain_python.csv_fields(payload.decode(errors="replace")),
    )


@pytest.mark.parametrize("parser", [parse_csv, parse_json, parse_mixed])
def test_null_payload_yields_null_fields(spark, parser):
    assert parse_payloads(spark, parser, [None]) == [(None, None, None)]


def test_parse_json_matches_reference(spark):
    device = '{"ip_address":"a","browser":"b"}'
    samples = [
        *filter(None, EDGE_CASE_PAYLOADS),
        json_record("t", "a", 'N\u00e9bula "x"\n\U0001f4f1'),
        f'{{"timestamp":"first","timestamp":"last","device_info":7,"device_info":{device}}}',
        f'{{"timestamp":"t","timestamp":null,"device_info":{device},"device_info":"text"}}',
        f'{{"device_info":{device},"device_info":{{"browser":true}},"Timestamp":"t"}}',
        f'{{"device_info":[{device}],"timestamp":1741582968}}',
        f'{{"device_info":[{{}}],"device_info":{device},"timestamp":"t"}}',
        *(
            '{"device_info":"","timestamp":"t"}',
            '{"timestamp":NaN}',
            "{'timestamp':'t'}",
        ),
        *(
            '{"timestamp":"t"},{"timestamp":"u"}',
            '\ufeff{"timestamp":"t"}',
            '{"timestamp":"t",}',
        ),
        '{"timestamp":"t"},{"end_of_text":""}]}',
    ]
    # Mutating an escaped surrogate pair would leave a lone surrogate, which Spark cannot represent.
    mutation_seeds = [sample for sample in samples if "\\ud" not in sample]
    payloads = samples + generate_mutations(mutation_seeds, JSON_ALPHABET, 6000)
    assert_matches_reference(
        payloads, parse_payloads(spark, parse_json, payloads), plain_python.json_fields
    )


def test_epoch_timestamps_preserve_digits(spark):
    timestamps = [
        "1744017302",
        "1744017302.5",
        "1744017300.0",
        "-17440173.025",
        '"1.7440173025E9"',
    ]
    actual = parse_payloads(
        spark, parse_json, [f'{{"timestamp":{timestamp}}}' for timestamp in timestamps]
    )
    assert [fields[0] for fields in actual] == [
        timestamp.strip('"') for timestamp in timestamps
    ]


def test_numeric_literals_are_preserved_in_every_field(spark):
    values = [
        "1744017302.123456789",
        "1e400",
        "167772161.5",
        "-0",
        '[1.50,{"a":2E+3},"4.0"]',
    ]
    template = (
        '{"n": [0.10], "timestamp": %s , "device_info":{"ip_address":%s,"browser":%s}}'
    )
    actual = parse_payloads(
        spark, parse_json, [template % ((value,) * 3) for value in values]
    )
    assert actual == [(value,) * 3 for value in values]


def test_malformed_numbers_yield_null_fields(spark):
    payloads = [
        f'{{"timestamp":{number}}}'
        for number in ("01", "1.", "-", "1e", "1 2", ".5", "+1")
    ]
    payloads += ['{"a":1,2:3,"timestamp":"x"}', '{"timestamp":"x",1}']
    assert set(parse_payloads(spark, parse_json, payloads)) == {(None, None, None)}


def test_user_agent_parses_identically_from_csv_and_json(spark):
    agent = 'say "hi", go'
    csv_payload = csv_record(SAMPLE_TIMESTAMP, "a", agent.replace('"', '""'))
    payloads = [csv_payload, " " + json_record(SAMPLE_TIMESTAMP, "a", agent)]
    assert (
        parse_payloads(spark, parse_mixed, payloads)
        == [(SAMPLE_TIMESTAMP, "a", agent)] * 2
    )


def test_parse_metric_lines_matches_reference(spark):
    def get_expected_fields(line):
        record = plain_python.parse_json_object(line)
        count = (record or {}).get("connection_count")
        text_values = (
            plain_python.as_text((record or {}).get(name)) for name in TEXT_MEMBERS
        )
        return (
            *text_values,
            count if plain_python.get_json_type(count) == "long" else None,
            record is None,
        )

    lines = generate_mutations(METRIC_LINES, JSON_ALPHABET, 4000)
    parsed_df = parse_metric_lines(
        create_df(spark, zip(lines), "line_text string")
    ).drop("line_text")
    assert_matches_reference(lines, collect_rows(parsed_df), get_expected_fields)


@pytest.mark.parametrize("prepare", [F.lit, skeleton])
def test_member_types_match_reference(spark, prepare):
    def get_expected_types(line):
        record = plain_python.parse_json_object(line)
        return record and {
            name: plain_python.get_json_type(value) for name, value in record.items()
        }

    lines = generate_mutations(METRIC_LINES, JSON_ALPHABET + ".e", 4000)
    df = create_df(spark, zip(lines), "line string")
    typed_df = with_member_types(df, "members", prepare(F.col("line")))
    actual = [
        members
        for (members,) in typed_df.select(F.map_from_entries("members")).collect()
    ]
    assert_matches_reference(lines, actual, get_expected_types)


def test_address_variants_normalize_to_canonical_form(spark):
    rng = random.Random(1)
    expected = dict.fromkeys(
        [
            *(
                None,
                "",
                "-",
                "unknown",
                "10.0.8.256",
                "10.0.8",
                "10.0.8.1.2",
                "1:2:3:4:5:6:7",
            ),
            *(
                "1::2::3",
                ":::",
                ":1:2:3:4:5:6:7:8",
                "1:2:3:4::5:6:7:8",
                "12345::",
                "g::",
            ),
        ]
    )
    for _ in range(200):
        octets = rng.choices([0, 1, 10, 100, 255], k=4)
        canonical_ipv4, padded_ipv4 = (
            ".".join(f"{octet:0{width}}" for octet in octets) for width in (1, 3)
        )
        expected[padded_ipv4] = canonical_ipv4
        for template in (" {}\t", "{}:443", '"{}, 1.1.1.1"', "::FFFF:{}"):
            expected[template.format(canonical_ipv4)] = canonical_ipv4
        canonical_ipv6 = ":".join(
            f"{group:x}" for group in rng.choices([0, 0, 0xA, 0xB00, 0x2001], k=8)
        )
        address = ipaddress.IPv6Address(canonical_ipv6)
        for variant in (
            address.compressed,
            address.exploded.upper(),
            f"[{address}]:80",
        ):
            expected[variant] = canonical_ipv6
    result_df = create_df(spark, zip(expected), "ip string").select(
        "ip", normalize_address(F.col("ip"))
    )
    assert dict(collect_rows(result_df)) == expected
