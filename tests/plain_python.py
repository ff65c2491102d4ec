"""Pure-Python reference implementation of record parsing, used to verify the Spark code."""

import json
import re
from datetime import UTC, datetime, timedelta

_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)[ T](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?(?:Z|([+-])(\d\d):([0-5]\d))?",
    re.ASCII,
)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(text: str | None) -> int | None:
    match = _TIMESTAMP_PATTERN.fullmatch((text or "").strip(" \t\r\n"))
    if match is None:
        return None
    *datetime_parts, fraction, sign, hours, minutes = match.groups(default="0")
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    try:
        timestamp = datetime(
            *map(int, datetime_parts), int(fraction.ljust(6, "0")), tzinfo=UTC
        )
    except ValueError:
        return None
    if offset > timedelta(hours=18):
        return None
    return (timestamp - _EPOCH + (offset if sign == "-" else -offset)) // timedelta(
        microseconds=1
    )


def csv_fields(line: str) -> tuple[str | None, ...]:
    fields, remaining_quotes = [""], line.count('"')
    for character in line:
        remaining_quotes -= character == '"'
        if character == "," and remaining_quotes % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    return (*fields, None, None)[:3]


def parse_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def json_fields(text: str) -> tuple[str | None, ...]:
    record = parse_json_object(text) or {}
    device = record.get("device_info")
    device = device if isinstance(device, dict) else {}
    values = record.get("timestamp"), device.get("ip_address"), device.get("browser")
    return tuple(map(as_text, values))


def get_json_type(value) -> str | None:
    if type(value) is int:
        return "long" if -(2**63) <= value < 2**63 else "double"
    type_names = {
        str: "string",
        float: "double",
        bool: "boolean",
        dict: "struct",
        list: "array",
    }
    return type_names.get(type(value))
