"""Parsers that convert messages to log records, for both batch and streaming DataFrames.

Each parser preserves the input columns and adds timestamp, ip and browser (raw strings),
is_well_formed and event_time. Parsers never fail or drop rows: unparseable values become null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import (
    decode_payload,
    split_fields,
    strip_white_space,
    unquote,
)
from logtally.functions.times import parse_time
from logtally.operators.frames import with_columns_once
from logtally.operators.strict_json import (
    STRICT_JSON_OPTIONS,
    quote_numbers,
    unquote_numbers,
    with_json_object,
)
from logtally.sources.tables import read_messages

RECORD_COLUMNS = ["timestamp", "ip", "browser", "event_time"]

# Schema of the nested field in a JSON log record.
_DEVICE_INFO = "device_info:struct<ip_address:string, browser:string>"

Fields = dict[str, Column]


def with_event_time(df: DataFrame) -> DataFrame:
    """Set event_time by parsing the timestamp string column."""
    return with_columns_once(df, {"event_time": parse_time(F.col("timestamp"))})


def parse_csv(messages: DataFrame) -> DataFrame:
    """Read payloads such as ``2025-04-07 09:15:02,10.2.48.190,"fetchlet/2.4"``; quotes stay."""
    df, fields = _parse_csv(_with_decoded_payload(messages), F.col("_text"))
    return _as_records(df, messages.columns, fields)


def parse_json(messages: DataFrame) -> DataFrame:
    """Read payloads such as ``{"timestamp":…,"device_info":{"ip_address":…,"browser":…}}``."""
    df, fields = _parse_json(_with_decoded_payload(messages), F.col("_text"))
    return _as_records(df, messages.columns, fields)


def parse_mixed(messages: DataFrame) -> DataFrame:
    """Parse each payload as CSV or JSON, and add the detected format as record_format.

    CSV fields are unquoted so that user agent strings match across both formats.
    """
    text, is_json = F.col("_text"), F.col("_is_json")
    df = _with_decoded_payload(messages).withColumn(
        "_is_json", strip_white_space(text).startswith("{")
    )
    df, json_fields = _parse_json(df, F.when(is_json, text))
    df, csv_fields = _parse_csv(df, F.when(~is_json, text))
    csv_fields |= {name: unquote(csv_fields[name]) for name in ("ip", "browser")}
    fields = {
        name: F.when(is_json, json_fields[name]).otherwise(csv_fields[name])
        for name in csv_fields
    }
    fields["record_format"] = F.when(is_json, "json").otherwise("csv")
    return _as_records(df, messages.columns, fields)


def _with_decoded_payload(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_text", decode_payload(F.col("payload")))


def _parse_csv(df: DataFrame, text: Column) -> tuple[DataFrame, Fields]:
    fields = {
        "timestamp": F.get("_fields", 0),
        "ip": F.get("_fields", 1),
        "browser": F.get("_fields", 2),
        "is_well_formed": F.get("_fields", 2).isNotNull(),
    }
    return df.withColumn("_fields", split_fields(text)), fields


def _parse_json(df: DataFrame, text: Column) -> tuple[DataFrame, Fields]:
    record = F.col("_record")
    fallback = F.col("_misfit")
    df = df.withColumn("_json", quote_numbers(text))
    text = F.col("_json")
    df = with_json_object(df, "_record", text, f"timestamp:string, {_DEVICE_INFO}")
    # A valid object with a mistyped device_info still has a timestamp, and may have a duplicate
    # device_info key of the correct type. Only records that did not match the schema are reparsed.
    df = with_json_object(
        df,
        "_misfit",
        F.when(record.isNull(), text),
        "timestamp:string, device_info:string",
    )
    candidate_json = F.when(fallback["device_info"].startswith("{"), text)
    reparsed = F.from_json(
        candidate_json, f"struct<{_DEVICE_INFO}>", STRICT_JSON_OPTIONS
    )
    df = df.withColumn(
        "_device", F.coalesce(record["device_info"], reparsed["device_info"])
    )
    fields = {
        "timestamp": unquote_numbers(
            F.coalesce(record["timestamp"], fallback["timestamp"])
        ),
        "ip": unquote_numbers(F.col("_device.ip_address")),
        "browser": unquote_numbers(F.col("_device.browser")),
        "is_well_formed": record.isNotNull() | fallback.isNotNull(),
    }
    return df, fields


def _as_records(df: DataFrame, input_cols: list[str], fields: Fields) -> DataFrame:
    passthrough_cols = [name for name in input_cols if name not in fields]
    return with_event_time(
        with_columns_once(df, fields).select(*passthrough_cols, *fields)
    )


def union_feeds(csv_df: DataFrame, json_df: DataFrame) -> DataFrame:
    """Union the CSV and JSON topics, adding a feed column that identifies each row's source."""
    return csv_df.withColumn("feed", F.lit("csv")).unionByName(
        json_df.withColumn("feed", F.lit("json"))
    )


def parse_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed record per CSV message, with its partition and offset."""
    records = parse_csv(read_messages(spark, data_dir, "csv_messages"))
    return records.select("msg_partition", "msg_offset", *RECORD_COLUMNS)


def parse_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened, typed record per JSON message, with its partition and offset."""
    records = parse_json(read_messages(spark, data_dir, "json_messages"))
    return records.select("msg_partition", "msg_offset", *RECORD_COLUMNS)
