"""Strict parsing of text that must be exactly one well-formed JSON object.

``from_json`` stops at the end of the first value, so it would accept concatenated records or
trailing garbage. To reject these, the text is parsed as the first element of an array, followed by
a sentinel. The sentinel only appears as the second element if the text has no trailing content.

The parsed value is stored in its own column, because Spark would otherwise re-parse the text for
every reference in an expression.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Randomized so that input cannot spoof the sentinel.
_END_MARKER = f"end_{secrets.token_hex(6)}"
_ANY_CONTENT = r'(?:[^"\\]++|\\.)*+'
_VALID_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_STRING_TOKEN = rf'"({_ANY_CONTENT})"'
# Match every string, even if no value follows, so the regex stays aligned with quote boundaries.
_NAME_AND_STRING = rf'("{_ANY_CONTENT}")(?:(: ?"){_VALID_CONTENT}("))?'
_NUMBER_MARKER = f"number_{secrets.token_hex(6)}"
_MAY_HOLD_NUMBER = r'(?:"\s*+:|[,\[])\s*+-?\d'
# Captures the text up to the next unquoted number, and that number if it is a complete JSON value.
_UP_TO_NUMBER = (
    rf'\G((?:"{_ANY_CONTENT}"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def _with_single_json_value(
    df: DataFrame, output_col: str, text: Column, data_type: str
) -> DataFrame:
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(f',{{"{_END_MARKER}":""}}]}}'))
    parsed = F.from_json(
        wrapped, f"items array<{data_type}>, unreadable string", STRICT_JSON_OPTIONS
    )
    items = F.col(output_col)["items"]
    is_valid = (
        F.col(output_col)["unreadable"].isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[_END_MARKER].isNotNull()
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.when(is_valid, F.get(items, 0))
    )


def with_json_object(
    df: DataFrame, output_col: str, text: Column, members: str
) -> DataFrame:
    """Parse ``text`` into a struct with schema ``members`` (``name:type, ...``); null on mismatch.

    For duplicate keys, the last value is used. A ``string`` member accepts any value, and
    non-string values are returned as compact JSON text.
    """
    return _with_single_json_value(
        df, output_col, text, f"struct<{members}, {_END_MARKER}:string>"
    )


def skeleton(text: Column) -> Column:
    """Blank out members' string values, preserving keys, types and syntax errors.

    Similar records reduce to a few distinct skeletons, so ``with_member_types`` only needs those.
    """
    return F.regexp_replace(text, _NAME_AND_STRING, "$1$2$3")


def with_member_types(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add an array of (name, type) for the top-level members; null unless ``text`` is one object.

    The type is 'string', 'long', 'double', 'boolean', 'struct' or 'array', or null for a JSON null.
    """
    # Prefix every string so that "1" and the number 1 remain distinguishable when parsed as text.
    prefixed = F.regexp_replace(text, _STRING_TOKEN, '"s$1"')
    empty_members = F.array().cast("array<struct<name:string, type:string>>")
    return _with_single_json_value(
        df, output_col, prefixed, "map<string, string>"
    ).withColumn(
        output_col,
        F.aggregate(F.map_entries(output_col), empty_members, _add_marked_member),
    )


def _add_marked_member(members: Column, entry: Column) -> Column:
    name = F.substr(entry["key"], F.lit(2))
    value = entry["value"]
    value_type = (
        F.when(value.startswith("s"), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.try_cast("long").isNotNull(), "long")
        .when(value.isNotNull(), "double")
    )
    other_members = F.filter(members, lambda member: member["name"] != name)
    return F.array_append(
        other_members, F.struct(name.alias("name"), value_type.alias("type"))
    )


def integer_value(variant: Column) -> Column:
    """Return ``variant`` as a long if it is a 64-bit JSON integer, else null (e.g. "5" or 5.0)."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("long"))


def quote_numbers(text: Column) -> Column:
    """Wrap JSON numbers in marker-prefixed strings so that the parser preserves them verbatim.

    Otherwise it would rewrite 1.50 as 1.5, 1744017302.5 as 1.7440173025E9 and 1e400 as Infinity.
    """
    quoted = F.regexp_replace(text, _UP_TO_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(text.rlike(_MAY_HOLD_NUMBER), quoted).otherwise(text)


def unquote_numbers(member: Column) -> Column:
    """Restore the original numeric literals in a member parsed as text from ``quote_numbers`` output."""
    unquoted = F.regexp_replace(member, f'"?{_NUMBER_MARKER}([^"]++)"?', "$1")
    return F.when(member.contains(_NUMBER_MARKER), unquoted).otherwise(member)
