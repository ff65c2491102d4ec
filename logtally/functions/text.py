"""Column functions for decoding payloads and splitting CSV log lines."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"
QUOTE = '"'

# Matches one field and its trailing comma. Quotes are paired from the right, so an odd quote count
# means the line starts inside a quoted section. Possessive quantifiers keep matching linear in the
# line length and avoid a stack overflow, regardless of the number of quotes.
_UNOPENED_QUOTE = r'\A[^"]*+"(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_FIELD = rf'\G((?:{_UNOPENED_QUOTE})?+(?:[^,"]++|"[^"]*+")*+),'


def decode_payload(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def strip_white_space(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, independent of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_quoted(text: Column) -> Column:
    return (F.octet_length(text) >= 2) & text.startswith(QUOTE) & text.endswith(QUOTE)


def split_fields(line: Column) -> Column:
    """Split on each comma followed by an even number of double quotes, preserving the quotes.

    Nearly every line has two unquoted fields and one quoted field. These take a fast path that
    skips the regular expression and is several times faster.
    """
    parts = F.split(line, ",", 3)
    quote_count = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit(QUOTE), F.lit(""))
    )
    is_common_format = (quote_count == 2) & is_quoted(F.get(parts, 2))
    regex_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(is_common_format, parts).otherwise(regex_fields)


def unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape ``""``. Unquoted fields are unchanged."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit(QUOTE * 2), F.lit(QUOTE))
    return F.when(is_quoted(field), unescaped).otherwise(field)


def is_blank(field: Column) -> Column:
    """Return whether a field is null, empty, or contains only whitespace and quotes."""
    return field.isNull() | (F.btrim(field, F.lit(WHITE_SPACE + QUOTE)) == "")
