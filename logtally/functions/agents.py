"""The parts of a user agent string, such as ``Navorin/6.0 (Pelmar 9.0; x64) Lumvar/110.0``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.text import ascii_lower

_PLATFORM = r"\A[^(]*+\(([A-Za-z]++)"
_PRODUCT_TOKEN = r"(?<![A-Za-z-])[A-Za-z-]++/[0-9]++"


def extract_platform(user_agent: Column) -> Column:
    """Return the lowercased letters right after the first ``(``, or null if there are none."""
    return ascii_lower(F.nullif(F.regexp_extract(user_agent, _PLATFORM, 1), F.lit("")))


def extract_product_and_version(user_agent: Column) -> tuple[Column, Column]:
    """Return the lowercased product and its version from the last ``name/digits`` token.

    The last token is the most specific one. Both values are null if no token matches.
    """
    tokens = F.regexp_extract_all(user_agent, F.lit(_PRODUCT_TOKEN), 0)
    token = F.try_element_at(tokens, F.lit(-1))
    return ascii_lower(F.substring_index(token, "/", 1)), F.substring_index(
        token, "/", -1
    )
