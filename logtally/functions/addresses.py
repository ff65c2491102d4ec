"""Column expressions for IP address normalization, IPv4-to-long conversion and CIDR networks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.text import QUOTE, WHITE_SPACE, ascii_lower

ADDRESS_BITS = 32
_OCTET_SHIFTS = (24, 16, 8, 0)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_IPV6 = r"\A[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}\z"
_LOGGED_IPV4 = r"\A(?:::ffff:)?(\d{1,3}(?:\.\d{1,3}){3})(?::\d{1,5})?\z"
_HEX_GROUPS = r"(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,7})?"
_LOGGED_IPV6 = rf"\A{_HEX_GROUPS}(?:::{_HEX_GROUPS})?\z"
_BRACKETS_AND_PORT = r"\A\[([^\]]*+)\](?::\d{1,5})?\z"
_LEADING_ZEROS = r"\b0+(?=[0-9a-f])"


def normalize_address(ip: Column) -> Column:
    """Return the canonical form of a logged IP address, or null if it is invalid.

    Strips whitespace, quotes, ports and leading zeros. For a list of forwarding proxies, uses the
    first entry, which is the client. IPv6 addresses are lowercased and expanded to eight groups.
    """
    client_ip = ascii_lower(
        F.btrim(F.substring_index(ip, ",", 1), F.lit(WHITE_SPACE + QUOTE))
    )
    client_ip = F.regexp_replace(client_ip, _BRACKETS_AND_PORT, "$1")
    ipv4 = F.regexp_replace(
        F.regexp_extract(client_ip, _LOGGED_IPV4, 1), _LEADING_ZEROS, ""
    )
    omitted_groups = F.greatest(
        8 - F.regexp_count(client_ip, F.lit("[^:]++")), F.lit(1)
    )
    expanded = F.replace(
        client_ip,
        F.lit("::"),
        F.concat(F.lit(":"), F.repeat(F.lit("0:"), omitted_groups)),
    )
    ipv6 = F.regexp_replace(F.btrim(expanded, F.lit(":")), _LEADING_ZEROS, "")
    is_ipv6 = client_ip.rlike(_LOGGED_IPV6) & ipv6.rlike(_IPV6)
    return F.when(ipv4.rlike(_IPV4), ipv4).when(is_ipv6, ipv6)


def ipv4_to_long(ip: Column) -> Column:
    """Convert an IPv4 address to a long; null unless it is a dotted quad with no padding or port."""
    octets = F.split(ip, r"\.")
    ip_long = sum(
        F.shiftleft(F.get(octets, index).try_cast("long"), bits)
        for index, bits in enumerate(_OCTET_SHIFTS)
    )
    return F.when(ip.rlike(_IPV4), ip_long)


def network_address(address: Column, prefix_length: Column) -> Column:
    """Return the network address of ``address`` for a subnet mask of ``prefix_length`` bits."""
    mask = F.call_function(
        "shiftleft", F.lit(-1).cast("long"), ADDRESS_BITS - prefix_length
    )
    return address.bitwiseAND(mask)


def format_cidr(network: Column, prefix_length: Column) -> Column:
    """Format a numeric network address in CIDR notation, such as ``10.2.0.0/16``."""
    octets = [F.shiftright(network, bits).bitwiseAND(255) for bits in _OCTET_SHIFTS]
    return F.concat_ws("/", F.concat_ws(".", *octets), prefix_length)
