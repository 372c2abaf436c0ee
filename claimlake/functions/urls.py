"""URL parsing and validation rules that block downloads from unsafe hosts.

Attachment URLs contain unescaped spaces and other characters that Spark's ``parse_url`` rejects,
so they are parsed with regular expressions. No percent-decoding or DNS resolution is performed.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import column, first_match, let, build_struct
from claimlake.functions.text import null_if_empty

ALLOWED_HOSTS = (
    "exports.estimate.example",
    "media.platform.example",
    "files.platform.example",
)
# The local machine and the cloud metadata service.
BLOCKED_HOSTS = ("localhost", "127.0.0.1", "0.0.0.0", "169.254.169.254")

_ORIGIN = (
    r"([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?"
    r"(\[[^\]/?#]*\]|[^:/?#@\[\]]*)(?::\d*)?(?=[/?#]|\z)"
)
_URL_PARTS = rf"(?s)\A(?:{_ORIGIN}([^?#]*)(?:\?([^#]*))?)?.*"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEXTET = "[0-9a-f]{1,4}"
# Private, link-local and loopback ranges, as prefixes of a valid address literal.
_PRIVATE_IPV4 = r"(?:10|127|172\.(?:1[6-9]|2\d|3[01])|192\.168|169\.254)\."
_PRIVATE_IPV6 = (
    r"(?:fe[89ab][0-9a-f]:|f[cd][0-9a-f]{2}:|[0:]*:(?:0*1|0\.0\.0\.1)(?:%|\z))"
)


def _build_ipv6_pattern() -> str:
    """Build an IPv6 regex: eight groups, or up to seven with ``::``; an IPv4 tail counts as two."""
    patterns = [rf"(?:{_HEXTET}:){{6}}(?:{_HEXTET}:{_HEXTET}|{_IPV4})"]
    for leading_groups in range(8):
        tails = [""]
        if leading_groups <= 6:
            tails.append(rf"(?:{_HEXTET}:){{0,{6 - leading_groups}}}{_HEXTET}")
        if leading_groups <= 5:
            tails.append(rf"(?:{_HEXTET}:){{0,{5 - leading_groups}}}{_IPV4}")
        patterns.append(
            ":".join([_HEXTET] * leading_groups) + "::(?:" + "|".join(tails) + ")"
        )
    return "(?:" + "|".join(patterns) + ")(?:%[^%]+)?"


_PRIVATE_ADDRESS = (
    rf"\A(?:(?={_PRIVATE_IPV4}){_IPV4}|(?={_PRIVATE_IPV6}){_build_ipv6_pattern()})\z"
)


def parse_url_parts(url: Column | str) -> Column:
    """Parse a URL into a struct of ``scheme``, ``host``, ``path`` and ``query``.

    Scheme and host are lowercased, and the host excludes user info, port and brackets. A missing
    host is null and other missing parts are empty; a malformed URL has all parts missing.
    Null or empty input returns null.
    """

    def to_struct(parts: Column) -> Column:
        host = null_if_empty(F.lower(F.btrim(parts[1], F.lit("[]"))))
        return build_struct(
            scheme=F.lower(parts[0]), host=host, path=parts[2], query=parts[3]
        )

    # No part can contain "#", so it is a safe delimiter for extracting all four in one match.
    parts = F.split(F.regexp_replace(url, _URL_PARTS, "$1#$2#$3#$4"), "#")
    return F.when(column(url) != "", let(parts, to_struct))


def get_query_param(query: Column | str, name: str) -> Column:
    """Return the first value of a query parameter, or an empty string if it has none."""
    return F.regexp_extract(query, rf"(?:\A|&){re.escape(name)}=([^&]*)", 1)


def get_non_empty_query_param(
    query: Column | str, name: str, *, any_case: bool = False
) -> Column:
    """Return the first non-empty value of a query parameter, or null."""
    flags = "(?i)" if any_case else ""
    return null_if_empty(
        F.regexp_extract(query, rf"{flags}(?:\A|&){re.escape(name)}=([^&]+)", 1)
    )


def is_private_address(host: Column | str) -> Column:
    """Check whether a lowercase host is a private, link-local or loopback IP address."""
    return column(host).rlike(_PRIVATE_ADDRESS)


def validate_url(
    parts: Column | str, allowed_hosts: Sequence[str] = ALLOWED_HOSTS
) -> Column:
    """Validate a ``parse_url_parts`` struct, returning ``ok`` or the first failed rule."""
    parts = column(parts)
    scheme, host = parts["scheme"], parts["host"]
    return first_match(
        (parts.isNull(), "empty"),
        (host.isNull(), "no_host"),
        (scheme == "http", "not_https"),
        (scheme != "https", "bad_scheme"),
        (host.isin(*BLOCKED_HOSTS), "blocked_host"),
        (is_private_address(host), "private_ip"),
        (~host.isin(*allowed_hosts), "not_allowed"),
        default="ok",
    )
