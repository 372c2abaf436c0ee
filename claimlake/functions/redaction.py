"""Redact signatures, tokens and passwords in URLs and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import column, let
from claimlake.functions.text import SPACE_PATTERN

REDACTED = "[REDACTED]"

# Query parameters whose values are secret.
SECRET_PARAMETERS = (
    "sig",
    "signature",
    "sv",
    "se",
    "st",
    "sp",
    "sr",
    "spr",
    "x-amz-signature",
    "x-amz-credential",
    "x-amz-security-token",
    "token",
    "access_token",
    "api_key",
    "apikey",
    "key",
    "secret",
    "password",
    "pwd",
    "auth",
    "authorization",
)
# Keys whose values are redacted anywhere in free text, in replacement order.
SECRET_NAMES = (
    "sig",
    "sv",
    "se",
    "st",
    "token",
    "key",
    "password",
    "secret",
    "x-amz-signature",
    "x-amz-credential",
)

_SECRET_PARAMETER = rf"(?i)(\A\?|&)({'|'.join(SECRET_PARAMETERS)})=[^&]*"
_URL_PARTS = r"(?s)\A([^?#]*)([^#]*)(.*)"
_VALUE = rf"""[^{SPACE_PATTERN}&"']+"""
_URL_IN_TEXT = rf"""https?://[^{SPACE_PATTERN}"'<>]*"""
_REDACTION_RULES = (
    *((rf"(?i){name}={_VALUE}", f"{name}={REDACTED}") for name in SECRET_NAMES),
    (rf"(?i)bearer{SPACE_PATTERN}+[A-Za-z0-9_.-]+", f"bearer {REDACTED}"),
    (rf"(?i)api[_-]?key[=:]{SPACE_PATTERN}*{_VALUE}", f"api_key={REDACTED}"),
)


def redact_url(url: Column | str) -> Column:
    """Redact secret query parameter values, leaving the rest of the URL unchanged."""
    base_url, query, fragment = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    return F.concat(
        base_url,
        F.regexp_replace(query, _SECRET_PARAMETER, f"$1$2={REDACTED}"),
        fragment,
    )


def count_secret_parameters(url: Column | str) -> Column:
    """Count the query parameter values that ``redact_url`` would redact."""
    query = F.regexp_extract(url, _URL_PARTS, 2)
    return F.coalesce(F.regexp_count(query, F.lit(_SECRET_PARAMETER)), F.lit(0))


def _redact_embedded_urls(text: Column) -> Column:
    urls = F.regexp_extract_all(text, F.lit(_URL_IN_TEXT), 0)
    segments = F.split(text, _URL_IN_TEXT)
    parts = F.zip_with(
        segments, urls, lambda segment, url: F.concat_ws("", segment, redact_url(url))
    )
    return F.array_join(parts, "")


def redact_text(text: Column | str) -> Column:
    """Redact named secrets, bearer tokens, API keys and secrets in embedded URLs."""
    text = redacted = column(text)
    for pattern, replacement in _REDACTION_RULES:
        redacted = F.regexp_replace(redacted, pattern, replacement)
    may_contain_secret = text.rlike("(?i)=|bearer|key:")
    return F.when(may_contain_secret, let(redacted, _redact_embedded_urls)).otherwise(
        text
    )
