"""Parse signing and expiration times from signed URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import (
    column,
    first_match,
    is_true,
    let,
    build_struct,
)
from claimlake.functions.text import as_integer
from claimlake.functions.times import whole_second_time
from claimlake.functions.urls import get_non_empty_query_param, parse_url_parts

PLATFORM_MEDIA_HOST = "media.platform.example"

# Valid timestamp range (years 1 to 9999) in epoch milliseconds.
_EARLIEST_MILLIS = -62_135_596_800_000
_LATEST_MILLIS = 253_402_300_799_999
_COMPACT_TIME = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"


def detect_signature_type(url: Column | str) -> Column:
    """Detect a URL's signature type: ``platform``, ``s3`` or ``unknown``."""
    url = column(url)
    return first_match(
        (url.contains(PLATFORM_MEDIA_HOST), "platform"),
        (url.rlike("(?i)x-amz-(?:date|expires)"), "s3"),
        default="unknown",
    )


def _extract_signing_params(
    query: Column, date_param: str, ttl_param: str, any_case: bool
) -> Column:
    return build_struct(
        date=get_non_empty_query_param(query, date_param, any_case=any_case),
        lifetime=get_non_empty_query_param(query, ttl_param, any_case=any_case),
    )


def _parse_compact_time_millis(text: Column) -> Column:
    iso_timestamp = F.regexp_replace(text, _COMPACT_TIME, "$1-$2-$3T$4:$5:$6Z")
    return F.when(
        text.rlike(_COMPACT_TIME), F.unix_millis(whole_second_time(iso_timestamp))
    )


def _build_validity_struct(signing_params: Column, millis: Column) -> Column:
    signed_ms = millis["signed"]
    expires_ms = F.try_add(millis["signed"], millis["lifetime"])
    in_range = is_true(
        signed_ms.between(_EARLIEST_MILLIS, _LATEST_MILLIS)
        & expires_ms.between(_EARLIEST_MILLIS, _LATEST_MILLIS)
    )
    return build_struct(
        signed_at=F.when(in_range, F.timestamp_millis(signed_ms)),
        expires_at=F.when(in_range, F.timestamp_millis(expires_ms)),
        ttl_seconds=F.when(in_range, F.floor(millis["lifetime"] / 1000)),
        parse_error=first_match(
            (signing_params["date"].isNull(), "missing_date"),
            (signing_params["lifetime"].isNull(), "missing_expires"),
            (~in_range, "unreadable"),
        ),
    )


def parse_url_validity(url: Column | str, signature_type: Column | str) -> Column:
    """Return a (signed_at, expires_at, ttl_seconds, parse_error) struct; null for unknown types.

    Platform URLs give signing time and TTL in milliseconds. S3 URLs use a compact timestamp and
    a TTL in seconds.
    """
    is_platform = column(signature_type) == "platform"

    def extract_params(query: Column) -> Column:
        platform_params = _extract_signing_params(
            query, "systemDate", "expires", any_case=False
        )
        s3_params = _extract_signing_params(
            query, "X-Amz-Date", "X-Amz-Expires", any_case=True
        )
        return F.when(is_platform, platform_params).otherwise(s3_params)

    def compute_validity(signing_params: Column) -> Column:
        date = signing_params["date"]
        millis_per_unit = F.when(is_platform, 1).otherwise(1000)
        millis = build_struct(
            signed=F.when(is_platform, as_integer(date)).otherwise(
                _parse_compact_time_millis(date)
            ),
            lifetime=F.try_multiply(
                as_integer(signing_params["lifetime"]), millis_per_unit
            ),
        )
        return let(millis, lambda bound: _build_validity_struct(signing_params, bound))

    signing_params = let(parse_url_parts(url)["query"], extract_params)
    return F.when(
        column(signature_type) != "unknown", let(signing_params, compute_validity)
    )
