"""Tests for URL validation, file types and redaction. All tokens and passwords are synthetic."""

import ipaddress
import json
import random
import re

import pyarrow.parquet as pq

from claimlake.functions.file_types import extract_url_extension
from claimlake.functions.redaction import (
    REDACTED,
    SECRET_NAMES,
    SECRET_PARAMETERS,
    redact_url,
)
from claimlake.functions.urls import is_private_address, parse_url_parts, validate_url
from claimlake.plans.audits.downloads import expiring_media_links, with_link_validity
from claimlake.plans.audits.secrets import error_text_redaction
from claimlake.settings import RUN_TIME
from claimlake.sources.inputs import PROJECT_LISTINGS, TRANSFER_ATTEMPTS
from tests.building import (
    START,
    after_start,
    make_transfer_attempt,
    evaluate,
    make_df,
    write_input_rows,
    make_api_response,
)
from tests.comparing import to_sorted_tuples

ALLOWED_URL = "https://files.platform.example"
PRIVATE_RANGES = [
    ipaddress.ip_network(cidr)
    for cidr in "10.0.0.0/8 172.16.0.0/12 192.168.0.0/16 169.254.0.0/16 127.0.0.0/8".split()
    + [
        "::1/128",
        "fe80::/10",
        "fc00::/7",
    ]
]


def test_validate_url_returns_first_violated_rule(spark):
    expected = {
        None: "empty",
        "": "empty",
        f" {ALLOWED_URL}/a.pdf": "no_host",
        "file:///etc/passwd": "no_host",
        "one#two#three": "no_host",
        "ftp://files.platform.example/a": "bad_scheme",
        "HTTP://localhost/a": "not_https",
        "https://169.254.169.254/latest": "blocked_host",
        "https://[FE80::1]:8443/a": "private_ip",
        f"{ALLOWED_URL}@10.1.2.3/a": "private_ip",
        f"{ALLOWED_URL}.evil.example/a": "not_allowed",
        "https://evil.example#@files.platform.example": "not_allowed",
        "HTTPS://user@Files.Platform.Example:443/a b.pdf?x=1#top": "ok",
    }
    results = evaluate(spark, lambda url: validate_url(parse_url_parts(url)), expected)
    assert dict(zip(expected, results)) == expected


def is_private(host: str) -> bool:
    try:
        return any(ipaddress.ip_address(host) in network for network in PRIVATE_RANGES)
    except ValueError:
        return False


def test_is_private_address_matches_standard_library(spark):
    rng = random.Random(5)
    octets = "0 1 01 10 15 16 31 32 127 168 169 172 192 254 255 256".split()
    ipv6_groups = [
        "",
        "",
        "0",
        "0",
        "1",
        "0001",
        "fe80",
        "febf",
        "fec0",
        "fc00",
        "fdff",
        "fc",
        "12345",
        "1.2.3.4",
    ]
    hosts = [
        ".".join(rng.choices(octets, k=rng.choice([3, 4, 4, 4, 5])))
        for _ in range(3000)
    ]
    hosts += [
        ":".join(rng.choices(ipv6_groups, k=rng.randint(3, 9))) for _ in range(20_000)
    ]
    assert dict(zip(hosts, evaluate(spark, is_private_address, hosts))) == {
        host: is_private(host) for host in hosts
    }


def test_extract_url_extension_prefers_path_over_query(spark):
    expected = {
        f"{ALLOWED_URL}/a.PDF?file=b.png": "pdf",
        f"{ALLOWED_URL}/get?name=c.gif&file=b.png": "png",
        f"{ALLOWED_URL}/a.?filename=none&filename=d.txt": None,
        "a.pdf": None,
    }
    extensions = evaluate(
        spark, lambda url: extract_url_extension(parse_url_parts(url)), expected
    )
    assert dict(zip(expected, extensions)) == expected


def test_parses_expiry_from_both_signed_url_formats(spark):
    platform_url = "https://media.platform.example/m?"
    expected = {
        f"{ALLOWED_URL}/a?x-amz-date=&X-AMZ-DATE=20240110T000000Z&X-Amz-Expires=60": (
            after_start(seconds=60),
            60,
            None,
        ),
        f"{platform_url}systemDate={int(START.timestamp() * 1000)}&expires=1500": (
            after_start(seconds=1.5),
            1,
            None,
        ),
        f"{platform_url}systemdate=1&expires=1": (None, None, "missing_date"),
        f"{ALLOWED_URL}/a?X-Amz-Date=20240110T000000Z": (None, None, "missing_expires"),
        f"{ALLOWED_URL}/a?X-Amz-Date=20241310T000000Z&X-Amz-Expires=60": (
            None,
            None,
            "unreadable",
        ),
        f"{platform_url}systemDate=1&expires={2**63 - 1}": (None, None, "unreadable"),
        f"{ALLOWED_URL}/unsigned": (None, None, None),
    }
    links_df = with_link_validity(
        make_df(spark, "url string", [(url,) for url in expected]), "url"
    )
    actual = to_sorted_tuples(
        links_df, "url", "expires_at", "ttl_seconds", "parse_error"
    )
    assert {url: tuple(rest) for url, *rest in actual} == expected


def test_media_expiry_state_uses_latest_link(site):
    def make_media_item(media_id: int, ttl_seconds: int) -> dict:
        url = f"{ALLOWED_URL}/a?X-Amz-Date={RUN_TIME:%Y%m%dT%H%M%S}Z&X-Amz-Expires={ttl_seconds}"
        return {"mediaID": media_id, "fullDownloadLink": url}

    older_items = [
        make_media_item(1, 9000),
        make_media_item(2, 3600),
        make_media_item(3, 3601),
    ]
    newer_items = [
        make_media_item(1, 0),
        {"mediaID": 4, "fullDownloadLink": " "},
        {"mediaID": 5, "fullDownloadLink": ALLOWED_URL},
        {},
        None,
    ]
    listings = [
        make_api_response(
            after_start(hours=hour), project_id="7", listing_kind="media", body=body
        )
        for hour, body in enumerate(
            [json.dumps(older_items), json.dumps(newer_items), None]
        )
    ]
    write_input_rows(site, PROJECT_LISTINGS, listings)
    states = dict(
        to_sorted_tuples(
            expiring_media_links(site.spark, site.data_dir), "media_id", "state"
        )
    )
    assert states == {
        "1": "expired",
        "2": "expiring",
        "3": "valid",
        "4": "no_link",
        "5": "unknown",
    }


def url_without_secrets(url: str) -> str:
    rest, fragment_sep, fragment = url.partition("#")
    base_url, query_sep, query = rest.partition("?")
    params = [parameter.partition("=") for parameter in query.split("&")]
    redacted_params = [
        name + sep + (REDACTED if sep and name.lower() in SECRET_PARAMETERS else value)
        for name, sep, value in params
    ]
    return base_url + query_sep + "&".join(redacted_params) + fragment_sep + fragment


def redact_text(text: str) -> str:
    value_pattern = r"""[^\s&"']+"""
    for name in SECRET_NAMES:
        text = re.sub(f"(?i){name}={value_pattern}", f"{name}={REDACTED}", text)
    text = re.sub(r"(?i)bearer\s+[a-z0-9_.-]+", f"bearer {REDACTED}", text)
    text = re.sub(
        rf"(?i)api[-_]?key[=:]\s*{value_pattern}", f"api_key={REDACTED}", text
    )
    return re.sub(
        r"""https?://[^\s"'<>]*""", lambda match: url_without_secrets(match[0]), text
    )


def make_random_texts(count: int) -> list[str]:
    rng = random.Random(8)
    words = "sig SE token monkey Bearer API-key: pwd sp= auth= x https://h/p http://h? é".split()
    tokens = [*words, *"===&&?# \t \"'<>$\\"]
    return [
        "".join(rng.choices(tokens, k=rng.choice([0, 3, 10, 30, 300])))
        for _ in range(count)
    ]


def test_url_redaction_matches_python_reference_and_is_idempotent(spark):
    urls = make_random_texts(2000)
    redacted = evaluate(spark, redact_url, urls)
    assert redacted == [url_without_secrets(url) for url in urls]
    assert evaluate(spark, redact_url, redacted) == redacted


def test_error_text_redaction_matches_python_reference(site, rough_dir):
    random_attempts = [
        make_transfer_attempt("m", error_message=text)
        for text in make_random_texts(2000)
    ]
    rows = [
        *random_attempts,
        *random_attempts[:5],
        *pq.read_table(TRANSFER_ATTEMPTS.path(str(rough_dir))).to_pylist(),
    ]
    write_input_rows(site, TRANSFER_ATTEMPTS, rows)

    expected = set()
    for row in rows:
        text = (
            row["error_message"]
            if row["error_message"] is not None
            else row["upload_error"]
        )
        if text is not None:
            redacted = redact_text(text)
            is_truncated = len(redacted) > 500
            expected.add(
                (
                    row["attempt_id"],
                    redacted[:497] + "..." if is_truncated else redacted,
                    is_truncated,
                )
            )
    assert to_sorted_tuples(error_text_redaction(site.spark, site.data_dir)) == sorted(
        expected
    )
