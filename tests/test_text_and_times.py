"""Test parsing of loosely typed strings, timestamps and identifiers."""

import uuid
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.conditions import ConfigError, compile_condition
from claimlake.functions.error_classes import (
    AUTH,
    PERMANENT,
    TABLE_WRITE_MARKERS,
    TRANSIENT,
    UNKNOWN,
    classify_by_markers,
    http_class,
)
from claimlake.functions.identifiers import uuid5
from claimlake.functions.retries import retry_due_at
from claimlake.functions.text import (
    as_flag,
    as_integer,
    as_number,
    clean,
    render_template,
    shortened,
    snake_case,
)
from claimlake.functions.times import (
    HOUR,
    format_iso_timestamp,
    iso_time,
    utc_date,
    whole_second_time,
    window_start,
)
from tests.building import START, after_start, evaluate


def check(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, input_type)))
        == expected
    )


def test_clean_trims_only_unicode_whitespace(spark):
    check(
        spark, clean, {"\t a b \n": "a b", "　": None, "": None, None: None, "​x": "​x"}
    )


def test_as_integer_requires_ascii_digits_in_int64_range(spark):
    invalid = dict.fromkeys(
        ["1.5", "1e3", "1_000", "١٢", "", "9223372036854775808", None]
    )
    check(spark, as_integer, {" +07 ": 7, "-9223372036854775808": -(2**63), **invalid})


def test_as_number_rejects_exponents_and_bare_decimal_points(spark):
    check(
        spark,
        as_number,
        {" -1.50": -1.5, "2": 2.0, **dict.fromkeys(["1.", ".5", "1e3", "NaN"])},
    )


def test_as_flag_defaults_to_false_and_preserves_null(spark):
    check(
        spark,
        as_flag,
        {"YES": True, "1": True, "True": True, "y": False, "": False, None: None},
    )


def test_truncation_counts_code_points(spark):
    check(
        spark,
        shortened,
        {"𝄞" * 500: "𝄞" * 500, "𝄞" * 501: "𝄞" * 497 + "...", None: None},
    )


def test_snake_case_does_not_split_acronyms(spark):
    check(
        spark,
        snake_case,
        {
            "XMLExportFlag": "xml_export_flag",
            "mediaID": "media_id",
            "line2Text": "line2_text",
        },
    )


def test_templates_insert_values_unchanged(spark):
    check(
        spark,
        lambda _: render_template("{{x}} {value}!"),
        {"%s {a}": "{x} %s {a}!", None: "{x} !"},
    )


def test_iso_time_defaults_to_utc_without_offset(spark):
    valid = {
        "2024-01-10T00:00:00": START,
        " 2024-01-10T00:00:00.25Z ": after_start(seconds=0.25),
        "2024-01-10T01:30:00+01:30": START,
    }
    invalid = [
        "2024-01-10",
        "2024-01-10 00:00:00",
        "2023-02-29T00:00:00Z",
        "2024-01-10T24:00:00Z",
        "2024-01-10T00:00:00.1234567Z",
        "2024-01-10T00:00:00ZZ",
        "2024-01-10T00:00:00+01:00Z",
        "2024-01-10T00:00:00+0100",
        None,
    ]
    check(spark, iso_time, valid | dict.fromkeys(invalid))


def test_whole_second_time_rejects_padding_fractions_and_offsets(spark):
    invalid = [
        " 2024-01-10T00:00:00",
        "2024-01-10T00:00:00.0Z",
        "2024-01-10T00:00:00+00:00",
    ]
    check(
        spark,
        whole_second_time,
        {"2024-01-10T00:00:00Z": START, **dict.fromkeys(invalid)},
    )


def test_dates_and_windows_use_utc_including_pre_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    check(
        spark,
        utc_date,
        {after_start(hours=23): START.date(), pre_epoch: pre_epoch.date()},
        "timestamp",
    )
    expected_starts = {
        after_start(minutes=59): START,
        pre_epoch: datetime(1969, 12, 31, 23, tzinfo=UTC),
    }
    check(spark, lambda ts: window_start(ts, HOUR), expected_starts, "timestamp")


def test_iso_timestamps_round_trip(spark):
    timestamp = after_start(microseconds=123_456)
    check(
        spark,
        lambda ts: iso_time(format_iso_timestamp(ts)),
        {timestamp: timestamp},
        "timestamp",
    )


def test_uuid5_matches_standard_library(spark):
    names = ["", "é𝄞", *(f"trace-{i}" for i in range(200))]
    expected = {name: str(uuid.uuid5(uuid.NAMESPACE_URL, name)) for name in names}
    check(spark, partial(uuid5, uuid.NAMESPACE_URL), expected | {None: None})


def test_backoff_stops_after_four_retries(spark):
    expected = {
        0: after_start(minutes=5),
        1: after_start(minutes=10),
        3: after_start(minutes=40),
        4: None,
    }
    check(
        spark,
        lambda retry_count: retry_due_at(F.lit(START), retry_count),
        expected,
        "int",
    )


def test_first_matching_marker_group_takes_precedence(spark):
    def classify(message: Column) -> Column:
        return classify_by_markers(message, TABLE_WRITE_MARKERS, UNKNOWN)

    check(
        spark,
        classify,
        {
            "Timeout: SCHEMA MISMATCH": PERMANENT,
            "bad block": TRANSIENT,
            "?": UNKNOWN,
            None: UNKNOWN,
        },
    )


def test_http_statuses_are_classified_by_retryability(spark):
    expected = {
        302: AUTH,
        401: AUTH,
        403: PERMANENT,
        429: TRANSIENT,
        503: TRANSIENT,
        200: UNKNOWN,
        None: None,
    }
    check(spark, http_class, expected, "int")


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        ({"field": "value", "equals": "a"}, [True, False, False]),
        ({"field": "value", "not_equals": "a"}, [False, True, True]),
        ({"field": "value", "in": ["b", None]}, [False, True, True]),
        ({"field": "value", "not_in": ["a", "b"]}, [False, False, True]),
        ({"any": []}, [False, False, False]),
        (
            {"all": [{"any": [{"field": "value", "equals": "b"}]}, {"all": []}]},
            [False, True, False],
        ),
    ],
)
def test_compiled_conditions_are_null_safe(spark, condition, expected):
    actual = evaluate(
        spark, lambda _: compile_condition(condition, ["value"]), ["a", "b", None]
    )
    assert actual == expected


@pytest.mark.parametrize(
    "condition",
    [
        {"field": "other", "equals": 1},
        {"field": "value", "like": "a%"},
        {"field": "value", "in": "ab"},
        {"field": "value"},
        {"all": {"field": "value", "equals": 1}},
        {"any": ["value"]},
    ],
)
def test_rejects_malformed_conditions(spark, condition):
    with pytest.raises(ConfigError):
        compile_condition(condition, ["value"])
